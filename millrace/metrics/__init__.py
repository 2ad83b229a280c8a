"""Monitoring time series: availability, rates, lag and rollups over a table of samples."""
