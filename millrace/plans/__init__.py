"""Scheduled jobs, each a fixed sequence of steps. Scheduling is left to the caller."""
