"""Structured Streaming jobs.

Every `start_*` function takes a stream of records, its target tables and a checkpoint directory, and returns
the running query. With a trigger `interval` the job runs until stopped; otherwise it processes the available
data and terminates. Restarting with the same checkpoint directory resumes where it left off. No job drops
late records.
"""
