"""Structured Streaming jobs.

Each job has its own checkpoint folder and produces the same result regardless of micro-batch
boundaries or restarts. By default a job processes all available input and then stops; with
``every="1 minute"`` it keeps running at that trigger interval.
"""
