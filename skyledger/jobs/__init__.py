"""Batch jobs that read from or write to the directories passed as arguments."""
