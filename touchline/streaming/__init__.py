"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and a warehouse and returns the running query. Checkpoints
are stored in the warehouse, so calling the function again after a stop resumes where the last run ended. Loads
can arrive months late and must still be processed, so no job sets a watermark.
"""
