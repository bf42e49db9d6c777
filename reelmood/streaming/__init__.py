"""Structured Streaming jobs.

Each job is a class whose ``start`` takes streaming DataFrames and returns the running query, and
whose ``read`` returns the current results. A job's checkpoint and tables share one location, and
restarting with that location resumes from the checkpoint.

No job uses a watermark, so rows are processed and deduplicated however late they arrive.
"""
