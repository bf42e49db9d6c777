"""Batch jobs that write tables and models to locations given by the caller.

All jobs are idempotent: an interrupted job can be rerun without duplicating side effects.
"""
