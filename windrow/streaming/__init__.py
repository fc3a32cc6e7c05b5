"""Structured Streaming jobs.

Each job is a ``StreamingJob`` that can be started on any stream of its input table. The ``stream_*`` functions
replay an archived table through a job in several micro-batches and return its final result table.
"""
