"""Structured Streaming jobs.

Each job has two entry points. ``start_*`` takes a :class:`~wicketflow.streaming.job.LiveJob` and
returns the running query. ``stream_*`` runs the same query over all available data and returns the
output table; calling it again with the same target resumes from the checkpoint.
"""
