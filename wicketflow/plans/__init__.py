"""Batch jobs that maintain the window, career and report tables."""
