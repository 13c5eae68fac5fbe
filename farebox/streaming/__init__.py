"""Structured Streaming jobs for the daily mart and metric periods."""
