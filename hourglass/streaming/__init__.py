"""Structured Streaming pipelines over the timesheet entry stream."""
