"""Structured Streaming jobs that update reports and tables as new data arrives."""
