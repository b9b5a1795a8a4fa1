"""Structured Streaming jobs over landing folders of treatment and patient records."""
