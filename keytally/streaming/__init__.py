"""Structured Streaming jobs that incrementally update counts and reports from lines and uploads."""
