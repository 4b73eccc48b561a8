"""Structured Streaming jobs that incrementally update tables as records are published."""
