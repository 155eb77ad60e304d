"""Structured Streaming jobs that incrementally update stored tables from a landing directory."""
