"""Structured Streaming jobs that incrementally update stored tables as files land and runs are uploaded."""
