"""Structured Streaming jobs that process new files in a directory exactly once across restarts."""
