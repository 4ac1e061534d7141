"""Structured Streaming jobs that incrementally update the benchmark tables as rows arrive."""
