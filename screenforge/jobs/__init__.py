"""Batch jobs that load downloads and write, update and read back the benchmark."""
