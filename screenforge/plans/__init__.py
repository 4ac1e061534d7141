"""The benchmark's tables as DataFrame plans, shared by all jobs."""
