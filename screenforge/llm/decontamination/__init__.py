"""Benchmark contamination detection in training documents, using suffix arrays of the training shards."""
