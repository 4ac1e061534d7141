"""Read and write web pages as reproducible WARC 1.1 archives."""
