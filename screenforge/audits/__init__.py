"""Data quality reports for the source datasets and the benchmark built from them."""
