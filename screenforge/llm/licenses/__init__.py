"""Detect SPDX tags and licence notices, and evaluate their combined terms."""
