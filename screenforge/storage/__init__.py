"""Shared storage for intermediate tables, published output and upserted tables."""
