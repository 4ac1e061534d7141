"""Readers for loaded tables, downloaded text files and benchmark outputs."""
