"""Operators for preparing text corpora: deduplication, mixing, filtering, formatting, encoding."""
