"""Operators for preparing text corpora: deduplication, filtering, mixing and token output."""
