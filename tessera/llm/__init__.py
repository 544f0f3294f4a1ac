"""Operators for preparing text corpora: deduplication, filtering, mixing, sharding and tokenizing."""
