"""Operators that prepare text for training: cleaning, deduplication, encoding and search."""
