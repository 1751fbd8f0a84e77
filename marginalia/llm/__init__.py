"""Operators that turn a crawled corpus into training data: cleaning, deduplication, filtering, search and tokens."""
