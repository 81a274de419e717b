"""Operators that prepare text corpora for training language models: deduplication, filters, mixing, tokens."""
