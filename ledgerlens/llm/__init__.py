"""Operators for preparing language-model training data: filters, scans, duplicates, tokens, packing and shards."""
