"""Operators for preparing language-model training data: formatting, tokenizing,
scoring, packing, near-duplicate detection, vector search and content filters."""
