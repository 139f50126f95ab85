"""Operators for preparing text corpora for language-model training: deduplication, filtering, mixing, tokens."""
