"""Corpus operators for language-model training data: storage, dedup, quality, mixing, search and packing."""
