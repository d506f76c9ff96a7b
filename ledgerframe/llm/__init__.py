"""Corpus preparation for language-model training: filtering, deduplication, scoring and packing."""
