"""Corpus preparation for language-model training: cleaning, de-duplication, scoring and packing."""
