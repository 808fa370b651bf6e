"""Preparing text corpora for language-model training: duplicates, filters, mixing and tokens."""
