"""Preparing text corpora for language-model training: cleaning, deduplication, filtering and mixing."""
