"""Preparing text corpora for language-model training: deduplication,
filtering, tokenising, packing and vector search."""
