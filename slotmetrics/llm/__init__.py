"""Preparing text corpora for model training: deduplication, scoring, mixing and packing."""
