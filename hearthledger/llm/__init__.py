"""Preparation of large text corpora: deduplication, quality, mixing, packing, search and archives."""
