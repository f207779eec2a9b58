"""Preparation of text corpora for training: deduplication, filtering, mixing, packing, extraction and archives."""
