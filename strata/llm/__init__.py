"""Preparation of training corpora: tokens, languages, duplicates, private data, packing."""
