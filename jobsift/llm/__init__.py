"""Preparation of text corpora for training: filtering, language, duplicates, tokens, packing."""
