"""Operators for text corpora: deduplication, tokens, extraction, filtering and decontamination."""
