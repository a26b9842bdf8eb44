"""Corpus preparation: language ID, deduplication, decontamination, mixing, sharding and token files."""
