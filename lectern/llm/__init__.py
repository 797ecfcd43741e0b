"""Operators that prepare text corpora for training: fingerprints, near-duplicate
groups, mixing, tokenisation, extraction, filtering and exact search."""
