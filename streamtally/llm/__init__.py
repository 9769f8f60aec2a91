"""Operators for preparing text corpora: duplicates, fingerprints, tokens, mixing, archives."""
