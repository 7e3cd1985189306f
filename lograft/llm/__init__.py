"""Preparing text corpora for language-model training: filter, deduplicate, scan, fingerprint, encode and pack."""
