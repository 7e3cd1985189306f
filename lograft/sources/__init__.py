"""Readers: declared-schema tables, raw text, delimited files and record logs."""
