"""Readers and line parsers for the raw feeds."""
