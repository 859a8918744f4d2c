"""Readers and writers for the raw feeds and the works store."""
