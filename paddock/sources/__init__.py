"""Readers for the raw feeds and for files and tables in place."""
