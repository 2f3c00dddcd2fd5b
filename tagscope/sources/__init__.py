"""Readers of the input tables, ingest jobs and the store of maintained tables."""
