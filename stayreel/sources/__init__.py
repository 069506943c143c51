"""Readers and writers for text files, typed tables, catalog tables and incremental batch tables."""
