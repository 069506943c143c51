"""Streaming jobs that incrementally maintain result tables from photos or ratings."""
