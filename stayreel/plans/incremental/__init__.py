"""Incremental jobs that apply numbered batches to persisted results and can be stopped and resumed."""
