"""Ingestion and data quality checks for raw text files."""
