"""Job definitions, one package per domain.

Each package's modules define functions that take DataFrames or paths. ``queries`` runs them on a dataset directory
through ``(spark, data_dir)`` entry points, and ``sql`` holds the equivalent DuckDB reference queries for the tests.
"""
