"""Generic DataFrame transformations with no photo- or movie-specific logic.

They are designed for skewed inputs, where a single key may account for a large share of the rows. Column names that
start with an underscore are reserved for internal use.
"""
