"""String splitting and numeric parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    col,
    explode,
    lit,
    split,
    trim,
    when,
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def prevent_pushdown(value: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, however many downstream filters reference it.

    Predicate pushdown inlines a projected expression into the filter, which repeats an expensive parse for
    every condition. Spark never does this for generator output. Use at most once per ``select``.
    """
    return explode(array(value))


def split_literal(text: Column | str, separator: str) -> Column:
    """Split on a literal separator, keeping empty fields, including trailing ones."""
    return split(text, re.escape(separator))


def strip_blanks(text: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct non-empty words, splitting on spaces only. Other whitespace is part of a word."""
    return array_distinct(array_remove(split_literal(text, " "), ""))


def is_non_empty(text: str) -> Column:
    """Check that a string column is neither null nor empty."""
    return col(text).isNotNull() & (col(text) != "")


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits that fit in ``data_type``, ignoring surrounding spaces."""
    trimmed = trim(text)
    return when(trimmed.rlike(_INTEGER_PATTERN), trimmed.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal, ignoring surrounding spaces. A plain cast would also accept ``4d`` and ``NaN``."""
    trimmed = trim(text)
    number = trimmed.try_cast("double")
    return when(trimmed.rlike(_DECIMAL_PATTERN) & is_finite(number), number)
