"""Column expressions shared by all document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from stayreel.sources.workspace import unique_name


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> Column:
    """Return a document's join and sort key. Unlike ``doc_id`` alone, it works when IDs are null or duplicated."""
    return struct(col("doc_id"), xxhash64(sanitize_text()).alias("text_hash"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element inside a higher-order function's lambda.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Iterable[str]
) -> DataFrame:
    """Add or replace the columns in ``names`` with the fields of a struct, which is evaluated once per row."""
    temp_col = unique_name("record")
    with_struct = df.withColumn(temp_col, explode_outer(array(struct_col)))
    return with_struct.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def unwrap_row(wrapped_df: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, then add or replace the columns in ``updates``.

    Operators nest the caller's columns in ``row`` during joins to avoid name collisions with their internal columns.
    """
    temp_col = unique_name("changes")
    with_updates = wrapped_df.withColumn(
        temp_col, struct(*[value.alias(name) for name, value in updates.items()])
    )
    return (
        with_updates.select("row.*", temp_col)
        .withColumns({name: col(temp_col)[name] for name in updates})
        .drop(temp_col)
    )
