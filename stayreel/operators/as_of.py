"""As-of (point-in-time) join: look up the latest known value for a key at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from stayreel.operators.joins import spread_join
from stayreel.operators.ordering import running_max


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add ``value_col`` from the latest ``history`` entry for each row's key at or before its time, or null if none.

    Ties on time resolve to the greatest value, and entries with a null value are ignored. The timestamps of both
    sides are unioned into one timeline and the latest entry is forward-filled along it, which avoids a range join
    between rows and entries. ``df`` is read twice.
    """
    join_keys = [*keys, time_col]
    queries = df.select(*join_keys, lit(True).alias("_asked"))
    timeline = (
        history.select(*join_keys, value_col)
        .unionByName(queries, allowMissingColumns=True)
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max(value_col).alias(value_col), (count("_asked") > 0).alias("_asked"))
    )
    entry = when(col(value_col).isNotNull(), struct(time_col, value_col))
    latest = running_max(
        timeline, keys, [time_col], entry, "_latest", slice_by, keep=col("_asked")
    )
    return spread_join(
        df,
        latest.select(*join_keys, col("_latest")[value_col].alias(value_col)),
        join_keys,
        "left",
    )
