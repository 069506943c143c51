"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from stayreel.functions.lists import collect_ordered_list


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` that has no ties.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most ``k`` rows per group
    regardless of group size. This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("long"))


def collect_ranked_lists(
    ranked: DataFrame, keys: Sequence[str], entry: Column, output_col: str
) -> DataFrame:
    """Aggregate the result of :func:`top_k` into one row per group, with an array of entries in rank order."""
    return ranked.groupBy(*keys).agg(
        collect_ordered_list(entry, ["rank"]).alias(output_col)
    )
