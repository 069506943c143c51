"""Exact medians for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, struct

from stayreel.operators.joins import spread_join


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    bin_width: int = 2**18,
) -> DataFrame:
    """Compute the median of an integer column per key, averaging the two middle values for an even count.

    Spark's built-in ``median`` collects a group's distinct values in one task. This uses a histogram to find the one
    or two bins that contain the median, then sorts only their distinct values, at most ``bin_width`` per bin.
    """
    # Wrap the keys in a struct to make the join null-safe.
    counts = (
        df.dropna(subset=value_col)
        .groupBy(struct(*keys).alias("_key"), value_col)
        .agg(count("*").alias("_n"))
    )
    counts = counts.withColumn("_bin", floor(col(value_col) / bin_width))
    lower_rank = floor((col("_total") + 1) / 2)
    upper_rank = floor(col("_total") / 2) + 1
    contains_median = (col("_before") < upper_rank) & (
        col("_before") + col("_n") >= lower_rank
    )

    key_window = Window.partitionBy("_key")
    histogram = counts.groupBy("_key", "_bin").agg(F.sum("_n").alias("_n"))
    median_bins = histogram.withColumns(
        {
            "_before": F.sum("_n").over(key_window.orderBy("_bin")) - col("_n"),
            "_total": F.sum("_n").over(key_window),
        }
    ).filter(contains_median)

    offset_in_bin = F.sum("_n").over(
        Window.partitionBy("_key", "_bin").orderBy(value_col)
    ) - col("_n")
    candidates = spread_join(counts, median_bins.drop("_n"), ["_key", "_bin"])
    middle_values = candidates.withColumn(
        "_before", col("_before") + offset_in_bin
    ).filter(contains_median)
    return (
        middle_values.groupBy("_key")
        .agg(avg(value_col).alias(output_col))
        .select("_key.*", output_col)
    )
