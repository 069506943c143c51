"""Approximate aggregations using mergeable sketches, which shuffle a fixed amount per task instead of every distinct value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

# 2**14 registers give a standard error of 0.8%.
_HYPERLOGLOG_BITS = 14

# Per-task sketches are first merged into this many groups, so the final merge stays small for any number of tasks.
_MERGE_GROUPS = 256


def approx_distinct_with_subtotals(
    df: DataFrame, key_col: str, detail_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Estimate distinct counts per ``key_col`` and ``detail_col``, plus per-key subtotals where ``detail_col`` is null.

    Subtotals are computed by merging the detail sketches, so each row is sketched only once.
    """
    sketches = df.groupBy(key_col, detail_col).agg(
        hll_sketch_agg(value_col, _HYPERLOGLOG_BITS).alias("_sketch")
    )
    rollup_levels = sketches.withColumn(
        detail_col, explode(array(detail_col, lit(None)))
    )
    return rollup_levels.groupBy(key_col, detail_col).agg(
        hll_sketch_estimate(hll_union_agg("_sketch")).alias(output_col)
    )


def find_frequent_values(
    df: DataFrame, column: str, min_share: float, output_col: str
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column (heavy hitters), with estimated counts.

    There are no false negatives, no value below half that share is returned, and the count error is less than a
    quarter of that share. Memory use depends only on ``min_share``, not on the column's cardinality.
    """
    max_tracked = math.ceil(16 / min_share)
    max_results = math.ceil(2 / min_share)
    values = df.select(
        col(column).alias("item"), (spark_partition_id() % _MERGE_GROUPS).alias("part")
    ).dropna()
    sketch = expr(f"approx_top_k_accumulate(item, {max_tracked})")
    partial_sketches = values.groupBy("part").agg(
        sketch.alias("sketch"), count("*").alias("total")
    )
    # Spark fails when merging zero sketches. Grouping by a constant skips the merge on empty input.
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_results})"
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        top_items.alias("top"), F.sum("total").alias("total")
    )
    frequent = merged.select(inline("top"), "total").filter(
        col("count") >= 0.75 * min_share * col("total")
    )
    return frequent.select(col("item").alias(column), col("count").alias(output_col))
