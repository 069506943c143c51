"""Operators for pair tables, which store the two sides of each pair in columns ``a`` and ``b``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stayreel.operators.joins import spread_join
from stayreel.session import choose_num_partitions
from stayreel.sources.workspace import materialize

# A group's size only determines how many lists it is split into, so a rough estimate from a small sketch is enough.
_SIZE_ESTIMATE_ERROR = 0.2


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return every row twice: once unchanged and once with ``a`` and ``b`` swapped."""
    swapped = struct(col("b").alias("a"), col("a").alias("b"))
    other_cols = [name for name in pairs.columns if name not in ("a", "b")]
    return pairs.select(inline(array(struct("a", "b"), swapped)), *other_cols)


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Swap ``a`` and ``b`` where needed so that ``a`` <= ``b``."""
    return pairs.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})


def collect_member_lists(
    df: DataFrame, group: Sequence[str], member: str, list_length: int
) -> DataFrame:
    """Collect the distinct ``members`` of each group into sorted arrays, dropping groups with fewer than two.

    A group with more than roughly ``list_length`` members is hash-partitioned into several ``lists``, identified by
    ``list_no``. ``df`` is read twice, the first time to estimate the group sizes.
    """
    df = df.select(*group, member)
    num_lists = ceil(
        approx_count_distinct(xxhash64(member), _SIZE_ESTIMATE_ERROR) / list_length
    )
    large_groups = materialize(
        df.groupBy(*group).agg(num_lists.alias("lists")).filter("lists > 1")
    )
    return (
        spread_join(df, large_groups, group, "left")
        .fillna(1, "lists")
        .groupBy(*group, "lists", pmod(xxhash64(member), "lists").alias("list_no"))
        .agg(sort_array(collect_set(member)).alias("members"))
        .filter("lists > 1 OR size(members) > 1")
    )


def generate_tiled_pairs(
    members: DataFrame, group: Sequence[str], member: str, list_length: int = 256
) -> DataFrame:
    """Generate all pairs ``a`` < ``b`` of distinct members within each group.

    Use this when groups are small or every pair is needed. In a large group, each pair of member lists forms a
    separate unit of work (a tile), so no task holds more than two of the group's lists at a time.
    """
    member_lists = collect_member_lists(members, group, member, list_length)
    replicated = member_lists.withColumn(
        "_other", explode(sequence(lit(0), col("lists") - 1))
    )
    replicated = replicated.withColumns(
        {"_low": least("list_no", "_other"), "_high": greatest("list_no", "_other")}
    )

    tile_keys = [*group, "_low", "_high"]
    low_list, high_list = (
        F.max(when(col("list_no") == col(side), col("members")))
        for side in ("_low", "_high")
    )
    partitioned = replicated.repartition(choose_num_partitions(members), *tile_keys)
    tiles = partitioned.groupBy(*tile_keys).agg(
        low_list.alias("a"), high_list.alias("b")
    )
    pairs = (
        tiles.withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .filter("_low < _high OR a < b")
    )
    return canonicalize_pairs(pairs.select(*group, "a", "b"))
