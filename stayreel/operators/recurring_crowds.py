"""Frequently co-occurring pairs, for data where many members are in a large group on every occasion.

Skipping a member's largest groups doesn't help if it is in many large groups. However, two members that co-occur on
k occasions share some k groups. So a member with few groups gets a blocking key for each k-combination of them, and is
only compared within its blocks. Every pair in a block qualifies, so the cost scales with output size, not group size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    substr,
)

from stayreel.operators.cooccurrence import TuningConfig, frequent_pairs
from stayreel.operators.joins import spread_join
from stayreel.operators.pairs import canonicalize_pairs
from stayreel.sources.workspace import materialize

# Limits the size of the array from which a member's blocking keys are generated.
_MAX_GROUPS = 64


def recurring_pairs(
    presence: DataFrame,
    member: str,
    occasion: str,
    at_least: int,
    venue: Sequence[str] = (),
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Return the same result as :func:`frequent_pairs`. Member IDs must be strings or integers."""
    group_cols = ["occasion", *venue]
    memberships = presence.select(
        col(member).alias("a"), col(occasion).alias("occasion"), *venue
    )
    memberships = materialize(memberships.dropna().distinct())
    members = materialize(
        _find_eligible_members(memberships, group_cols, at_least, tuning)
    )
    eligible = materialize(spread_join(memberships, members, "a"))
    if members.filter("is_blocked").isEmpty():
        return frequent_pairs(eligible, "a", "occasion", at_least, venue, tuning)

    blocks = materialize(
        _generate_blocking_keys(eligible.filter("is_blocked"), group_cols, at_least)
    )
    blocked_pairs = frequent_pairs(blocks, "a", "occasion", at_least, ["block"], tuning)

    # Members only look up IDs greater than their own. Sorting blocked members last lets the others find all their pairs.
    prefixed = eligible.withColumn(
        "a", concat_ws("", col("is_blocked").cast("int"), "a")
    )
    other_pairs = frequent_pairs(
        prefixed,
        "a",
        "occasion",
        at_least,
        venue,
        tuning,
        reads=col("a").startswith("0"),
    )
    original_ids = {
        side: substr(side, lit(2)).cast(memberships.schema["a"].dataType)
        for side in ("a", "b")
    }
    return blocked_pairs.unionByName(
        canonicalize_pairs(other_pairs.withColumns(original_ids))
    )


def _find_eligible_members(
    memberships: DataFrame,
    group_cols: Sequence[str],
    at_least: int,
    tuning: TuningConfig,
) -> DataFrame:
    """Return members that co-occur on enough occasions, with ``is_blocked`` set if blocking is cheaper than list scans."""
    group_sizes = materialize(
        memberships.groupBy(*group_cols).count().filter("count > 1")
    )
    num_groups = count("*")
    num_block_rows = (
        math.prod((num_groups - i) / (i + 1) for i in range(at_least)) * at_least
    )
    is_blocking_cheaper = (num_groups <= _MAX_GROUPS) & (
        num_block_rows * tuning.lookup_cost < F.sum("count")
    )
    in_many_large_groups = count_if(col("count") > tuning.list_length) >= at_least
    by_member = spread_join(memberships, group_sizes, group_cols).groupBy("a")
    stats = by_member.agg(
        count_distinct("occasion").alias("occasions"),
        (is_blocking_cheaper & in_many_large_groups).alias("is_blocked"),
    )
    return stats.filter(col("occasions") >= at_least).drop("occasions")


def _generate_blocking_keys(
    memberships: DataFrame, group_cols: Sequence[str], key_size: int
) -> DataFrame:
    """Return one row per member, ``block`` and ``occasion``. A block is ``key_size`` of its groups on distinct occasions."""
    df = memberships.groupBy("a").agg(collect_list(struct(*group_cols)).alias("later"))
    df = df.withColumn("block", F.slice("later", 1, 0))
    for _ in range(key_size):
        later_groups = F.filter(
            "later", lambda group: group["occasion"] > col("next.occasion")
        )
        df = df.withColumn("next", explode("later"))
        df = df.select(
            "a",
            later_groups.alias("later"),
            array_append("block", col("next")).alias("block"),
        )
    return df.select("a", "block", explode("block.occasion").alias("occasion"))
