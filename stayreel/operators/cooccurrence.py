"""Find frequently co-occurring members without generating a row for every candidate pair.

Each member is joined to the member lists of its (occasion, venue) groups and counts the partners in them; only
pairs that reach the threshold become rows. A large group's lists would be scanned by every member of the group,
so a member skips its most expensive occasions, always fewer than the threshold. Any qualifying partner still
appears on the remaining occasions, and only those candidates are then looked up in the skipped groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from stayreel.operators.joins import filter_by_keys, spread_join
from stayreel.operators.pairs import collect_member_lists
from stayreel.operators.ranking import top_k
from stayreel.session import get_shuffle_partitions, choose_num_partitions
from stayreel.sources.workspace import materialize


@dataclass(frozen=True)
class TuningConfig:
    """Performance settings that control how the work is partitioned. They do not affect the result."""

    # Groups with more members than this are split into lists of roughly this length.
    list_length: int = 256
    # Cost of one lookup, measured in list entries counted in the same time.
    lookup_cost: float = 20
    # Number of list entries a task counts in memory at a time.
    entries_per_bucket: int = 2_000_000


def frequent_pairs(
    presence: DataFrame,
    member: str,
    occasion: str,
    at_least: int,
    venue: Sequence[str] = (),
    tuning: TuningConfig = TuningConfig(),
    *,
    credits: DataFrame | None = None,
    reads: Column | None = None,
) -> DataFrame:
    """Return the pairs ``a`` < ``b`` that share a venue on at least ``at_least`` distinct occasions.

    Each pair includes its exact ``occasions`` count and its ``first`` and ``last`` occasion. ``presence`` is read
    twice. If ``credits`` has a ``credit`` for member ``a``, its threshold drops by that amount, to a minimum of one.
    If ``reads`` is given, only pairs whose ``a`` satisfies that condition are returned.
    """

    def with_threshold(df: DataFrame) -> DataFrame:
        if credits is None:
            return df.withColumn("threshold", lit(at_least))
        reduced_threshold = greatest(at_least - coalesce("credit", lit(0)), lit(1))
        return (
            spread_join(df, credits, "a", "left")
            .withColumn("threshold", reduced_threshold)
            .drop("credit")
        )

    group_cols = ["occasion", *venue]
    occurrences = presence.select(
        col(member).alias("a"), col(occasion).alias("occasion"), *venue
    ).dropna()
    member_lists = materialize(
        collect_member_lists(occurrences, group_cols, "a", tuning.list_length)
    )
    memberships = with_threshold(
        _explode_members(member_lists).filter(lit(True) if reads is None else reads)
    )
    scan_plans = materialize(_plan_member_scans(memberships, at_least, tuning))
    entries, has_skips = scan_plans.agg(
        F.sum("entries"), bool_or(col("left_out").isNotNull())
    ).first()

    # Few members skip occasions or have a large scan, so only their plans are joined.
    is_heavy = col("entries") > tuning.entries_per_bucket
    outliers = scan_plans.select("a", "left_out", is_heavy.alias("is_heavy")).filter(
        "is_heavy OR left_out IS NOT NULL"
    )
    planned = spread_join(memberships, materialize(outliers), "a", "left").fillna(
        False, "is_heavy"
    )
    skipped_occasions = coalesce("left_out", array())
    is_skipped = array_contains(skipped_occasions, col("occasion"))

    scans = planned.filter(~is_skipped).withColumn(
        "needed", col("threshold") - size(skipped_occasions)
    )
    candidates = materialize(
        _count(
            _join_partner_lists(scans, member_lists, group_cols), entries or 0, tuning
        )
    )
    if not has_skips:
        return candidates
    skipped = materialize(planned.filter(is_skipped).select("a", *group_cols))
    total_counts = _add_skipped_cooccurrences(
        candidates, skipped, member_lists, group_cols
    )
    return (
        with_threshold(total_counts).filter("occasions >= threshold").drop("threshold")
    )


def _explode_members(member_lists: DataFrame) -> DataFrame:
    """Explode each list into one row per member ``a``, with its ``position`` in the list."""
    return member_lists.select("*", posexplode("members").alias("position", "a"))


def _plan_member_scans(
    memberships: DataFrame, at_least: int, tuning: TuningConfig
) -> DataFrame:
    """Return each member's occasions to skip (``left_out``), if any, and the number of ``entries`` left to scan."""
    scan_cost = F.sum(size("members") * col("lists"))
    totals = memberships.groupBy("a").agg(scan_cost.alias("total"))
    large_groups = (
        memberships.filter("lists > 1")
        .groupBy("a", "threshold", "occasion")
        .agg(scan_cost.alias("load"))
    )
    costliest = top_k(
        large_groups, ["a"], [desc("load"), "occasion"], at_least - 1
    ).filter("rank < threshold")
    savings = costliest.groupBy("a").agg(
        collect_list("occasion").alias("busiest"), F.sum("load").alias("saved")
    )

    remaining_cost = col("total") - col("saved")
    should_skip = col("saved") > tuning.lookup_cost * size("busiest") * remaining_cost
    return totals.join(savings, "a", "left").select(
        "a",
        when(should_skip, col("busiest")).alias("left_out"),
        when(should_skip, remaining_cost).otherwise(col("total")).alias("entries"),
    )


def _join_partner_lists(
    scans: DataFrame, member_lists: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per member ``a`` and list in its group, with the members greater than ``a`` as ``partners``."""
    columns = ["a", "occasion", "needed", "is_heavy"]
    list_tail = F.slice("members", col("position") + 2, size("members"))
    small_groups = scans.filter("lists = 1").select(
        *columns, list_tail.alias("partners")
    )

    join_keys = [*group_cols, "list_no"]
    list_numbers = explode(sequence(lit(0), col("lists") - 1))
    replicated = (
        scans.filter("lists > 1").withColumn("list_no", list_numbers).drop("members")
    )
    partitioned = replicated.repartition(
        choose_num_partitions(member_lists), *join_keys
    )
    partners = F.filter("members", lambda other: other > col("a"))
    large_groups = partitioned.join(
        member_lists.filter("lists > 1").hint("merge"), join_keys
    ).select(*columns, partners.alias("partners"))
    return small_groups.unionByName(large_groups)


def _count(handed: DataFrame, entries: int, tuning: TuningConfig) -> DataFrame:
    """Count co-occurrences and return the pairs that reach the ``needed`` count of their member ``a``.

    Members are hashed into buckets, and each bucket is counted in memory. A member with more entries than fit in
    a bucket falls back to Spark's aggregation, which distributes it across all tasks.
    """
    heavy_counts = _aggregate_cooccurrences(
        handed.filter("is_heavy").withColumn("b", explode("partners")),
        "a",
        "b",
        "needed",
    )
    heavy_counts = heavy_counts.filter("occasions >= needed").drop("needed")

    spark = handed.sparkSession
    num_buckets = max(
        4 * spark.sparkContext.defaultParallelism, entries // tuning.entries_per_bucket
    )
    bucketed = handed.filter("NOT is_heavy").withColumn(
        "bucket", pmod(xxhash64("a"), lit(num_buckets)).cast("int")
    )
    partitioned = bucketed.repartitionById(
        min(get_shuffle_partitions(spark), num_buckets // 4), "bucket"
    )
    return (
        partitioned.groupBy("bucket")
        .applyInArrow(_aggregate_bucket_cooccurrences, heavy_counts.schema)
        .unionByName(heavy_counts)
    )


def _add_skipped_cooccurrences(
    candidates: DataFrame,
    skipped: DataFrame,
    member_lists: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Add the co-occurrences from each member's skipped groups, looking up only the candidate pairs."""
    probes = spread_join(candidates.select("a", "b"), skipped, "a")
    group_members = filter_by_keys(member_lists, skipped.select(*group_cols)).select(
        explode("members").alias("b"), *group_cols
    )
    skipped_counts = _aggregate_cooccurrences(
        probes.join(group_members.hint("merge"), ["b", *group_cols], "left_semi"),
        "a",
        "b",
    )
    by_pair = candidates.unionByName(skipped_counts).groupBy("a", "b")
    return by_pair.agg(
        F.sum("occasions").alias("occasions"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def _aggregate_cooccurrences(cooccurrences: DataFrame, *by: str) -> DataFrame:
    aggregations = count_distinct("occasion"), F.min("occasion"), F.max("occasion")
    return (
        cooccurrences.groupBy(*by)
        .agg(*aggregations)
        .toDF(*by, "occasions", "first", "last")
    )


def _aggregate_bucket_cooccurrences(handed: pa.Table) -> pa.Table:
    """Compute :func:`_aggregate_cooccurrences` in memory for one bucket, keeping the pairs that reach ``needed``.

    Each co-occurrence is encoded as an integer, so that sorting makes those of the same pair contiguous.
    """
    partner_lists = handed["partners"].combine_chunks()
    row_indices = pc.list_parent_indices(partner_lists).to_numpy()
    members = handed["a"].combine_chunks().dictionary_encode()
    partners = partner_lists.flatten().dictionary_encode()
    occasions = handed["occasion"].unique().sort()
    if (
        len(members.dictionary) * len(partners.dictionary) * len(occasions)
        > np.iinfo(np.int64).max
    ):
        is_even = members.indices.to_numpy() % 2 == 0
        return pa.concat_tables(
            _aggregate_bucket_cooccurrences(handed.filter(mask))
            for mask in (is_even, ~is_even)
        )

    pair_codes = (
        members.indices.to_numpy().astype(np.int64)[row_indices]
        * len(partners.dictionary)
        + partners.indices.to_numpy()
    )
    encoded = np.sort(
        pair_codes * len(occasions)
        + pc.index_in(handed["occasion"], occasions).to_numpy()[row_indices]
    )
    pair_codes, occasion_indices = np.divmod(
        encoded[np.diff(encoded, prepend=-1) != 0], len(occasions)
    )
    starts = np.flatnonzero(np.diff(pair_codes, prepend=-1))
    counts = np.diff(starts, append=len(pair_codes))
    a, b = np.divmod(pair_codes[starts], len(partners.dictionary))

    min_counts = np.empty(len(members.dictionary), np.int64)
    min_counts[members.indices.to_numpy()] = handed["needed"].to_numpy()
    is_frequent = counts >= min_counts[a]
    return pa.table(
        {
            "a": members.dictionary.take(a[is_frequent]),
            "b": partners.dictionary.take(b[is_frequent]),
            "occasions": counts[is_frequent],
            "first": occasions.take(occasion_indices[starts[is_frequent]]),
            "last": occasions.take(
                occasion_indices[starts[is_frequent] + counts[is_frequent] - 1]
            ),
        }
    )
