"""Exact top-k set similarity join."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
    when,
)

from stayreel.operators.cooccurrence import frequent_pairs
from stayreel.operators.joins import spread_join
from stayreel.operators.pairs import symmetrize_pairs, canonicalize_pairs
from stayreel.operators.ranking import top_k
from stayreel.sources.workspace import materialize

# Limits the size of the broadcast hub table and of each set's hub array. Any further hubs are treated as non-hubs.
_MAX_HUBS = 1_000

# An element in at most this many sets is never treated as a hub, unless the caller passes a lower hub_size.
_NON_HUB_SIZE_LIMIT = 1_500


def find_top_partners(
    memberships: DataFrame,
    set_col: str,
    element_col: str,
    k: int,
    min_shared: int,
    hub_size: int | None = None,
) -> DataFrame:
    """For each set ``a``, return the ``k`` sets ``b`` with the highest Jaccard ``similarity``, and their ``rank``.

    Only pairs with at least ``min_shared`` elements in common (``shared``) qualify. Ties go to the lower ``b``.

    A non-hub element adds one to the overlap of each pair among the few sets that contain it. A hub, an element in more
    than ``hub_size`` sets, would generate a quadratic number of pairs, so it is excluded from that step. Instead, each
    set stores an array of its hubs, and the intersection of the two arrays is added to the overlap. The result is exact.
    """
    edges = memberships.select(
        col(set_col).alias("set"), col(element_col).alias("element")
    )
    edges = materialize(edges.dropna().distinct())
    hubs = materialize(_find_hubs(edges, hub_size))
    hub_count = hubs.count()

    flagged_edges = edges.join(broadcast(hubs), "element", "left")
    is_hub = col("count").isNotNull()
    hub_list = sort_array(collect_list(when(is_hub, col("element"))))
    sets = flagged_edges.groupBy("set").agg(
        count("*").alias("size"), hub_list.alias("hubs")
    )
    sets = materialize(sets.filter(col("size") >= min_shared))

    # A set cannot share more hubs than it contains, so the threshold is unchanged for sets without hubs.
    sets_with_hubs = (
        sets.select("set", size("hubs")).toDF("a", "credit").filter("credit > 0")
    )
    credits = materialize(sets_with_hubs) if hub_count else None
    non_hub_pairs = frequent_pairs(
        flagged_edges.filter(~is_hub), "set", "element", min_shared, credits=credits
    )
    pairs = non_hub_pairs.select("a", "b", col("occasions").alias("shared"))
    if hub_count >= min_shared:
        pairs = pairs.unionByName(
            _find_hub_only_pairs(sets, k, min_shared).withColumn("shared", lit(0))
        )
        pairs = materialize(
            pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
        )

    for side in ("a", "b"):
        pairs = spread_join(
            pairs, sets.toDF(side, f"size_{side}", f"hubs_{side}"), side
        )
    overlaps = pairs.withColumn(
        "shared", col("shared") + size(array_intersect("hubs_a", "hubs_b"))
    )
    similarity = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    scored = overlaps.filter(col("shared") >= min_shared).select(
        "a", "b", "shared", similarity.alias("similarity")
    )
    return top_k(symmetrize_pairs(scored), ["a"], [desc("similarity"), "b"], k)


def _find_hubs(edges: DataFrame, hub_size: int | None) -> DataFrame:
    """Return the elements that occur in more than ``hub_size`` sets, with their ``count``.

    Each hub lowers the non-hub overlap that its sets' pairs need to remain candidates by one. So unless ``hub_size`` is
    given, an element is a hub only if it would cost more than all elements within ``_NON_HUB_SIZE_LIMIT`` combined.
    """
    element_counts = materialize(edges.groupBy("element").count())
    if hub_size is None:
        non_hub_cost = (
            element_counts.filter(col("count") <= _NON_HUB_SIZE_LIMIT)
            .agg(F.sum(col("count") ** 2))
            .first()[0]
        )
        hub_size = max(_NON_HUB_SIZE_LIMIT, math.isqrt(int(non_hub_cost or 0)))
    return (
        element_counts.filter(col("count") > hub_size)
        .orderBy(desc("count"), "element")
        .limit(_MAX_HUBS)
    )


def _find_hub_only_pairs(sets: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return the candidate pairs that could rank in a top ``k`` despite sharing only hubs.

    Sets with identical hubs are grouped into a ``family``. Among the sets that share the same number of hubs with a
    family, the smallest are the most similar. So it is enough to keep ``k`` of them, plus one to allow for a self-match.
    """
    members = sets.filter(size("hubs") >= min_shared).withColumn(
        "family", sha2(to_json("hubs"), 256)
    )
    smallest_sets = materialize(top_k(members, ["family"], ["size", "set"], k + 1))
    families = smallest_sets.filter("rank = 1")

    family_pairs = frequent_pairs(
        families.select("family", explode("hubs").alias("hub")),
        "family",
        "hub",
        min_shared,
    )
    self_pairs = families.select("family", "family", size("hubs"))
    family_pairs = symmetrize_pairs(family_pairs.select("a", "b", "occasions")).union(
        self_pairs
    )
    candidates = spread_join(
        family_pairs, smallest_sets.select(col("family").alias("b"), "set", "size"), "b"
    )
    top_candidates = materialize(
        top_k(candidates, ["a", "occasions"], ["size", "set"], k + 1).select("a", "set")
    )
    pairs = spread_join(
        members.select("family", col("set").alias("a")),
        top_candidates.toDF("family", "b"),
        "family",
    )
    return canonicalize_pairs(pairs.filter("a != b").select("a", "b"))
