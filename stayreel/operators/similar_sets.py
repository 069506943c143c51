"""Near-duplicate set detection using MinHash LSH with exact Jaccard verification."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    xxhash64,
)

from stayreel.operators.joins import HotKeys, filter_by_keys, spread_join
from stayreel.operators.ordering import running_sum
from stayreel.operators.pairs import canonicalize_pairs, generate_tiled_pairs
from stayreel.session import choose_num_partitions
from stayreel.sources.workspace import materialize

# For a pair exactly at the threshold: the minimum probability of colliding in a given band, and the false negative rate.
_BUCKET_PROBABILITY = 0.15
_MISS_PROBABILITY = 0.003

# Signatures are computed in parts because Spark generates slow code for much wider aggregations.
_MINHASHES_PER_PART = 40

# Prevents floating-point error from excluding a pair that lies exactly on a bound.
_FLOAT_TOLERANCE = 1e-12


def find_similar_sets(
    memberships: DataFrame,
    set_col: str,
    element_col: str,
    threshold: float,
    min_size: int = 1,
    crowd: int = 64,
) -> DataFrame:
    """Return pairs ``a`` < ``b`` with Jaccard ``similarity`` of at least ``threshold``, and their ``shared`` element count.

    There are no false positives and the returned values are exact. The false negative rate is 0.3% at the threshold
    and far lower for more similar pairs. Identical sets are deduplicated to one canonical set for the search, and
    buckets with more than ``crowd`` sets are split before candidate pairs are generated.
    """
    sets, pairs = _find_similar_canonical_sets(
        memberships, set_col, element_col, threshold, min_size, crowd
    )
    for side in ("a", "b"):
        canonical_mapping = sets.select("original", col("set").alias(side))
        pairs = spread_join(
            canonical_mapping, pairs.withColumnRenamed(side, "original"), "original"
        ).drop("original")

    duplicate_pairs = generate_tiled_pairs(sets, ["original", "size"], "set")
    duplicate_pairs = duplicate_pairs.select(
        "a", "b", col("size").alias("shared"), lit(1.0).alias("similarity")
    )
    return duplicate_pairs.unionByName(canonicalize_pairs(pairs))


def find_similar_set_edges(
    memberships: DataFrame,
    set_col: str,
    element_col: str,
    threshold: float,
    min_size: int = 1,
    crowd: int = 64,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as :func:`find_similar_sets`, using one edge per duplicate set."""
    sets, pairs = _find_similar_canonical_sets(
        memberships, set_col, element_col, threshold, min_size, crowd
    )
    return pairs.select("a", "b").union(
        sets.filter("set != original").select("original", "set")
    )


def _find_similar_canonical_sets(
    memberships: DataFrame,
    set_col: str,
    element_col: str,
    threshold: float,
    min_size: int,
    crowd: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the result of :func:`compute_set_signatures` and the pairs of canonical sets that meet the threshold."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    edges = memberships.select(
        col(set_col).alias("set"), col(element_col).alias("element")
    )
    edges = materialize(edges.dropna().distinct())
    sets = compute_set_signatures(edges, min_size)
    canonical_sets = sets.filter("set = original").drop("original")

    buckets = _find_candidate_buckets(
        materialize(_buckets(edges, canonical_sets, threshold)), edges, threshold, crowd
    )
    pairs = _compute_similarity(
        materialize(_generate_candidate_pairs(buckets, threshold)), edges
    )
    return sets, pairs.filter(col("similarity") >= threshold)


def compute_set_signatures(edges: DataFrame, min_size: int) -> DataFrame:
    """Return the ``size``, ``parities`` and ``original`` of each ``set`` with at least ``min_size`` elements.

    ``original`` is the canonical set: the lowest ID with the same elements. Each element flips one of 64 parity bits.
    """
    digest = struct(
        *[
            bit_xor(xxhash64(lit(half), "element")).alias(half)
            for half in ("low", "high")
        ]
    )
    parities = expr("bit_xor(shiftleft(1L, pmod(hash(element), 64)))")
    sets = edges.groupBy("set").agg(
        count("*").alias("size"), parities.alias("parities"), digest.alias("digest")
    )
    sets = materialize(sets.filter(col("size") >= min_size))
    canonical_ids = sets.groupBy("size", "digest").agg(F.min("set").alias("original"))
    return materialize(
        spread_join(sets, canonical_ids, ["size", "digest"]).drop("digest")
    )


def _buckets(edges: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per set and MinHash band, with that band's LSH ``bucket``."""
    rows_per_band = max(1, int(math.log(_BUCKET_PROBABILITY) / math.log(threshold)))
    num_bands = math.ceil(
        math.log(_MISS_PROBABILITY) / math.log(1 - threshold**rows_per_band)
    )
    bands_per_part = max(1, min(num_bands, _MINHASHES_PER_PART // rows_per_band))

    def build_bucket_sql(band: int) -> str:
        minhashes = [
            f"min(xxhash64(seeded ^ {band * rows_per_band + row}))"
            for row in range(rows_per_band)
        ]
        return f"xxhash64({', '.join(minhashes)})"

    # Co-locate each set's elements so that partial aggregation collapses the exploded rows before any further shuffle.
    hot_keys = HotKeys(edges, ["set"])
    partitioned = hot_keys.scatter(edges).repartition(
        choose_num_partitions(edges), *hot_keys.join_columns
    )
    parts = partitioned.withColumn(
        "part", explode(sequence(lit(1), lit(math.ceil(num_bands / bands_per_part))))
    )
    by_part = parts.withColumn("seeded", xxhash64("part", "element")).groupBy(
        "set", "part"
    )
    signatures = by_part.agg(
        array(*[expr(build_bucket_sql(band)) for band in range(bands_per_part)]).alias(
            "buckets"
        )
    )
    return signatures.join(sets, "set").select(
        *sets.columns, explode("buckets").alias("bucket")
    )


def _find_candidate_buckets(
    buckets: DataFrame, edges: DataFrame, threshold: float, crowd: int
) -> DataFrame:
    """Return the buckets with at least two sets, splitting those with more than ``crowd``."""
    bucket_sizes = materialize(
        buckets.groupBy("bucket").agg(count("*").alias("sets")).filter("sets > 1")
    )
    candidates = materialize(spread_join(buckets, bucket_sizes, "bucket"))
    is_oversized = col("sets") > crowd
    oversized = candidates.filter(is_oversized)
    if oversized.isEmpty():
        return candidates
    return materialize(
        candidates.filter(~is_oversized).unionByName(
            _split_oversized_buckets(oversized, edges, threshold)
        )
    )


def _split_oversized_buckets(
    oversized: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Split oversized buckets, which frequent elements cause, by their sets' rarest elements (prefix filtering).

    Consider the rarest element that two qualifying sets share. Every shared element is at least as frequent, and the
    overlap is at least ``threshold`` of the larger set and ``2 * threshold / (1 + threshold)`` of the smaller. So only
    elements that are rare enough in both sets are needed as keys, and the split loses no qualifying pair.
    """
    oversized_edges = materialize(
        spread_join(edges, oversized.select("set", "size").distinct(), "set")
    )
    with_counts = materialize(
        spread_join(
            oversized_edges, oversized_edges.groupBy("element").count(), "element"
        )
    )
    ranked = running_sum(with_counts, ["set"], ["count", "element"], lit(1), "rarity")
    suffix_fraction = ((col("size") - col("rarity") + 1) / col("size")).alias(
        "as_common"
    )
    prefixes = materialize(
        ranked.select("set", "element", suffix_fraction).filter(
            col("as_common") >= threshold
        )
    )

    sub_buckets = materialize(
        spread_join(prefixes, oversized, "set").withColumn(
            "bucket", xxhash64("bucket", "element")
        )
    )
    meets_smaller_set_bound = (
        col("as_common") >= 2 * threshold / (1 + threshold) - _FLOAT_TOLERANCE
    )
    return filter_by_keys(
        sub_buckets, sub_buckets.filter(meets_smaller_set_bound).select("bucket")
    ).select(*oversized.columns)


def _generate_candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that share a bucket and could meet the threshold, with the sum of their ``sizes``.

    The size difference and the Hamming distance of the parity bits are both lower bounds on the symmetric difference.
    """
    signatures = buckets.select(
        "bucket", struct("set", "size", "parities").alias("described")
    )
    pairs = generate_tiled_pairs(signatures, ["bucket"], "described")
    total_size = col("a.size") + col("b.size")
    min_difference = expr(
        "greatest(abs(a.size - b.size), bit_count(a.parities ^ b.parities))"
    )
    candidates = pairs.filter(
        (total_size - min_difference) / (total_size + min_difference) >= threshold
    )
    return (
        candidates.select("a.set", "b.set", total_size)
        .toDF("a", "b", "sizes")
        .distinct()
    )


def _compute_similarity(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the ``shared`` element count and Jaccard ``similarity`` of the candidate pairs that overlap."""
    edges_a, edges_b = (
        filter_by_keys(edges.toDF(side, "element"), candidates.select(side))
        for side in ("a", "b")
    )
    intersection = spread_join(edges_a, candidates, "a").join(
        edges_b, ["b", "element"], "left_semi"
    )
    overlaps = intersection.groupBy("a", "b", "sizes").agg(count("*").alias("shared"))
    return overlaps.withColumn(
        "similarity", col("shared") / (col("sizes") - col("shared"))
    ).drop("sizes")
