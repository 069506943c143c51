"""Compute exact link counts within neighbourhoods of candidate texts, without materializing a row per link.

Each neighbourhood is partitioned into tiles, and each tile pair is compared independently. On its own, that would be
quadratic for a large cluster of near duplicates, so texts in a large neighbourhood are first compared with its
centroid: the shingles present in most of its texts. Texts close enough to the centroid form the core, where every pair
is known to be linked without a comparison. The remaining texts form the rim. A long chain of revisions falls entirely
in the rim; in that case, prefix filtering sends each text only to the tiles that may contain a
match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stayreel.llm.batches import apply_text_udf, to_python_strings, slice_texts
from stayreel.llm.shingles import compute_overlap_matrix, shingle_sets
from stayreel.operators.graphs import merge_trees
from stayreel.operators.joins import spread_join
from stayreel.session import get_shuffle_partitions
from stayreel.sources.workspace import materialize

_BYTES_PER_TILE = 2**21

# The choice of centroid doesn't affect the links found. A larger sample only makes the core larger.
_TEXTS_PER_CENTRE = 15

# Up to this many rim tiles, comparing against all of them is cheaper than prefix filtering.
_FEW_TILES = 32

# Approximate maximum size of a subgroup (texts routed together) as a fraction of a tile, so hashing keeps tiles balanced.
_SUBGROUP_FRACTION = 0.25


def count_links(
    members: DataFrame, width: int, threshold: float, texts_per_tile: int
) -> DataFrame:
    """Return rows of a linked text's ``digest``, a partial ``links`` count, and a connected text's digest as ``root``.

    ``members`` has one row per distinct ``text``, with its ``digest``, ``bytes``, ``copies`` and neighbourhood id
    (``component``). A link to a text is counted once per copy of that text.
    """
    members = materialize(members)
    component_sizes = members.groupBy("component").agg(
        count("*"), _num_tiles(lit(True), texts_per_tile)
    )
    large = materialize(
        component_sizes.toDF("component", "size", "tiles").filter("tiles > 1")
    )
    if large.isEmpty():
        return _compare(
            members.withColumns({"tile": lit(0), "other": lit(0)}), width, threshold
        )

    core_texts = materialize(_find_core_texts(members, large, width, threshold))
    core_totals = materialize(
        core_texts.groupBy("component").agg(
            F.sum("copies").alias("total"), F.min("digest").alias("root")
        )
    )
    core_links = spread_join(core_texts, core_totals, "component").selectExpr(
        "digest", "total - copies AS links", "root"
    )
    with_core_flag = members.join(
        core_texts.select("digest", lit(True).alias("is_core")), "digest", "left"
    )
    tiled = _assign_tile_pairs(
        with_core_flag.fillna(False, "is_core"), width, threshold, texts_per_tile
    )
    return core_links.union(_compare(tiled, width, threshold))


def _num_tiles(
    condition: Column, texts_per_tile: int, fill_fraction: float = 1.0
) -> Column:
    num_texts = count_if(condition)
    total_bytes = F.sum(when(condition, col("bytes")))
    return least(
        num_texts,
        ceil(
            greatest(num_texts / texts_per_tile, total_bytes / _BYTES_PER_TILE)
            / fill_fraction
        ),
    )


def _find_core_texts(
    members: DataFrame, large: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the texts with 2 (m + t e) < (1 - t) c, given m missing and e extra shingles against a centroid of size c.

    Any two such texts share at least c - m - m' of at most c + e + e' shingles, a ratio above the threshold t.
    """

    def compute_centroids(samples: pa.Array) -> pa.Array:
        def find_majority_shingles(texts: pa.Array) -> bytes:
            shingles, doc_freqs = np.unique(
                np.concatenate(shingle_sets(texts, width)), return_counts=True
            )
            return shingles[2 * doc_freqs > len(texts)].tobytes()

        return pa.array(
            [find_majority_shingles(sample.values) for sample in samples], pa.binary()
        )

    def is_near_centroid(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        def exceeds_threshold(shingles: np.ndarray, centroid: np.ndarray) -> bool:
            overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
            return (2 * overlap - len(centroid)) / max(
                1, len(centroid) + 2 * (len(shingles) - overlap)
            ) > threshold

        batches = (
            zip(shingle_sets(texts[chunk], width), to_python_strings(centroids[chunk]))
            for chunk in slice_texts(texts)
        )
        return pa.array(
            [
                exceeds_threshold(shingles, np.frombuffer(centroid, np.uint64))
                for batch in batches
                for shingles, centroid in batch
            ]
        )

    sampled = spread_join(members, large, "component").filter(
        pmod(F.hash("digest"), "size") < _TEXTS_PER_CENTRE
    )
    centroids = sampled.groupBy("component").agg(
        arrow_udf(compute_centroids, "binary")(collect_list("text")).alias("centre")
    )
    with_centroid = spread_join(members, materialize(centroids), "component")
    return with_centroid.filter(
        arrow_udf(is_near_centroid, "boolean")("text", "centre")
    ).select("component", "digest", "copies")


def _assign_tile_pairs(
    members: DataFrame, width: int, threshold: float, texts_per_tile: int
) -> DataFrame:
    """Assign each text a ``tile`` and emit a row per ``other`` tile to compare it with, skipping core-core pairs."""
    is_core = col("is_core")
    rim_tiles = col("rim_tiles")
    core_tiles = col("core_tiles")
    count_exprs = _num_tiles(~is_core, texts_per_tile), _num_tiles(
        is_core, texts_per_tile
    )
    tile_counts = materialize(
        members.groupBy("component")
        .agg(*count_exprs)
        .toDF("component", "rim_tiles", "core_tiles")
    )
    other_tiles = sequence(
        lit(0), when(is_core, rim_tiles).otherwise(rim_tiles + core_tiles) - 1
    )
    small_rim_members = spread_join(
        members, tile_counts.filter(rim_tiles.between(1, _FEW_TILES)), "component"
    )
    tiled = small_rim_members.withColumn("tile", _tile_id("digest")).withColumn(
        "other", explode(other_tiles)
    )

    large_rim_components = tile_counts.filter(rim_tiles > _FEW_TILES)
    if large_rim_components.isEmpty():
        return tiled
    prefix_filtered = _prefix_filter_tile_pairs(
        spread_join(members, large_rim_components, "component"),
        width,
        threshold,
        texts_per_tile,
    )
    return tiled.union(prefix_filtered.select(*tiled.columns))


def _tile_id(key: str) -> Column:
    """Hash ``key`` to a rim tile for rim texts or a core tile for core texts. Core tile ids follow the rim tile ids."""
    key_hash = xxhash64(key)
    rim_tiles = col("rim_tiles")
    return when(col("is_core"), rim_tiles + pmod(key_hash, "core_tiles")).otherwise(
        pmod(key_hash, rim_tiles)
    )


def _prefix_filter_tile_pairs(
    members: DataFrame, width: int, threshold: float, texts_per_tile: int
) -> DataFrame:
    """Like :func:`_assign_tile_pairs`, but pair a text only with tiles that share a prefix shingle with its subgroup.

    A text's prefix (``marks``) is its lowest-hash shingles, one more than a matching text can be missing. The lowest
    common shingle of two linked texts is therefore in both prefixes, so no link is lost. A subgroup (``bunch``) holds
    texts with the same first prefix shingle, which tend to be similar.
    """

    def compute_prefixes(texts: pa.Array) -> list[np.ndarray]:
        return [
            shingles[: len(shingles) - int(threshold * len(shingles)) + 1].view(
                np.int64
            )
            for shingles in shingle_sets(texts, width)
        ]

    with_prefix = materialize(
        members.withColumn(
            "marks", apply_text_udf(compute_prefixes, "array<bigint>", col("text"))
        )
    )
    with_prefix = with_prefix.withColumn(
        "kind", xxhash64("component", "is_core", col("marks")[0])
    )
    subgroup_counts = with_prefix.groupBy("kind").agg(
        _num_tiles(lit(True), texts_per_tile, _SUBGROUP_FRACTION).alias("bunches")
    )
    subgroup_id = xxhash64("kind", pmod(xxhash64("digest"), "bunches"))
    with_subgroup = spread_join(
        with_prefix, materialize(subgroup_counts), "kind"
    ).withColumn("bunch", subgroup_id)
    tiled = with_subgroup.withColumn("tile", _tile_id("bunch"))

    is_core = col("is_core")
    tile = col("tile")
    join_keys = ["component", "mark"]
    postings = materialize(
        tiled.select(
            "component", "bunch", is_core, tile, explode("marks").alias("mark")
        ).distinct()
    )
    tile_set_exprs = collect_set(tile).alias("all"), collect_set(
        when(~is_core, tile)
    ).alias("rim")
    inverted_index = materialize(postings.groupBy(*join_keys).agg(*tile_set_exprs))
    other_tiles = explode(when(is_core, col("rim")).otherwise(col("all")))
    candidate_tiles = (
        spread_join(postings, inverted_index, join_keys)
        .select("bunch", other_tiles.alias("other"))
        .distinct()
    )
    return tiled.join(candidate_tiles.hint("merge"), "bunch")


def _compare(tiled: DataFrame, width: int, threshold: float) -> DataFrame:
    def count_tile_pair_links(tile_pair: pa.Table) -> pa.Table:
        overlap = compute_overlap_matrix(tile_pair["text"].combine_chunks(), width)
        set_sizes = overlap.diagonal()
        tile_ids = tile_pair["tile"].to_numpy()
        is_link = overlap / (set_sizes[:, None] + set_sizes - overlap) >= threshold
        # Links within a tile are counted only when that tile is paired with itself.
        if tile_pair["lower"][0] != tile_pair["upper"][0]:
            is_link &= tile_ids[:, None] != tile_ids
        np.fill_diagonal(is_link, False)
        roots = merge_trees(np.arange(len(tile_pair)), *np.nonzero(np.triu(is_link)))
        link_counts = is_link @ tile_pair["copies"].to_numpy()
        return pa.table(
            {
                "digest": tile_pair["digest"],
                "links": link_counts,
                "root": tile_pair["digest"].take(roots),
            }
        ).filter(link_counts > 0)

    lower = least("tile", "other")
    upper = greatest("tile", "other")
    num_partitions = get_shuffle_partitions(tiled.sparkSession)
    # Distribute the tile pairs of a large neighbourhood round-robin across partitions.
    partition_id = pmod(
        F.hash("component") + upper * (upper + 1) / 2 + lower, num_partitions
    ).cast("int")
    group_cols = {
        "task": partition_id,
        "component": col("component"),
        "lower": lower,
        "upper": upper,
    }
    partitioned = (
        tiled.withColumns(group_cols)
        .select(*group_cols, "tile", "digest", "copies", "text")
        .repartitionById(num_partitions, "task")
    )
    return partitioned.groupBy(*group_cols).applyInArrow(
        count_tile_pair_links, "digest binary, links bigint, root binary"
    )
