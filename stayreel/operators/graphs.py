"""Connected components and PageRank on edge tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from stayreel.operators.fixed_point import solve_fixed_point
from stayreel.operators.joins import spread_join
from stayreel.operators.pairs import canonicalize_pairs
from stayreel.sources.workspace import materialize


def connected_components(
    edges: DataFrame, edges_per_block: int = 1_000_000, max_final_edges: int = 10_000
) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``, the smallest reachable node.

    Uses randomized contraction. Tasks read their edges in blocks, and every node merges into the node with the
    smallest hash reachable within a block. Each pass removes at least a constant fraction of the nodes, so even a
    long chain takes a logarithmic number of ever smaller passes, and the edges of a high-degree node stay
    distributed across all tasks. A single task finishes once at most ``max_final_edges`` remain and fit in one block.
    """
    edges = materialize(canonicalize_pairs(edges.select("a", "b").dropna()).distinct())
    merge_history: list[DataFrame] = []
    while edges.count() > min(max_final_edges, edges_per_block):
        candidates = _find_merge_candidates(
            edges, lambda node: xxhash64(lit(len(merge_history)), node), edges_per_block
        )
        merges = materialize(
            candidates.groupBy("node").agg(
                F.min(struct("hash", "merged"))["merged"].alias("merged")
            )
        )
        merge_history.append(merges)
        for side in ("a", "b"):
            edges = spread_join(
                edges.withColumnRenamed(side, "node"), merges.toDF("node", side), "node"
            ).drop("node")
        edges = materialize(canonicalize_pairs(edges.filter("a != b")).distinct())

    # With a constant hash, the tie-break selects the smallest node as the root.
    final_merges = _find_merge_candidates(
        edges.coalesce(1), lambda _: lit(0).cast("long"), edges_per_block
    )
    groups = materialize(final_merges.select("node", col("merged").alias("group")))
    if not merge_history:
        return groups.toDF("node", "component")
    for merges in reversed(merge_history):
        resolved = spread_join(merges, groups.toDF("merged", "group"), "merged", "left")
        groups = materialize(
            resolved.select("node", coalesce("group", "merged").alias("group"))
        )
    component_ids = groups.groupBy("group").agg(F.min("node").alias("component"))
    return spread_join(groups, component_ids, "group").select("node", "component")


def _find_merge_candidates(
    edges: DataFrame, hash_fn: Callable[[str], Column], edges_per_block: int
) -> DataFrame:
    """For each block of edges, return every ``node`` with its merge candidate (``merged``) and the candidate's ``hash``."""

    def find_roots_per_block(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= edges_per_block:
                yield from _find_min_hash_roots(
                    pa.Table.from_batches(block)
                ).to_batches()
                block = []
        if block:
            yield from _find_min_hash_roots(pa.Table.from_batches(block)).to_batches()

    hashed = edges.withColumns({f"hash_{side}": hash_fn(side) for side in ("a", "b")})
    node_type = edges.schema["a"].dataType.simpleString()
    return hashed.mapInArrow(
        find_roots_per_block, f"node {node_type}, hash bigint, merged {node_type}"
    )


def _find_min_hash_roots(edges: pa.Table) -> pa.Table:
    """Map each node in a block of edges to the node with the smallest hash in its component within that block."""
    endpoints = pa.concat_tables(
        pa.table({"hash": edges[f"hash_{side}"], "node": edges[side]})
        for side in ("a", "b")
    )
    nodes = endpoints.group_by(["hash", "node"], use_threads=False).aggregate([])
    nodes = nodes.sort_by([("hash", "ascending"), ("node", "ascending")])
    a, b = (pc.index_in(edges[side], nodes["node"]).to_numpy() for side in ("a", "b"))
    roots = merge_trees(np.arange(len(nodes)), a, b)
    return pa.table(
        {
            "node": nodes["node"],
            "hash": nodes["hash"].take(roots),
            "merged": nodes["node"].take(roots),
        }
    )


def merge_trees(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find over the edges, keeping the smaller root, and return each node's root. Mutates ``roots``."""
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from edges (``source``, ``target``, ``weight``).

    A dangling node distributes its score equally among all nodes. Like teleportation, this adds the same amount to
    every node, so both only scale the solution: it is computed without them and then normalized to sum to 1.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = spread_join(edges, out_weights, "source").withColumn(
        "weight", damping * col("weight") / col("outflow")
    )
    raw_scores = solve_fixed_point(
        [transitions.drop("outflow")], nodes.select("node", lit(1.0).alias("constant"))
    )
    total = raw_scores.agg(F.sum("value")).first()[0]
    return raw_scores.select("node", (col("value") / lit(total)).alias("score"))
