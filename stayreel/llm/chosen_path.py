"""Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

As in the paper, a set's tokens are the values of its MinHash sketch. Each run starts with all sets in one bucket and
splits it recursively: it samples sketch positions, and sets that share a token at a position form a child bucket.
Each bucket samples 1 / threshold positions on average, so similar pairs stay together on some path while dissimilar
pairs separate quickly. Small buckets are searched by brute force, and independent runs are added until the target
recall is reached.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stayreel.llm.batches import (
    list_lengths,
    map_batches,
    splitmix64,
    slice_by_weight,
    expand_spans,
)
from stayreel.llm.shingles import SKETCH_SIZE, sketch_matrix
from stayreel.operators.graphs import merge_trees
from stayreel.operators.joins import spread_join
from stayreel.sources.workspace import materialize

# A set's paths depend only on its own tokens, so several levels can be computed per shuffle.
_LEVELS_PER_SHUFFLE = 4

_MEMBERS_PER_BATCH = 50_000
_MEMBER_SAMPLE_SIZE = 64


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the Chosen Path similarity join.

    ``recall`` is the minimum probability of finding a pair whose similarity is exactly ``threshold``. Buckets with
    more than roughly ``bucket_limit`` sets are split further, which affects cost but not recall.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    bucket_limit: int = 1_000

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit > 1
        ):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1), and bucket_limit above 1"
            )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching positions between two sketches. Uses half of the false-negative budget."""
        return max(
            1,
            int(np.cumsum(self._agreement_odds()).searchsorted((1 - self.recall) / 2)),
        )

    def recall_after(self, depths: Sequence[int]) -> float:
        """Return the recall of runs with these maximum depths, modeling shared paths as a branching process."""
        survival_prob, (extra_branch_prob, min_branches) = np.arange(
            SKETCH_SIZE + 1
        ) / SKETCH_SIZE, math.modf(1 / self.threshold)
        extinction_by_depth = [np.zeros_like(survival_prob)]
        for _ in range(max(depths, default=0)):
            branch_extinction = 1 - survival_prob * (1 - extinction_by_depth[-1])
            extinction_by_depth.append(
                branch_extinction**min_branches
                * (1 - extra_branch_prob * (1 - branch_extinction))
            )
        miss_prob = math.prod(
            (extinction_by_depth[depth] for depth in depths),
            start=np.ones_like(survival_prob),
        )
        return float(
            (self._agreement_odds() * (1 - miss_prob))[self.least_agreement :].sum()
        )

    def runs_missing(self, depths: Sequence[int], spare: int = 0) -> int:
        """Return the number of additional runs needed to reach the target recall.

        Assumes that ``spare`` of them take two shuffles and the rest finish after one.
        """
        for extra_runs in range(1_000):
            expected_depths = [
                _LEVELS_PER_SHUFFLE * (2 if run < spare else 1)
                for run in range(extra_runs)
            ]
            if self.recall_after([*depths, *expected_depths]) >= self.recall:
                return extra_runs
        raise ValueError(
            f"a recall of {self.recall} is out of reach at a threshold of {self.threshold}"
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching positions for a pair at the threshold."""
        p, size = self.threshold, SKETCH_SIZE
        return np.array(
            [
                math.comb(size, n) * p**n * (1 - p) ** (size - n)
                for n in range(size + 1)
            ],
            float,
        )


def find_candidate_edges(sets: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return edges (``a``, ``b``) that connect similar ``sets`` (``node``, ``sketch``), directly or transitively.

    Each bucket emits a spanning forest of its candidates instead of all pairs, so the edge count grows linearly with
    the number of sets.
    """
    sets, edge_dfs, depths = sets.select("node", "sketch"), [], {}
    while config.runs_missing(list(depths.values())):
        # Assume some runs go deeper. For most corpora this avoids a second pass for just one or two extra runs.
        num_runs = config.runs_missing(
            list(depths.values()), spare=config.runs_missing(list(depths.values())) // 3
        )
        runs = range(len(depths), len(depths) + num_runs)
        root_paths = array(
            *[
                struct(lit(run).alias("run"), xxhash64(lit(run)).alias("path"))
                for run in runs
            ]
        )
        pending_sets = sets.withColumn("paths", root_paths)
        while runs:
            depths |= {run: depths.get(run, 0) + _LEVELS_PER_SHUFFLE for run in runs}
            new_edge_dfs, pending_sets, runs = _settle(
                materialize(_split_buckets(pending_sets, config.threshold)),
                pending_sets,
                config,
            )
            edge_dfs += new_edge_dfs
    return functools.reduce(DataFrame.union, edge_dfs)


def _split_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Extend each set's ``paths`` by several levels and return its bucket memberships (``run``, ``path``, ``node``)."""

    def extend_paths(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = sketch_matrix(batch["sketch"])
        start_paths = batch["paths"].flatten()
        row, run = (
            pc.list_parent_indices(batch["paths"]).to_numpy(),
            start_paths.field("run").to_numpy(),
        )
        path = start_paths.field("path").to_numpy().view(np.uint64)
        for _ in range(_LEVELS_PER_SHUFFLE):
            branch_counts = (1 / threshold + splitmix64(path) / 2.0**64).astype(
                np.int64
            )
            branch_ids = expand_spans(
                np.ones_like(branch_counts), branch_counts
            ).astype(np.uint64)
            row, run, path = (
                np.repeat(values, branch_counts) for values in (row, run, path)
            )
            branch_hash = splitmix64(path ^ branch_ids)
            path = splitmix64(branch_hash + tokens[row, branch_hash % SKETCH_SIZE])
        return pa.record_batch(
            {"run": run, "path": path.view(np.int64), "node": batch["node"].take(row)}
        )

    return map_batches(
        sets,
        lambda batches: map(extend_paths, batches),
        "run int, path bigint, node bigint",
    )


def _settle(
    members: DataFrame, sets: DataFrame, config: ChosenPathConfig
) -> tuple[list[DataFrame], DataFrame, list[int]]:
    """Return the edges from finished buckets, the sets that need further splitting, and the runs still active.

    Splitting cannot shrink an oversized bucket with high average similarity, so all of its sets become candidates.
    Size and similarity are estimated from samples. The estimates only select the search strategy; no bucket is skipped.
    """
    sets = sets.select("node", "sketch")
    sample_hash = xxhash64("path", "node")
    sample_interval = max(1, config.bucket_limit // _MEMBER_SAMPLE_SIZE)
    sampled_members = members.filter(pmod(sample_hash, sample_interval) == 0).groupBy(
        "run", "path"
    )
    bucket_sizes = sampled_members.agg(
        (count("*") * sample_interval).alias("size"), F.min("node").alias("hub")
    )
    large_buckets = materialize(bucket_sizes.filter(col("size") > config.bucket_limit))
    if large_buckets.isEmpty():
        return (
            [_compare_within_buckets(members, sets, config.least_agreement)],
            sets,
            [],
        )
    edges = _compare_within_buckets(
        spread_join(members, large_buckets, ["run", "path"], "left_anti"),
        sets,
        config.least_agreement,
    )

    large_bucket_members = materialize(
        spread_join(members, large_buckets, ["run", "path"]).join(sets, "node")
    )
    samples = large_bucket_members.filter(
        pmod(sample_hash, "size") < _MEMBER_SAMPLE_SIZE
    ).groupBy("run", "path")
    agreement = arrow_udf(_mean_agreement, "double")(collect_list("sketch"))
    density_flags = materialize(
        samples.agg((agreement >= config.least_agreement).alias("is_dense"))
    )

    flagged_members = spread_join(large_bucket_members, density_flags, ["run", "path"])
    paths = collect_list(struct("run", "path")).alias("paths")
    pending_sets = (
        flagged_members.filter("NOT is_dense").groupBy("node", "sketch").agg(paths)
    )
    active_runs = (
        density_flags.filter("NOT is_dense").agg(collect_set("run")).first()[0]
    )
    return (
        [edges, flagged_members.filter("is_dense").select("node", "hub")],
        materialize(pending_sets) if active_runs else sets,
        active_runs,
    )


def _mean_agreement(samples: pa.Array) -> pa.Array:
    def mean_pairwise_matches(tokens: np.ndarray) -> float:
        return ((tokens[:, None] == tokens).sum() - tokens.size) / max(
            1, len(tokens) * (len(tokens) - 1)
        )

    return pa.array(
        [mean_pairwise_matches(sketch_matrix(sample.values)) for sample in samples],
        pa.float64(),
    )


def _compare_within_buckets(
    members: DataFrame, sets: DataFrame, min_agreement: int
) -> DataFrame:
    """Compare sketches pairwise within each small bucket, skipping pairs that are already connected."""

    def build_spanning_forest(buckets: pa.ListArray) -> pa.RecordBatch:
        flat_members = buckets.flatten()
        bucket_ids = np.append(pc.list_parent_indices(buckets).to_numpy(), -1)
        nodes, node_idx = np.unique(
            flat_members.field("node").to_numpy(), return_inverse=True
        )
        tokens = sketch_matrix(flat_members.field("sketch"))
        roots = np.arange(len(nodes))
        left_idx = np.arange(len(flat_members))
        for offset in range(1, list_lengths(buckets).max()):
            left_idx = left_idx[bucket_ids[left_idx] == bucket_ids[left_idx + offset]]
            unconnected = left_idx[
                roots[node_idx[left_idx]] != roots[node_idx[left_idx + offset]]
            ]
            similar = unconnected[
                (tokens[unconnected] == tokens[unconnected + offset]).sum(axis=1)
                >= min_agreement
            ]
            roots = merge_trees(roots, node_idx[similar], node_idx[similar + offset])
        is_non_root = roots != np.arange(len(nodes))
        return pa.record_batch(
            {"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]}
        )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in (batch["members"] for batch in batches):
            yield from (
                build_spanning_forest(buckets[chunk])
                for chunk in slice_by_weight(list_lengths(buckets), _MEMBERS_PER_BATCH)
            )

    # Nearly all buckets are singletons, and many others repeat across runs. Drop both before joining the sketches.
    bucket_nodes = (
        members.repartition("path")
        .groupBy("path")
        .agg(sort_array(collect_list("node")).alias("nodes"))
    )
    multi_node_buckets = bucket_nodes.filter(F.size("nodes") > 1).select(
        xxhash64("nodes").alias("bucket"), "nodes"
    )
    distinct_members = (
        multi_node_buckets.select("bucket", explode("nodes").alias("node"))
        .repartition("node")
        .distinct()
    )
    sketches = collect_list(struct("node", "sketch")).alias("members")
    buckets = distinct_members.join(sets, "node").groupBy("bucket").agg(sketches)
    return map_batches(buckets.select("members"), find_edges, "a bigint, b bigint")
