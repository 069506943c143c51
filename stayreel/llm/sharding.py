"""Split rows into sorted shards of nearly equal size using histogram sort (Kale and Krishnan, 1993).

Keys are binned by prefix, and the exact byte size of each bin is computed. Only bins that contain a boundary are
refined, until every boundary is within tolerance. Full rows are shuffled once, at the end.
"""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    get,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    row_number,
    split,
    struct,
    substring,
    unhex,
    when,
)

from stayreel.llm.documents import unwrap_row, sanitize_text
from stayreel.session import get_shuffle_partitions
from stayreel.sources.sinks import write_table
from stayreel.sources.workspace import materialize

# Bytes that a record occupies in a shard in addition to its text.
RECORD_OVERHEAD = 16

# Each refinement round computes up to this many bins, or 16 per bin being split if that is more.
_BINS_PER_ROUND = 2**16


class _HistogramBin(NamedTuple):
    least: str
    greatest: str
    bytes: int
    rows: int


class _SortPartition(NamedTuple):
    """The key range sorted by one task, with lower bound ``least`` and row offset ``first_slot`` in its shard."""

    least: str
    shard: int
    first_slot: int


class _ShardingTarget(NamedTuple):
    shards: int
    tasks_per_shard: int
    tolerance: float

    def coarse(self, bins: Sequence[_HistogramBin]) -> list[_HistogramBin]:
        """Return multi-row bins with a shard boundary too far from both edges, or with over half a task's bytes."""
        byte_offsets = _cumulative_bytes(bins)
        edges = itertools.pairwise(
            edge * self.shards / max(1, byte_offsets[-1]) for edge in byte_offsets
        )
        return [
            bin_
            for bin_, (start, end) in zip(bins, edges)
            if int(start + self.tolerance) + 1 < end - self.tolerance
            or (end - start) * self.tasks_per_shard > 0.5
            if bin_.rows > 1
        ]

    def pieces(self, bins: Sequence[_HistogramBin]) -> list[_SortPartition]:
        """Build sort partitions by assigning each bin to the task whose byte range contains its midpoint."""
        byte_offsets = _cumulative_bytes(bins)
        num_tasks = self.shards * self.tasks_per_shard
        partitions: dict[int, _SortPartition] = {}
        row_counts = [0] * self.shards
        for bin_, start in zip(bins, byte_offsets):
            task = min(
                num_tasks - 1,
                (2 * start + bin_.bytes) * num_tasks // max(1, 2 * byte_offsets[-1]),
            )
            shard = task // self.tasks_per_shard
            partitions.setdefault(
                task, _SortPartition(bin_.least, shard, row_counts[shard])
            )
            row_counts[shard] += bin_.rows
        return list(partitions.values()) or [_SortPartition("", 0, 0)]


def document_size() -> Column:
    """Return a document's size in bytes: the UTF-8 length of its text (0 if null) plus the record overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = 0.005
) -> DataFrame:
    """Shard with :func:`histogram_sort` by text hash, then id, which mixes sources and colocates duplicates."""
    key = concat(unhex(md5(sanitize_text())), sanitize_text("doc_id").cast("binary"))
    return histogram_sort(docs, key, document_size(), num_shards, tolerance)


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write sharded rows as Parquet, partitioned by shard."""
    return write_table(
        sharded_df.sortWithinPartitions("shard", "slot"),
        output_dir,
        partition_by=["shard"],
    )


def histogram_sort(
    df: DataFrame, key: Column, size: Column, num_shards: int, tolerance: float = 0.005
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous zero-based ``slot`` within it, ordered by a string or binary key.

    Each boundary is within ``tolerance`` (a fraction of the shard size) of its ideal position, or as close as whole
    rows allow. A null key sorts as an empty key, and a null size counts as 0. Rows with equal keys have no defined
    order and may be split across shards, so even a hot key is distributed. Small inputs leave some shards empty. A
    large shard is sorted by multiple tasks, since the histogram also provides each task's starting slot.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    target = _ShardingTarget(
        num_shards,
        math.ceil(get_shuffle_partitions(df.sparkSession) / num_shards),
        tolerance,
    )
    # Hex-encode the key so that each additional digit splits a bin into at most 16 bins.
    hex_key = F.hex(coalesce(key.cast("binary"), lit(b"")))
    keyed = df.select(struct("*"), hex_key, coalesce(size.cast("long"), lit(0))).toDF(
        "row", "key", "size"
    )
    bins = _refine_histogram(materialize(keyed.drop("row")), target)
    if target.coarse(bins):
        # Duplicate keys prevent further splits. Append a unique id, and materialize since it is non-deterministic.
        tiebreaker = format_string("-%016X", monotonically_increasing_id())
        keyed = materialize(keyed.withColumn("key", concat("key", tiebreaker)))
        bins = _refine_histogram(keyed, target)

    bounds, shards, first_slots = zip(*target.pieces(bins))
    part_id = col("piece")
    rank = row_number().over(Window.partitionBy("piece").orderBy("key")) - 1
    shuffled = keyed.withColumn(
        "piece", _binary_search_floor(bounds, col("key"))
    ).repartitionById(len(bounds), part_id)
    columns = {
        "shard": _array_literal(shards, "int")[part_id],
        "slot": _array_literal(first_slots, "long")[part_id] + rank,
    }
    return unwrap_row(shuffled, columns)


def _refine_histogram(
    key_sizes: DataFrame, target: _ShardingTarget
) -> list[_HistogramBin]:
    """Return sorted bins covering all keys, refined until only single-key bins can still be too coarse."""
    bins, prefix_len = _compute_histogram(key_sizes, 0), 0
    max_bins = min(_BINS_PER_ROUND, 256 * target.shards * target.tasks_per_shard)
    while coarse := {
        bin_ for bin_ in target.coarse(bins) if bin_.least != bin_.greatest
    }:
        prefixes = key_sizes.sparkSession.range(1).select(
            explode(_array_literal([bin_.least[:prefix_len] for bin_ in coarse]))
        )
        matched = key_sizes.join(
            broadcast(prefixes),
            substring("key", 1, prefix_len) == col("col"),
            "left_semi",
        )
        common_prefix_len = min(
            len(os.path.commonprefix([bin_.least, bin_.greatest])) for bin_ in coarse
        )
        prefix_len = common_prefix_len + max(
            1, ((max_bins // len(coarse)).bit_length() - 1) // 4
        )
        bins = sorted([*set(bins) - coarse, *_compute_histogram(matched, prefix_len)])
    return bins


def _compute_histogram(df: DataFrame, prefix_len: int) -> list[_HistogramBin]:
    bins = df.groupBy(substring("key", 1, prefix_len)).agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    )
    return [_HistogramBin(*row[1:]) for row in bins.collect()]


def _cumulative_bytes(bins: Sequence[_HistogramBin]) -> list[int]:
    return list(itertools.accumulate((bin_.bytes for bin_ in bins), initial=0))


def _array_literal(values: Sequence[str | int], element_type: str = "string") -> Column:
    """Build a constant array from a single string literal, so Spark does not create an expression per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def _binary_search_floor(sorted_values: Sequence[str], key: Column) -> Column:
    """Return the index of the last value less than or equal to the key, using binary search."""
    values = _array_literal(sorted_values)
    steps = [2**bit for bit in reversed(range(len(sorted_values).bit_length()))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda idx, step: when(get(values, idx + step) <= key, idx + step).otherwise(
            idx
        ),
    )
