"""Skew-resistant sorting, row numbering and running aggregates for groups of any size.

A plain window sends all rows of a key to one task. These operators split each key's ordered rows into slices,
process the slices in parallel, and combine the results using only one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stayreel.functions.lists import collect_ordered_list
from stayreel.session import choose_num_partitions
from stayreel.sources.workspace import checkpoint

SLICE_COLUMN = "_slice"
CUT_COLUMN = "_cut"

# Spark numbers its output files with five digits, so with more partitions the names would not sort in order.
_MAX_SORTED_FILES = 100_000

# A slice has at most 2**13 rows. Each partition then holds many slices, which hash evenly across the next stage.
_SLICE_SIZE_BITS = 13


def sort_balanced(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort globally, allowing tied rows from different input partitions to land in different output partitions."""
    num_partitions = min(choose_num_partitions(df), _MAX_SORTED_FILES)
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        num_partitions, *order, "_origin"
    )
    return partitioned.drop("_origin").sortWithinPartitions(*order)


def cluster_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cut_by: Column | None = None,
) -> DataFrame:
    """Repartition by key and sort each key's rows, storing the value of ``cut_by`` in ``CUT_COLUMN``.

    ``cut_by`` must be non-decreasing over a key's ordered rows, such as the month. It is added to the partitioning
    key, so that a hot key is distributed across many tasks.
    """
    with_cut = df.withColumn(CUT_COLUMN, lit(0) if cut_by is None else cut_by)
    return with_cut.repartition(*keys, CUT_COLUMN).sortWithinPartitions(*keys, *order)


def sort_into_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows and split them into numbered slices that are small enough to collect into an array.

    Rows that tie on ``order`` must be interchangeable, because a retried task may assign them to different slices.
    """
    row_id = monotonically_increasing_id()
    return sort_balanced(df, order).withColumn(
        SLICE_COLUMN, shiftright(row_id, _SLICE_SIZE_BITS)
    )


class SortedRows:
    """Rows sorted once by ``keys`` and then ``order``, and checkpointed to shared storage in that order."""

    def __init__(self, df: DataFrame, order: Sequence[str], keys: Sequence[str] = ()):
        self._columns = df.columns
        self._keys = keys
        position_cols = {
            SLICE_COLUMN: spark_partition_id(),
            "_id": monotonically_increasing_id(),
        }
        self._placed = checkpoint(
            sort_balanced(df, [*keys, *order]).withColumns(position_cols)
        )

    def rows(self) -> DataFrame:
        """Return the sorted rows."""
        return self._placed.select(*self._columns)

    def numbered(self, output_col: str) -> DataFrame:
        """Return the sorted rows with consecutive row numbers from 1, per key or globally if there are no keys."""
        sorted_df, keys = self._placed, self._keys
        preceding_slices = (
            Window.partitionBy(*keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_sizes = sorted_df.groupBy(SLICE_COLUMN, *keys).agg(
            count("*").alias("_rows")
        )
        slice_key = struct(SLICE_COLUMN, *keys).alias("_part")
        # Only the first key of a slice can have rows in earlier slices, so there is at most one offset per partition.
        offsets = slice_sizes.select(
            slice_key, F.sum("_rows").over(preceding_slices).alias("_offset")
        ).filter(col("_offset") > 0)

        if keys:
            partitioned = sorted_df.repartitionById(
                max(1, sorted_df.rdd.getNumPartitions()), SLICE_COLUMN
            )
            locally_numbered = partitioned.withColumn(
                output_col,
                row_number().over(
                    Window.partitionBy(SLICE_COLUMN, *keys).orderBy("_id")
                ),
            )
        else:
            # The low 33 bits of the id are the row's position in its partition.
            locally_numbered = sorted_df.withColumn(
                output_col, col("_id").bitwiseAND(2**33 - 1) + 1
            )
        with_offsets = locally_numbered.withColumn("_part", slice_key).join(
            broadcast(offsets), "_part", "left"
        )
        return with_offsets.select(
            *self._columns,
            (col(output_col) + coalesce("_offset", lit(0))).alias(output_col),
        )


def collect_sorted_lists(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Collect the ``order`` columns into one ascending array per key, by sorting each slice and concatenating."""
    sliced = sort_into_slices(df.select(*keys, *order), [*keys, *order])
    slice_lists = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        sort_array(collect_list(struct(*order))).alias(output_col)
    )
    return slice_lists.groupBy(*keys).agg(
        flatten(collect_ordered_list(col(output_col), [SLICE_COLUMN])).alias(output_col)
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, up to and including each row. Nulls count as 0.

    ``slice_by`` is a number that is non-decreasing over a key's ordered rows, such as the week; pass it when it is
    known to keep slices small. Without it, slices are determined by sampling, at the cost of an extra shuffle.
    """
    scanned = _scan_slices(
        df, keys, order, slice_by, coalesce(value, lit(0)), F.sum, keep=lit(True)
    )
    return scanned.select(
        *df.columns, (col("_local") + coalesce("_carried", lit(0))).alias(output_col)
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
    slice_by: Column | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Add the cumulative maximum of ``value`` per key, up to and including each row.

    All rows contribute, but only those that satisfy ``keep`` are returned, and most others are shuffled only once.
    See :func:`running_sum` for ``slice_by``.
    """
    scanned = _scan_slices(
        df, keys, order, slice_by, value, F.max, lit(True) if keep is None else keep
    )
    return scanned.select(*df.columns, greatest("_local", "_carried").alias(output_col))


def _scan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column | None,
    value: Column,
    aggregate: Callable[[Column], Column],
    keep: Column,
) -> DataFrame:
    """Add ``_local``, the running aggregate within the slice, and ``_carried``, the aggregate of all earlier slices."""
    if slice_by is None:
        sliced = sort_into_slices(
            df.withColumn("_tie", xxhash64(*df.columns)), [*keys, *order, "_tie"]
        )
    else:
        sliced = df.withColumn(SLICE_COLUMN, slice_by)

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    ordered_window = slice_window.orderBy(*order)
    # Force the shuffle: Spark would skip it for rows already partitioned by key, leaving a hot key in one task.
    local_scan = sliced.repartition(*keys, SLICE_COLUMN).withColumns(
        {
            "_local": aggregate(value).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_closes": lead(SLICE_COLUMN).over(ordered_window).isNull(),
        }
    )

    # The last rows of a key's slices share one window partition (null _lane); all others stay partitioned by slice.
    with_lane = local_scan.filter(keep | col("_closes")).withColumn(
        "_lane", when(~col("_closes"), col(SLICE_COLUMN))
    )
    preceding_slices = (
        Window.partitionBy(*keys, "_lane")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_carry = with_lane.withColumn(
        "_carried",
        aggregate(when(col("_closes"), col("_local"))).over(preceding_slices),
    )
    return with_carry.withColumn(
        "_carried", F.max("_carried").over(slice_window)
    ).filter(keep)
