"""Run user-defined Python functions on the executors.

A function receives a row as a dict and returns rows as tuples in the order of the output schema, a DDL string
such as ``"name string, year int"``. Rows are streamed to Python in Arrow batches and are never all in memory.
"""

from __future__ import annotations

import copy
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayreel.operators.ordering import CUT_COLUMN, cluster_by_keys

Record = dict[str, Any]

_ROWS_PER_BATCH = 10_000

# Pre-merge each key's states in this many groups, so the final merge stays small regardless of the task count.
_MERGE_GROUPS = 64


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow column to Python values, using the much faster NumPy path where results are identical."""
    dtype = column.type
    is_naive_timestamp = pa.types.is_timestamp(dtype) and dtype.tz is None
    is_non_null_numeric = (
        pa.types.is_integer(dtype) or pa.types.is_floating(dtype)
    ) and column.null_count == 0
    if pa.types.is_string(dtype) or is_naive_timestamp or is_non_null_numeric:
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        names = batch.schema.names
        for values in zip(*map(_to_python_values, batch.columns)):
            yield dict(zip(names, values))


def _to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _get_group_key(record: Record, keys: Sequence[str]) -> tuple:
    # Normalize NaNs: Spark treats them all as equal, but Python tuples only do so for the same object.
    return tuple(
        math.nan if record[key] != record[key] else record[key] for key in keys
    )


def _output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], output_ddl: str
) -> StructType:
    return StructType(
        [
            *[df.schema[name] for name in passthrough_cols],
            *StructType.fromDDL(output_ddl),
        ]
    )


def _map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[Record]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(_iter_records(batches)))
        while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield _to_batch(chunk, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Record], tuple],
    output_ddl: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each row, returning the ``keep`` columns, the function's output, ``failed`` and ``error``.

    If the function raises or returns values that don't match the schema, only that row fails: its output values
    are null and ``error`` holds the reason.
    """
    schema = _output_schema(df, keep, f"{output_ddl}, failed boolean, error string")
    arrow_schema = to_arrow_schema(schema)
    null_values = (None,) * (len(schema) - len(keep) - 2)

    def build_error_row(passthrough: Sequence, error: Exception) -> tuple:
        return (*passthrough, *null_values, True, repr(error))

    def try_apply(record: Record) -> tuple:
        passthrough = [record[name] for name in keep]
        try:
            return (*passthrough, *func(record), False, None)
        except Exception as error:
            return build_error_row(passthrough, error)

    def convert_to_batches(results: list[tuple]) -> list[pa.RecordBatch]:
        try:
            return [_to_batch(results, arrow_schema)]
        except (ValueError, TypeError, OverflowError) as error:
            if len(results) == 1:
                return [
                    _to_batch(
                        [build_error_row(results[0][: len(keep)], error)], arrow_schema
                    )
                ]
        middle = len(results) // 2
        return convert_to_batches(results[:middle]) + convert_to_batches(
            results[middle:]
        )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from convert_to_batches(
                [try_apply(record) for record in _iter_records([batch])]
            )

    return df.mapInArrow(process_batches, schema)


def flat_map_rows(
    df: DataFrame,
    func: Callable[[Record], Iterable[tuple]],
    output_ddl: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Expand each row into zero or more rows containing the ``keep`` columns and the values ``func`` yields."""

    def process_partition(records: Iterator[Record]) -> Iterator[tuple]:
        for record in records:
            passthrough = [record[name] for name in keep]
            for values in func(record):
                yield (*passthrough, *values)

    return _map_partitions(df, process_partition, _output_schema(df, keep, output_ddl))


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[Record]], Iterable[tuple]],
    output_ddl: str,
    cut_by: Column | None = None,
) -> DataFrame:
    """Call ``func`` once per key with the group's sorted rows; return the keys and the values it yields.

    Spark sorts and spills as needed, and the function receives an iterator, so a group need not fit in memory.
    However, an arbitrary function must process each group sequentially in one task. If it keeps no state across days
    or months, pass that period as ``cut_by``: the function is then called once per key and period.
    """

    def process_partition(records: Iterator[Record]) -> Iterator[tuple]:
        for (key, _), group in itertools.groupby(
            records,
            lambda record: (_get_group_key(record, keys), record.pop(CUT_COLUMN)),
        ):
            for values in func(group):
                yield (*key, *values)

    return _map_partitions(
        cluster_by_keys(df, keys, order_by, cut_by),
        process_partition,
        _output_schema(df, keys, output_ddl),
    )


@dataclass(frozen=True)
class Aggregate:
    """A user-defined aggregate. ``add`` and ``merge`` return the updated state and may mutate their first argument."""

    start: Any
    add: Callable[[Any, Record], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    columns: str


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Aggregate,
    max_buffered_keys: int = 100_000,
) -> DataFrame:
    """Apply a user-defined aggregate and return one row per key.

    Each task aggregates map-side first, holding at most ``max_buffered_keys`` keys at a time, so only partial states
    are shuffled. States are merged in two stages because a hot key has a state in every task.
    """

    def aggregate_partition(records: Iterator[Record]) -> Iterator[tuple]:
        states: dict[tuple, Any] = {}
        for record in records:
            key = _get_group_key(record, keys)
            states[key] = aggregate.add(
                states[key] if key in states else copy.deepcopy(aggregate.start), record
            )
            if len(states) >= max_buffered_keys:
                yield from serialize_states(states)
                states = {}
        yield from serialize_states(states)

    def serialize_states(states: dict[tuple, Any]) -> Iterator[tuple]:
        return ((*key, cloudpickle.dumps(state)) for key, state in states.items())

    def merge_states(records: Iterator[Record]) -> Any:
        state = cloudpickle.loads(next(records)["_state"])
        for record in records:
            state = aggregate.merge(state, cloudpickle.loads(record["_state"]))
        return state

    partial_df = _map_partitions(
        df, aggregate_partition, _output_schema(df, keys, "_state binary")
    )
    salted_df = partial_df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
    premerged_df = map_sorted_groups(
        salted_df,
        [*keys, "_group"],
        [],
        lambda records: [(cloudpickle.dumps(merge_states(records)),)],
        "_state binary",
    )
    return map_sorted_groups(
        premerged_df,
        keys,
        [],
        lambda records: [aggregate.finish(merge_states(records))],
        aggregate.columns,
    )
