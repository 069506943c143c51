"""Helpers for processing Arrow batches of text in bounded-size slices."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from stayreel.llm.documents import with_struct_fields

TextFunction = Callable[[pa.Array], pa.Array | list]

# Bounds Python worker memory: intermediate arrays take tens of bytes per byte of text.
_TEXT_BYTES_PER_SLICE = 2**21


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all items into consecutive slices, each with a total weight below ``limit`` excluding its last item."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    boundaries = [
        *np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(),
        len(weights),
    ]
    return itertools.starmap(slice, itertools.pairwise(boundaries))


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about 2 MB of text each. A single longer text is never split."""
    return slice_by_weight(
        pc.binary_length(texts).to_numpy() + 1, _TEXT_BYTES_PER_SLICE
    )


def release_memory() -> None:
    """Return unused memory to the OS. Spark reuses Python workers, which would otherwise stay at their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, then release unused worker memory before the next task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(run, schema)


def apply_text_udf(func: TextFunction, return_type: str, text: Column) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF. It must return one Arrow or Python value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(texts: pa.Array) -> pa.Array:
        results = (func(texts[row_slice]) for row_slice in slice_texts(texts))
        chunks = [
            (
                res.cast(arrow_type)
                if isinstance(res, pa.Array)
                else pa.array(res, arrow_type)
            )
            for res in results
        ]
        release_memory()
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(run, return_type)(text)


def add_text_udf_columns(
    df: DataFrame, func: TextFunction, schema_ddl: str, text: Column
) -> DataFrame:
    """Add the columns in ``schema_ddl`` (``"name type, ..."``) from the struct that ``func`` returns for each text."""
    schema = StructType.fromDDL(schema_ddl)
    return with_struct_fields(
        df, apply_text_udf(func, schema.simpleString(), text), schema.names
    )


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices ``start`` to ``start + length - 1`` of every span, concatenated in order."""
    return np.repeat(starts - offsets(lengths)[:-1], lengths) + np.arange(lengths.sum())


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def to_python_strings(values: pa.Array) -> list[str]:
    """Convert Arrow strings to Python strings via NumPy, which is many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
