"""Skew-aware equi-joins that salt hot keys and minimize the number of shuffled rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from stayreel.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)

SALT_COLUMN = "_shard"

# Session config key, and its default, for the number of rows a join key may have before it is salted.
ROWS_PER_SALT_SETTING = "spark.stayreel.rowsPerShard"
_DEFAULT_ROWS_PER_SALT = 100_000

# A key outside the top 10,000 holds less than 0.01% of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_SALT = 100

# A lookup may exceed the broadcast threshold by the multiplier if that avoids shuffling a table larger by the ratio.
_BROADCAST_THRESHOLD_MULTIPLIER = 8
_MIN_SIZE_RATIO = 100

# Maximum number of 64-bit words (rows) in a Bloom filter. This caps the broadcast size for any number of keys.
_BLOOM_FILTER_WORDS = 2**21

# These settings give a false positive rate of about 1 in 30.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4


class HotKeys:
    """Detects keys with too many rows for one task by sampling, and salts joins on them.

    The sample only affects which task joins a row, never the result of the join.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        spark = rows.sparkSession
        rows_per_salt = int(
            spark.conf.get(ROWS_PER_SALT_SETTING, str(_DEFAULT_ROWS_PER_SALT))
        )
        samples_per_salt = min(rows_per_salt, _SAMPLES_PER_SALT)
        key_counts = (
            rows.select(*on)
            .sample(samples_per_salt / rows_per_salt, seed=1)
            .groupBy(*on)
            .count()
        )
        hot_keys = (
            key_counts.filter(col("count") > samples_per_salt)
            .orderBy(desc("count"))
            .limit(_MAX_HOT_KEYS)
        )
        num_salts = least(
            ceil(col("count") / samples_per_salt),
            lit(4 * get_shuffle_partitions(spark)),
        )
        salt_counts = hot_keys.select(
            *[col(name).alias(f"_hot_{name}") for name in on],
            num_salts.alias("_shards"),
        )
        # Collect once: both sides of a join must see the same hot keys, and a second sample might differ.
        collected = salt_counts.toArrow()
        self._on = list(on)
        self._shards = (
            spark.createDataFrame(collected, salt_counts.schema)
            if collected.num_rows
            else None
        )
        self.join_columns = [*on, SALT_COLUMN] if collected.num_rows else list(on)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values. The assignment is deterministic across task retries."""
        if self._shards is None:
            return rows
        hashable_cols = [
            name
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        salt = xxhash64(spark_partition_id(), *hashable_cols)
        return (
            self._with_shards(rows)
            .withColumn(SALT_COLUMN, pmod(salt, "_shards"))
            .drop("_shards")
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once for every salt value of its key."""
        if self._shards is None:
            return rows
        all_salts = explode(sequence(lit(0), col("_shards") - 1))
        return (
            self._with_shards(rows).withColumn(SALT_COLUMN, all_salts).drop("_shards")
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Run a salted sort-merge join, without broadcasting either side."""
        return (
            self.scatter(rows)
            .join(self.replicate(lookup).hint("merge"), self.join_columns, how)
            .drop(SALT_COLUMN)
        )

    def _with_shards(self, rows: DataFrame) -> DataFrame:
        # Null can be a hot key too: it matches nothing, but an outer join still shuffles its rows.
        is_hot = [col(name).eqNullSafe(col(f"_hot_{name}")) for name in self._on]
        joined = rows.join(broadcast(self._shards), is_hot, "left")
        return joined.select(
            *rows.columns, coalesce("_shards", lit(1)).alias("_shards")
        )


def _fits_broadcast_threshold(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def should_broadcast(lookup: DataFrame, rows: DataFrame) -> bool:
    """Return whether ``lookup`` fits the broadcast threshold, or 8x that if ``rows`` is much larger or streaming."""
    size = estimate_size_bytes(lookup)
    threshold = get_broadcast_threshold(lookup.sparkSession)
    if size > _BROADCAST_THRESHOLD_MULTIPLIER * threshold:
        return False
    return (
        size <= threshold
        or rows.isStreaming
        or estimate_size_bytes(rows) > _MIN_SIZE_RATIO * size
    )


def spread_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` of any size that has few rows per key.

    The lookup is broadcast if :func:`should_broadcast` allows it. Otherwise hot keys are salted and only their
    lookup rows are replicated. Adaptive query execution can't be relied on for this: it doesn't split a skewed
    join whose lookup was aggregated by the join key.

    Detecting hot keys runs a job over ``rows``, so materialize them first if they are expensive to compute.
    A streaming DataFrame can't be sampled and is joined without salting.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the lookup rows that have no match"
        )
    on = [on] if isinstance(on, str) else list(on)
    if should_broadcast(lookup, rows):
        return rows.join(broadcast(lookup), on, how)
    if rows.isStreaming or _fits_broadcast_threshold(rows):
        # The hint stops Spark from broadcasting the left side, whose size estimate ignores exploded arrays.
        return rows.join(lookup.hint("merge"), on, how)
    hot_keys = HotKeys(rows, on)
    return (
        hot_keys.scatter(rows)
        .join(hot_keys.replicate(lookup), hot_keys.join_columns, how)
        .drop(SALT_COLUMN)
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`spread_join`, for a lookup that grows with ``rows``.

    The lookup is never broadcast, so the plan is the same at every data size.
    """
    return HotKeys(rows, on).join(rows, lookup, how)


def sparse_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`salted_join` when few rows match. Rows rejected by a fixed-size Bloom filter aren't shuffled."""
    bloom_filter, might_match = _build_bloom_filter(
        rows, lookup.select(*on), _BLOOM_FILTER_WORDS
    )
    joined = salted_join(
        rows.join(bloom_filter, might_match, "left_semi"), lookup, on, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        rows.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, filter_words: int = _BLOOM_FILTER_WORDS
) -> DataFrame:
    """Semi-join a large table to ``keys`` on all the columns of ``keys``, avoiding a shuffle of unmatched rows.

    If the keys are too large to broadcast, a Bloom filter of them is broadcast instead. It uses one byte per key,
    up to ``filter_words`` words. Only the rows that pass the filter go on to the exact join.
    """
    on = keys.columns
    if (
        _fits_broadcast_threshold(keys)
        or rows.isStreaming
        or _fits_broadcast_threshold(rows)
    ):
        return spread_join(rows, keys.distinct(), on, "left_semi").select(*rows.columns)
    num_words = min(filter_words, keys.count() // _KEYS_PER_WORD + 1)
    candidates = rows.join(
        *_build_bloom_filter(rows, keys, num_words, _BITS_PER_KEY), "left_semi"
    )
    # Detecting hot keys on the candidates would build and broadcast the Bloom filter a second time.
    return (
        HotKeys(rows, on)
        .join(candidates, keys.distinct(), "left_semi")
        .select(*rows.columns)
    )


def _build_bloom_filter(
    rows: DataFrame, keys: DataFrame, filter_words: int, bits_per_key: int = 1
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of ``keys`` and the join condition that tests a row against it.

    Each key sets up to ``bits_per_key`` bits within a single word.
    """
    cast_keys = [
        col(name).cast(rows.schema[name].dataType.simpleString())
        for name in keys.columns
    ]
    key_hash = xxhash64(*cast_keys)
    one = lit(1).cast("long")
    word_index = pmod(shiftright(key_hash, 6 * bits_per_key), filter_words)
    bit_masks = (
        call_function("shiftleft", one, shiftright(key_hash, 6 * i).bitwiseAND(63))
        for i in range(bits_per_key)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return broadcast(bloom_filter), (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
