import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from stayreel.operators.joins import (
    filter_by_keys,
    salted_join,
    sparse_join,
    spread_join,
)
from stayreel.session import temporary_settings
from tests.support import assert_rows_equal, get_query_plan, collect_sorted_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half the rows are identical, a sixth share another hot key, some have null keys."""
    key = (
        when(col("id") % 2 == 0, 1)
        .when(col("id") % 3 == 0, 999)
        .when(col("id") % 7 > 0, col("id") % 50)
    )
    return spark.range(0, 3_000, numPartitions=16).select(
        key.alias("key"), when(key != 1, col("id")).alias("id")
    )


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(
        [(1, "a"), (1, "b"), (5, "c"), (None, "d"), (77, "e")], "key long, name string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [spread_join, salted_join, sparse_join])
def test_skew_joins_match_builtin_join(facts, lookup, join, how, as_if_large):
    assert_rows_equal(
        join(facts, lookup, ["key"], how),
        collect_sorted_rows(facts.join(lookup, "key", how)),
    )


def test_hot_key_is_distributed_across_partitions(facts, lookup, as_if_large):
    joined_df = spread_join(facts, lookup, "key").select(
        "key", spark_partition_id().alias("task")
    )
    assert (
        len(
            {
                partition_id
                for key, partition_id in collect_sorted_rows(joined_df)
                if key == 1
            }
        )
        > 3
    )


def test_left_join_distributes_null_keys_across_partitions(facts, lookup, as_if_large):
    null_skewed_df = facts.withColumn("key", nullif("key", lit(1)))
    joined_df = spread_join(null_skewed_df, lookup, "key", "left").select(
        "key", "name", spark_partition_id().alias("task")
    )
    assert (
        len(
            {
                partition_id
                for key, _, partition_id in collect_sorted_rows(joined_df)
                if key is None
            }
        )
        > 3
    )


def test_only_a_small_lookup_is_broadcast(spark, facts):
    assert "BroadcastHashJoin" in get_query_plan(
        spread_join(facts, spark.range(10).toDF("key"), "key")
    )
    assert "BroadcastHashJoin" not in get_query_plan(
        spread_join(facts, spark.range(10**9).toDF("key"), "key")
    )


def test_medium_lookup_is_broadcast_only_when_fact_table_is_much_larger(spark):
    def is_broadcast(fact_count, lookup_count):
        return "BroadcastHashJoin" in get_query_plan(
            spread_join(spark.range(fact_count), spark.range(lookup_count), "id")
        )

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "800"}):
        assert is_broadcast(100_000, 800)
        assert not is_broadcast(10_000, 800)
        assert not is_broadcast(100_000, 801)


@pytest.mark.parametrize("filter_words", [1, 1_000])
def test_filter_by_keys_returns_exact_matches(spark, facts, filter_words, as_if_large):
    keys_df = spark.createDataFrame(
        [(3, 999), (3, 999), (5, 5), (None, 1), (7, 6), (55, 5)], "id int, key int"
    )
    expected = [(999, 3), (5, 5), (5, 55)]
    assert_rows_equal(filter_by_keys(facts, keys_df, filter_words), expected)


def test_filter_by_keys_broadcasts_one_byte_per_key(spark, as_if_large, monkeypatch):
    broadcast_row_counts, broadcast = [], F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or broadcast(df),
    )
    actual_df = filter_by_keys(spark.range(24_000), spark.range(0, 24_000, 3))
    assert_rows_equal(actual_df, [(key,) for key in range(0, 24_000, 3)])
    assert 0 < sum(broadcast_row_counts) <= 1_001


def test_spread_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        spread_join(facts, lookup, "key", "full")
