import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from stayreel.llm.queries import sharding
from stayreel.llm.sharding import histogram_sort, shard_documents, write_shards
from stayreel.sources.dataset import load_table
from tests.llm.support import create_documents_df
from tests.support import assert_rows_equal, get_query_plan, collect_sorted_rows


def shard_sizes(rows) -> list[int]:
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(row.size for row in rows_by_shard[shard_id])
        for shard_id in range(len(rows_by_shard))
    ]


@pytest.mark.parametrize("shards, tolerance", [(1, 0.01), (3, 0.0001), (50, 0.01)])
def test_shards_are_sorted_and_balanced_within_tolerance(spark, shards, tolerance):
    # Keys are skewed toward one end and vary in length, and row sizes grow with the key.
    df = spark.range(30_000).selectExpr(
        "nullif(concat('é/', id * id), 'é/0') AS name", "id div 1000 AS size"
    )
    sharded_df = histogram_sort(df, col("name"), col("size"), shards, tolerance)
    assert get_query_plan(sharded_df).count("Exchange") == 1

    sorted_rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    names = [row.name or "" for row in sorted_rows]
    sizes = shard_sizes(sorted_rows)
    assert names == sorted(names) and len(set(names)) == 30_000
    target_size = sum(sizes) / shards
    assert len(sizes) == shards
    assert all(
        abs(sum(sizes[:count]) - count * target_size)
        <= max(tolerance * target_size, 29 / 2)
        for count in range(shards)
    )


def test_heavily_duplicated_row_is_spread_across_shards(spark):
    skewed_df = spark.range(12_000, numPartitions=2).selectExpr(
        "if(id % 2 = 0, 0, id) AS doc_id", "'same' AS text"
    )
    sizes = shard_sizes(
        shard_documents(skewed_df, 8).withColumn("size", lit(1)).collect()
    )
    assert max(sizes) <= 1_500 * 1.01


def test_sample_is_sharded_evenly(spark, sample):
    sharded_df = sharding(spark, sample)
    doc_rows = collect_sorted_rows(
        load_table(spark, sample, "documents").select(
            "doc_id", col("text").cast("binary")
        )
    )
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in doc_rows
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)
    sizes = shard_sizes(sharded_df.collect())
    assert len(sizes) == 40 and max(sizes) - sum(sizes) / 40 <= max(
        row[1] for row in expected
    )


def test_write_partitions_by_shard_and_allows_empty_shards(spark, tmp_path):
    written_df = write_shards(
        shard_documents(create_documents_df(spark, [(1, None), (2, "")]), 4),
        str(tmp_path),
    )
    assert_rows_equal(written_df, [(1, None, 1, 0), (2, "", 3, 0)])
    assert sorted(partition_dir.name for partition_dir in tmp_path.glob("shard=*")) == [
        "shard=1",
        "shard=3",
    ]
