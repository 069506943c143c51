from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from stayreel.sources.batch_tables import (
    AppendTable,
    KeyedTable,
    PartitionSpec,
    SnapshotTable,
)
from stayreel.sources.workspace import CHECKPOINT_SETTING, materialize, shared_folder
from tests.support import assert_rows_equal

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def test_upsert_replaces_all_rows_for_its_keys_across_compaction(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["key"], merge_after=2)
    assert_rows_equal(table.read(), [])
    table.upsert(rows(("a", 1), ("a", 2), ("b", 3)), 1)
    table.upsert(rows(("a", None)), 2)
    table.upsert(rows(("c", 5)), 10)
    assert_rows_equal(table.read(), [("a", None), ("b", 3), ("c", 5)])
    assert_rows_equal(table.written_by(10), [("c", 5)])
    assert_rows_equal(table.read(before=10), [("a", None), ("b", 3)])
    assert table.superseded_folders() == []

    table.upsert(rows(("b", 6)), 11)
    assert_rows_equal(
        table.read(only=rows(("b", 0), ("b", 0), ("c", 0)).select("key")),
        [("b", 6), ("c", 5)],
    )
    assert [Path(batch_dir).name for batch_dir in table.superseded_folders()] == [
        "batch_1",
        "batch_2",
    ]


def test_single_key_read_prunes_partitions(spark, rows, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        key=["key"],
        merge_after=2,
        parts=PartitionSpec.hashed("key"),
    )
    for batch_id in range(4):
        table.upsert(rows(*[(str(key), batch_id) for key in range(300)]), batch_id)
    pruned_df = table.read(only=rows(("7", 0)).select("key"))
    assert_rows_equal(pruned_df, [("7", 3)])
    assert 16 * len(pruned_df.inputFiles()) == len(table.read().inputFiles())
    assert_rows_equal(table.read(only=rows().select("key")), [])


def test_compacted_batches_are_not_recompacted_below_threshold(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, merge_after=1)
    for batch_id in range(1, 8):
        table.append(rows(("a", batch_id)), batch_id)
    batch_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert batch_dirs == {"batch_4_merged_2", "batch_6_merged_1", "batch_7"}
    assert_rows_equal(table.read(), [("a", batch_id) for batch_id in range(1, 8)])
    assert_rows_equal(
        table.read(before=4), [("a", batch_id) for batch_id in range(1, 4)]
    )
    assert_rows_equal(table.written_by(6), [("a", 6)])


def test_committed_batch_is_not_reapplied(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for value, batch_id in enumerate([0, 1, 1, 0]):
        table.append(rows(("a", value)), batch_id)
    assert_rows_equal(table.read(), [("a", 0), ("a", 1)])


def test_uncommitted_batch_is_ignored_and_overwritten(spark, rows, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("a", 1)), 1)
    rows(("half", 2)).withColumn("_batch", lit(2).cast("long")).write.parquet(
        str(tmp_path / "batch_2")
    )
    assert table.latest_batch() == 1
    assert_rows_equal(table.read(), [("a", 1)])
    table.replace(rows(("b", 2)), 2)
    assert_rows_equal(table.read(), [("b", 2)])


def test_materialize_writes_to_configured_checkpoint_dir(spark, rows):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(rows(("a", 1)))
    application_dir = Path(
        urlparse(checkpoint_dir).path, spark.sparkContext.applicationId
    )
    assert [
        Path(urlparse(file).path).parents[1] for file in materialized_df.inputFiles()
    ] == [application_dir]
    assert_rows_equal(materialized_df, [("a", 1)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(fake_session)
