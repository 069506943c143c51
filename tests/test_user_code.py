import itertools
import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from stayreel.operators.scripts import transform_with_script
from stayreel.operators.user_code import (
    Aggregate,
    aggregate_by_key,
    flat_map_rows,
    map_sorted_groups,
    map_rows,
)
from stayreel.session import temporary_settings
from stayreel.sources import workspace
from tests.support import assert_rows_equal, collect_sorted_rows, write


def test_map_rows_isolates_exceptions_and_schema_mismatches_per_row(spark):
    def invert(row):
        return (
            {2: ("text",), 3: (1.0, 2.0), 5: None}.get(row["id"])
            if row["id"] in (2, 3, 5)
            else (1 / row["id"],)
        )

    mapped_df = map_rows(
        spark.range(0, 6, numPartitions=1), invert, "inverse double", keep=["id"]
    )
    expected_failures = [(row_id, None, True) for row_id in (0, 2, 3, 5)]
    assert_rows_equal(
        mapped_df.drop("error"), [(1, 1.0, False), (4, 0.25, False), *expected_failures]
    )
    assert "ZeroDivisionError" in collect_sorted_rows(mapped_df)[0][-1]


def test_values_round_trip_through_user_function(spark):
    schema = (
        "text string, whole long, real double, time timestamp_ntz, items array<int>"
    )
    rows = [
        ("é\U0001f9ca", 2**62 + 1, math.nan, datetime(1, 1, 1, 2, 30), [1, None]),
        (None,) * 5,
    ]
    df = spark.createDataFrame(rows, schema).coalesce(1)
    duplicated_df = flat_map_rows(df, lambda row: [tuple(row.values())] * 2, schema)
    assert_rows_equal(duplicated_df, rows * 2)


def test_groups_are_complete_and_sorted_across_arrow_batches(spark):
    key_col = when(col("id") % 3 == 0, 1.0).when(col("id") % 3 == 1, math.nan)
    df = spark.range(90).select(key_col.alias("key"), (-col("id")).alias("time"))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        result_df = map_sorted_groups(
            df,
            ["key"],
            ["time"],
            lambda group: [([row["time"] for row in group],)],
            "seen array<long>",
        )
        assert_rows_equal(
            result_df,
            [
                (key, list(range(-87 - i, 1, 3)))
                for i, key in enumerate((1.0, math.nan, None))
            ],
        )


@pytest.mark.parametrize("most_open_keys", [1, 100])
def test_aggregate_by_key_supports_mutable_initial_value(spark, most_open_keys):
    def add_id(acc, row):
        acc.add(row["id"])
        return acc

    aggregate = Aggregate(
        set(), add_id, set.union, lambda acc: (len(acc), sum(acc)), "n int, total long"
    )
    df = spark.range(0, 100, numPartitions=5).withColumn(
        "odd", nullif(col("id") % 2, lit(0))
    )
    assert_rows_equal(
        aggregate_by_key(df, ["odd"], aggregate, most_open_keys),
        [(None, 50, 2_450), (1, 50, 2_500)],
    )


def test_special_characters_and_nulls_round_trip_through_script(spark, tmp_path):
    script = tmp_path / "pass through.sh"
    script.write_text("#!/bin/sh\nexec cat\n")
    texts = ["tab\there", "line\nbreak\r", "\\N", "\\\\t\\", "é", "", None]
    rows = [(1, position, text) for position, text in enumerate(texts)]
    schema = "key int, position int, text string"
    df = spark.createDataFrame(rows, schema)
    assert_rows_equal(
        transform_with_script(df, ["key"], ["position"], str(script), schema), rows
    )


def test_script_receives_sorted_groups_and_is_reloaded_when_modified(spark, tmp_path):
    script = tmp_path / "runs.py"
    df = spark.range(40).selectExpr("id % 4 AS key", "100 - id AS time")
    for position, base_time in ((0, 64), (-1, 100)):
        script.write_text(
            "import itertools, sys\n"
            "for key, run in itertools.groupby(map(str.split, sys.stdin), lambda row: row[0]):\n"
            f"    print(*list(run)[{position}], sep='\\t')\n"
        )
        result_df = transform_with_script(
            df, ["key"], ["time"], str(script), "key int, time int"
        )
        assert_rows_equal(result_df, [(key, base_time - key) for key in range(4)])


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_script_is_distributed_via_shared_path_with_special_characters(
    spark, tmp_path, monkeypatch, scheme
):
    monkeypatch.setattr(
        workspace, "shared_folder", lambda _: f"{scheme}{tmp_path}/shared 100%"
    )
    script = write(tmp_path / "pass.sh", "#!/bin/sh", "exec cat")
    assert_rows_equal(
        transform_with_script(spark.range(2), ["id"], [], script, "id long"),
        [(0,), (1,)],
    )


def test_nonzero_script_exit_status_fails_job(spark, tmp_path):
    script = tmp_path / "broken.py"
    script.write_text("import sys\nsys.stdin.read()\nsys.exit(3)\n")
    with pytest.raises(Exception, match="status 3"):
        transform_with_script(
            spark.range(5), ["id"], [], str(script), "id long"
        ).collect()


def test_split_column_distributes_skewed_key_without_changing_result(
    spark, as_if_large, tmp_path
):
    def count_per_day(group):
        for day, rows in itertools.groupby(group, lambda row: row["day"]):
            yield day, sum(1 for _ in rows)

    df = spark.range(400).selectExpr("'ann' AS owner", "id div 10 AS day")
    count_command = r"uniq -c | while read n owner day; do printf '%s\t%s\t%s\n' $owner $day $n; done"
    script = write(tmp_path / "count.sh", count_command)
    schema = "owner string, day long, n long"
    for split_col, expected_partitions in ((None, 1), (col("day"), 8)):
        function_df = map_sorted_groups(
            df, ["owner"], ["day"], count_per_day, "day long, n long", split_col
        )
        script_df = transform_with_script(
            df, ["owner"], ["day"], script, schema, "sh", split_col
        )
        for result_df in (function_df, script_df):
            assert_rows_equal(result_df, [("ann", day, 10) for day in range(40)])
            assert (
                result_df.select(spark_partition_id()).distinct().count()
                == expected_partitions
            )
