"""Helpers for running CLI commands on small files and comparing Spark results with DuckDB results or Python values."""

import io
import math
import os
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_schema

from stayreel.cli import main


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def write(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def run(*args) -> None:
    main([str(arg) for arg in args])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return as_tuples(run_sql(sql, data_dir))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples. Arrow preserves timezone-naive timestamps regardless of the system time zone."""
    return sorted(as_tuples(df.toArrow()), key=_sort_key)


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _values_match(list(actual.items()), list(expected.items()))
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(expected, key=_sort_key)
    for index, (actual_row, expected_row) in enumerate(zip(actual, expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"sorted row {index}: {actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        df.schema.simpleString() == expected_schema
    ), f"{df.schema.simpleString()} instead of {expected_schema}"
    assert_rows_equal(df, as_tuples(expected))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def capture_write_plans(monkeypatch) -> dict[str, str]:
    """Record the query plan of every subsequent Parquet write, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, *args, **kwargs):
        plans[path] = get_query_plan(writer._df)
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def simulate_executor_loss_after_writes(spark, monkeypatch) -> list[int]:
    """Drop all shuffle output and caches after each Parquet write or checkpoint, recording how many cached blocks are lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    lost_block_counts = []

    def with_executor_loss(write_method):
        def wrapper(*args, **kwargs):
            result = write_method(*args, **kwargs)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            cached_rdds = list(spark._jsc.sc().getRDDStorageInfo())
            lost_block_counts.append(
                sum(rdd_info.numCachedPartitions() for rdd_info in cached_rdds)
            )
            for rdd_info in cached_rdds:
                spark_env.blockManager().master().removeRdd(rdd_info.id(), True)
            return result

        return wrapper

    for target_class, method_name in (
        (DataFrameWriter, "parquet"),
        (type(spark.range(1)), "checkpoint"),
    ):
        monkeypatch.setattr(
            target_class,
            method_name,
            with_executor_loss(getattr(target_class, method_name)),
        )
    return lost_block_counts
