"""A dataset is a folder of Parquet tables, each stored as ``<name>.parquet``. See the README for their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayreel.sources.catalog import Database

PHOTO_BATCH_SCHEMA = "photo_id string, owner string, tags string, date_taken string, place_id string, accuracy int, batch_no int"
RATING_BATCH_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at bigint, batch_no int"
)


def _table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a dataset table from Parquet."""
    return spark.read.parquet(_table_path(data_dir, table))


def register_table(database: Database, data_dir: str, table: str) -> str:
    """Register a dataset table in the catalog without copying its data, and return its qualified name."""
    schema_ddl = load_table(database.spark, data_dir, table).schema.toDDL()
    return database.declare_table(
        table, schema_ddl, location=_table_path(data_dir, table)
    )


def load_photos_and_places(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the ``photos`` and ``places`` tables used by the travel jobs."""
    return load_table(spark, data_dir, "photos"), load_table(spark, data_dir, "places")


def load_movies_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the ``movies`` and ``ratings`` tables used by the movie jobs."""
    return load_table(spark, data_dir, "movies"), load_table(spark, data_dir, "ratings")
