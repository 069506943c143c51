"""Manage databases, delimited tables and views in the session catalog, with or without a Hive metastore.

All tables are external, so dropping a table does not delete its files.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stayreel.sources.files import qualify_path
from stayreel.sources.sinks import replacing
from stayreel.sources.workspace import shared_folder, unique_name

# A place URL segment cannot contain a slash, and Unicode reserves U+FFFF for sentinel values such as this.
NULL_MARKER = "<null/\uffff>"

# TSV options that round-trip every value except the null marker itself.
LOSSLESS_TSV_OPTIONS = {
    "sep": "\t",
    "nullValue": NULL_MARKER,
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# TSV options for raw source files: no quoting, missing fields are null and extra fields are ignored. The CSV reader
# always has a quote character, so use one that cannot occur within a line.
RAW_TSV_OPTIONS = {
    "sep": "\t",
    "quote": "\n",
    "mode": "PERMISSIVE",
    "maxColumns": "1000000",
}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Database:
    """A catalog database, created at ``location`` if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = _quote_identifier(name)
        self.location = qualify_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {sql_literal(self.location)}"
        )

    def full_name(self, name: str) -> str:
        """Return the qualified, quoted name of a table or view in this database."""
        return f"{self.name}.{_quote_identifier(name)}"

    def drop(self, *, views: Sequence[str] = (), tables: Sequence[str] = ()) -> None:
        """Drop the given views and tables if they exist, e.g. from a previous run."""
        for view in views:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.full_name(view)}")
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")

    def declare_table(
        self,
        name: str,
        schema_ddl: str,
        *,
        location: str | None = None,
        delimited: Mapping[str, str] | None = None,
    ) -> str:
        """Create an external table if it does not exist and return its qualified name.

        The format is Parquet unless ``delimited`` supplies CSV options. Data is stored under the database location
        unless ``location`` overrides it.
        """
        table_location = (
            qualify_path(self.spark, location)
            if location
            else f"{self.location}/{name}"
        )
        options = ", ".join(
            f"{option} {sql_literal(value)}"
            for option, value in (delimited or {}).items()
        )
        format_clause = f"csv OPTIONS ({options})" if delimited else "parquet"
        table = self.full_name(name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING {format_clause} LOCATION {sql_literal(table_location)}"
        )
        return table

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's contents and return the table as a DataFrame."""
        table = self.full_name(name)
        table_location = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
        )["location"]
        with replacing(self.spark, table_location):
            df.write.insertInto(table, overwrite=True)
        return self.spark.table(table)

    def define_view(self, name: str, query: str) -> str:
        """Create or replace a view and return its qualified name."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")
        return self.full_name(name)


def create_unique_database(spark: SparkSession, purpose: str) -> Database:
    """Create a uniquely named database in the shared folder, isolated from other runs."""
    name = unique_name(purpose)
    return Database(spark, name, f"{shared_folder(spark)}/{name}")
