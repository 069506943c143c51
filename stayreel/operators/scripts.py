"""Pipes rows through a user-supplied script on the executors."""

from __future__ import annotations

import shlex
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, lit, replace, transform, when
from pyspark.sql.types import StringType

from stayreel.functions.text import split_literal
from stayreel.operators.ordering import CUT_COLUMN, cluster_by_keys
from stayreel.sources import files
from stayreel.sources.catalog import sql_literal
from stayreel.sources.workspace import new_scratch_path

# Field and line delimiters, mapped to the escape sequences that the script receives.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
_TSV_ROW_FORMAT = r"ROW FORMAT DELIMITED FIELDS TERMINATED BY '\t'"


def transform_with_script(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    script_path: str,
    output_schema: str,
    interpreter: str | None = None,
    cut_by: Column | None = None,
) -> DataFrame:
    r"""Pipe rows through a script, clustered by key and sorted, and parse its output with ``output_schema``.

    Input and output are tab-separated UTF-8 lines. Null is ``\N``, and tabs, line breaks and backslashes in strings
    are backslash-escaped. A ``.py`` file runs with the executors' Python unless ``interpreter`` specifies another
    command; any other file is executed directly.

    Each task starts the script once and streams its partition through it, so nothing is collected in memory. All rows
    of a key go through a single task, unless ``cut_by`` specifies where they may be split; see
    :func:`stayreel.operators.ordering.cluster_by_keys`.
    """
    spark = df.sparkSession
    suffix = PurePosixPath(script_path).suffix
    # Spark identifies added files by name only, so a unique name avoids clashes with a modified or same-named script.
    staged_path = new_scratch_path(spark, "script") + suffix
    files.copy(spark, script_path, staged_path)
    spark.sparkContext.addFile(files.as_uri(spark, staged_path))
    if interpreter is None:
        interpreter = (
            shlex.quote(spark.sparkContext.pythonExec) if suffix == ".py" else ""
        )
    command = f"{interpreter} ./{shlex.quote(PurePosixPath(staged_path).name)}"

    escaped = _transform_string_columns(
        cluster_by_keys(df, keys, order_by, cut_by).drop(CUT_COLUMN), _escape_text
    )
    transform_sql = f"TRANSFORM (*) {_TSV_ROW_FORMAT} USING {sql_literal(command)} AS ({output_schema}) {_TSV_ROW_FORMAT}"
    query = (
        "SELECT " + transform_sql.replace("{", "{{").replace("}", "}}") + " FROM {fed}"
    )
    return _transform_string_columns(spark.sql(query, fed=escaped), _unescape_text)


def _transform_string_columns(
    df: DataFrame, func: Callable[[Column], Column]
) -> DataFrame:
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: func(col(name)) for name in string_cols})


def _escape_text(text: Column) -> Column:
    for character, escape in {"\\": "\\\\", **_ESCAPES}.items():
        text = replace(text, lit(character), lit(escape))
    return text


def _unescape_text(text: Column) -> Column:
    def unescape_part(part: Column) -> Column:
        for character, escape in _ESCAPES.items():
            part = replace(part, lit(escape), lit(character))
        return part

    return when(
        text.contains("\\"),
        array_join(transform(split_literal(text, "\\\\"), unescape_part), "\\"),
    ).otherwise(text)
