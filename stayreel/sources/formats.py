"""Parse the four delimited input formats from text lines into typed rows.

Lines are split here rather than by Spark's CSV reader, which fails to detect a wrong field count after column
pruning, converts empty strings to null, and can read the rest of a line as one field after an unmatched quote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    length,
    lit,
    regexp_extract,
    replace,
    size,
    substr,
    transform,
    when,
)

from stayreel.functions.text import (
    prevent_pushdown,
    parse_decimal,
    parse_integer,
    split_literal,
    strip_blanks,
)
from stayreel.functions.times import parse_time


@dataclass(frozen=True)
class LineFormat:
    """A delimited text format with named fields, no quoting and no header."""

    separator: str
    fields: tuple[str, ...]

    def field_count(self) -> Column:
        """Return the number of fields in the ``line`` column."""
        return size(split_literal("line", self.separator))

    def is_complete(self) -> Column:
        """Return whether the ``line`` column has exactly the expected number of fields."""
        return self.field_count() == len(self.fields)

    def split(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` with one string column per field, dropping lines with the wrong field count."""
        return self._fields(lines, size("pieces") == len(self.fields))

    def by_position(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` with one string column per field. Missing fields are null and extra fields are ignored."""
        return self._fields(lines, lit(True))

    def _fields(self, lines: DataFrame, predicate: Column) -> DataFrame:
        passthrough_columns = [name for name in lines.columns if name != "line"]
        tokenized = lines.select(
            *passthrough_columns,
            prevent_pushdown(split_literal("line", self.separator)).alias("pieces"),
        )
        fields = [
            get("pieces", index).alias(name) for index, name in enumerate(self.fields)
        ]
        return tokenized.filter(predicate).select(*passthrough_columns, *fields)


PHOTO_FORMAT = LineFormat(
    "\t", ("photo_id", "owner", "tags", "date_taken", "place_id", "accuracy")
)
PLACE_FORMAT = LineFormat(
    "\t",
    (
        "place_id",
        "woe_id",
        "latitude",
        "longitude",
        "place_name",
        "place_type_id",
        "place_url",
    ),
)
MOVIE_FORMAT = LineFormat(",", ("movie_id", "title", "genres"))
RATING_FORMAT = LineFormat(",", ("user_id", "movie_id", "rating", "rated_at"))

# Match a double-quoted field with inner quotes escaped by doubling, or a field that doesn't start with a quote.
_CSV_FIELD = r'((?:"[^"]*+")++|(?!")[^,]*+)'
_QUOTED_MOVIE = rf"\A{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}\z"


def parse_photos(lines: DataFrame) -> DataFrame:
    """Parse lines into typed photos, adding ``taken_at`` alongside the raw ``date_taken``. Invalid values become null."""
    typed_columns = {
        "accuracy": parse_integer(col("accuracy")),
        "taken_at": parse_time("date_taken"),
    }
    return PHOTO_FORMAT.split(lines).withColumns(typed_columns)


def parse_places(lines: DataFrame) -> DataFrame:
    """Parse lines into typed gazetteer entries. Invalid numbers become null."""
    typed_columns = {
        "latitude": parse_decimal(col("latitude")),
        "longitude": parse_decimal(col("longitude")),
        "place_type_id": parse_integer(col("place_type_id")),
    }
    return PLACE_FORMAT.split(lines).withColumns(typed_columns)


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse lines into typed ratings, trimming every field. IDs remain strings and invalid numbers become null."""
    typed_columns = {
        "user_id": strip_blanks("user_id"),
        "movie_id": strip_blanks("movie_id"),
        "rating": parse_decimal(strip_blanks("rating")),
        "rated_at": parse_integer(strip_blanks("rated_at"), "long"),
    }
    return RATING_FORMAT.split(lines).withColumns(typed_columns)


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_movies(lines: DataFrame, *, quoted: bool) -> DataFrame:
    """Split lines into the string columns ``movie_id``, ``title`` and ``genres``.

    If ``quoted`` is true, double-quoted fields may contain commas and lines with malformed quoting are dropped.
    Otherwise quotes are treated as literal characters, so a line whose title contains a comma is dropped.
    """
    if not quoted:
        return MOVIE_FORMAT.split(lines.select("line"))
    field_names = MOVIE_FORMAT.fields
    fields = [
        regexp_extract("line", _QUOTED_MOVIE, group).alias(name)
        for group, name in enumerate(field_names, 1)
    ]
    well_formed = lines.filter(col("line").rlike(_QUOTED_MOVIE)).select(*fields)
    return well_formed.select(
        *[_unquote(col(name)).alias(name) for name in field_names]
    )


def parse_movies(lines: DataFrame, *, quoted: bool = True) -> DataFrame:
    """Parse lines into movies with ``genres`` as an array of trimmed strings, keeping duplicate and empty values."""
    genres = transform(split_literal("genres", "|"), strip_blanks)
    return split_movies(lines, quoted=quoted).withColumn("genres", genres)
