"""Remove repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is the shortest run from a given line that meets the minimum run length, and its minimum line hash is a
fingerprint. Every qualifying run contains a full window, so all its occurrences share a fingerprint. Only positions
with a duplicate fingerprint are processed further.
"""

from __future__ import annotations

import functools
import itertools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline_outer,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stayreel.llm.documents import document_key, bind_once, unwrap_row, sanitize_text
from stayreel.operators.joins import salted_join, sparse_join
from stayreel.sources.workspace import materialize

_WHITESPACE_CHARS = " \t\r\n"

# Blank lines stay attached to the preceding line.
_LINE_BREAK_PATTERN = r"\n(?![ \t\r]*+(?:\n|\z))"


@dataclass(frozen=True)
class MinRunLength:
    """Minimum run length to deduplicate: ``lines`` lines or ``chars`` characters. Shorter runs repeat naturally."""

    lines: int = 3
    chars: int = 200

    def is_reached_by(self, run: Column) -> Column:
        """Return whether an array of lines meets either threshold."""
        return (size(run) >= self.lines) | (
            aggregate(run["chars"], lit(0), lambda acc, x: acc + x) >= self.chars
        )


def remove_repeated_lines(
    docs: DataFrame, least: MinRunLength = MinRunLength()
) -> DataFrame:
    """Remove from ``text`` each run of lines that also starts earlier in the same document or in an earlier one.

    Lines are trimmed and compared by length and a 64-bit hash. Blank lines neither count towards nor interrupt a run,
    and are kept or removed with the preceding line. Adds ``n_removed_lines``. The first occurrence of every line is
    kept, and documents without a repeated run are unchanged, including those with null text. Rows with the same id
    and text are treated as one document and get the same result.

    Positions are only counted or joined to their first occurrence, so a run that appears in every document does not
    cause a quadratic join.
    """
    positions = materialize(_compute_fingerprints(docs, least))
    duplicates = materialize(
        positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    runs = materialize(
        _extend(sparse_join(positions, duplicates, ["fingerprint"], "left_semi"), least)
    )

    location = struct("document", "first_line")
    origins = (
        runs.groupBy("run")
        .agg(F.min(location).alias("origin"), count("*").alias("count"))
        .filter("count > 1")
    )
    repeats = salted_join(runs, materialize(origins.drop("count")), ["run"]).filter(
        location > col("origin")
    )
    line_numbers = repeats.select(
        "document", explode(sequence("first_line", "last_line")).alias("number")
    )
    deletions = materialize(
        line_numbers.groupBy("document").agg(collect_set("number").alias("deleted"))
    )

    keyed = docs.select(struct("*").alias("row"), document_key().alias("document"))
    deleted = col("deleted")
    deduped = when(deleted.isNull(), col("row.text")).otherwise(
        _remove_lines(sanitize_text("row.text"), deleted)
    )
    updates = {
        "text": deduped,
        "n_removed_lines": coalesce(array_size(deleted), lit(0)).cast("long"),
    }
    return unwrap_row(sparse_join(keyed, deletions, ["document"], "left"), updates)


def _compute_fingerprints(docs: DataFrame, least: MinRunLength) -> DataFrame:
    """Return each ``fingerprint`` per ``document``, with its context lines (``around``) and index (``centre``)."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            xxhash64(line).alias("hash"),
            length(line).alias("chars"),
            line_number.alias("number"),
        )

    def window_argmin(lines: Column, start: Column) -> Column:
        lengths = (
            coalesce(get(lines, start + step)["chars"], lit(0))
            for step in range(least.lines - 1)
        )
        too_short = (
            (chars < least.chars).cast("int") for chars in itertools.accumulate(lengths)
        )
        end = functools.reduce(operator.add, too_short, start)
        window = transform(
            sequence(start, end),
            lambda idx: struct(lines[idx]["hash"], idx.alias("at")),
        )
        return when(end < size(lines), array_min(window)["at"])

    def build_position(lines: Column, idx: Column) -> Column:
        centre = F.least(idx, lit(least.lines - 1))
        context = F.slice(lines, idx - centre + 1, centre + least.lines)
        return struct(
            lines[idx]["hash"].alias("fingerprint"),
            context.alias("around"),
            centre.alias("centre"),
        )

    def winnow(lines: Column) -> Column:
        selected = array_distinct(
            array_compact(
                transform(lines, lambda _, start: window_argmin(lines, start))
            )
        )
        return transform(selected, lambda idx: build_position(lines, idx))

    trimmed = transform(
        split(sanitize_text(), _LINE_BREAK_PATTERN),
        lambda line: btrim(line, lit(_WHITESPACE_CHARS)),
    )
    non_empty = F.filter(
        transform(trimmed, build_line_struct), lambda line: line["chars"] > 0
    )
    winnowed = docs.select(
        document_key().alias("document"),
        bind_once(non_empty, winnow).alias("positions"),
    )
    return winnowed.select("document", inline_outer("positions")).dropna(
        subset="fingerprint"
    )


def _extend(positions: DataFrame, least: MinRunLength) -> DataFrame:
    """Extend each position in both directions, and identify each qualifying ``run`` by a hash of its lines.

    Positions with the same hash match over that span. Extending beyond one window is unnecessary: a longer match
    contains more fingerprints, whose runs overlap and together cover it from its first line to its last.
    """
    context, centre = col("around"), col("centre")
    spans = [
        when(
            centre.between(back, size(context) - ahead - 1),
            F.slice(context, centre - back + 1, back + ahead + 1),
        )
        for back in range(least.lines)
        for ahead in range(least.lines - back)
    ]
    lines = col("lines")
    candidates = positions.select(
        "document", explode(array_compact(array(*spans))).alias("lines")
    )
    return candidates.filter(least.is_reached_by(lines)).select(
        xxhash64(lines["hash"], lines["chars"]).alias("run"),
        "document",
        array_min(lines["number"]).alias("first_line"),
        array_max(lines["number"]).alias("last_line"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return array_join(bind_once(split(text, _LINE_BREAK_PATTERN), filter_lines), "\n")
