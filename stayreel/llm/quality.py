"""Quality filters that remove low-quality lines, then evaluate each document by how much text remains.

All rules are row-level Spark SQL expressions: no Python runs on the executors and no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stayreel.llm.documents import bind_once, sanitize_text, with_struct_fields

RULES = ("navigation", "boilerplate", "punctuation")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5

_MENU_SEPARATOR_PATTERN = r"[|»›·•>/](?<=\s.)\s"
_NOISE_PATTERN = r"[#*$%&|<>!?~^]"
_SENTENCE_END_PATTERN = r"""[.!?…:;]["'”’»)\]]*(?:\s|$)|[。！？।؟]"""

# Common phrases in web page menus and in legal or technical notices.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "home",
    "log in",
    "main menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Criteria for rejecting lines and documents. A rejected line is attributed to the first rule it violates.

    - navigation: two or more menu separators with at most ``menu_item_chars`` per item, or only a navigation phrase;
    - boilerplate: a boilerplate phrase in a line of at most ``notice_chars`` characters;
    - punctuation: no sentence terminator, or a fraction of symbols (including ``!`` and ``?``) above ``max_noise``.
    """

    menu_item_chars: int = 30
    notice_chars: int = 300
    max_noise: float = 0.1
    max_lost: float = 0.3
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def broken_by(self, line: Column, num_chars: Column) -> Column:
        """Return the first rule violated by a line of ``num_chars`` characters, or null if it is valid or blank."""
        is_menu = bind_once(
            _count(line, _MENU_SEPARATOR_PATTERN),
            lambda n: (n >= 2) & (num_chars <= (n + 1) * self.menu_item_chars),
        )
        is_nav_link = line.rlike(
            rf"(?iu)^\W*+(?:{'|'.join(map(re.escape, self.navigation_phrases)) or '(?!)'})\W*+$"
        )
        boilerplate_phrases = lit(
            [phrase.lower() for phrase in self.boilerplate_phrases]
        )
        has_boilerplate = bind_once(
            lower(line),
            lambda lowercased: exists(
                boilerplate_phrases, lambda phrase: lowercased.contains(phrase)
            ),
        )
        is_noise = _count(line, _NOISE_PATTERN) > greatest(
            self.max_noise * num_chars, lit(2)
        )
        return (
            when(~line.rlike(_WORD_PATTERN), None)
            .when(is_menu | is_nav_link, "navigation")
            .when((num_chars <= self.notice_chars) & has_boilerplate, "boilerplate")
            .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noise, "punctuation")
        )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove lines that violate a rule, and flag whether enough of each document remains.

    Adds ``clean_text``; the number of lines removed per rule (``n_navigation_lines`` etc.); ``lost_share``, the fraction
    of characters removed; and ``passed``, true if at least one word remains and ``lost_share <= rules.max_lost``.
    Null, empty and blank texts have a ``lost_share`` of 0 and don't pass.
    """

    def classify_line(line: Column) -> Column:
        return bind_once(
            struct(line.alias("text"), length(line).alias("chars")),
            lambda line_struct: line_struct.withField(
                "rule", rules.broken_by(line, line_struct["chars"])
            ),
        )

    def sum_chars(lines: Column) -> Column:
        return aggregate(
            lines["chars"], lit(0).cast("long"), lambda acc, num_chars: acc + num_chars
        )

    def count_removed_lines(lines: Column, rule: str) -> Column:
        return _array_size(
            F.filter(lines["rule"], lambda violated_rule: violated_rule == rule)
        ).alias(f"n_{rule}_lines")

    def summarize_lines(lines: Column) -> Column:
        valid_lines = F.filter(lines, lambda line: line["rule"].isNull())
        lost_share = (sum_chars(lines) - sum_chars(valid_lines)) / greatest(
            sum_chars(lines), lit(1)
        )
        return struct(
            array_join(valid_lines["text"], "\n").alias("clean_text"),
            *[count_removed_lines(lines, rule) for rule in RULES],
            lost_share.alias("lost_share"),
            (
                (lost_share <= rules.max_lost)
                & exists(valid_lines["text"], lambda line: line.rlike(_WORD_PATTERN))
            ).alias("passed"),
        )

    field_names = [
        "clean_text",
        *[f"n_{rule}_lines" for rule in RULES],
        "lost_share",
        "passed",
    ]
    return with_struct_fields(
        docs,
        bind_once(
            transform(split(sanitize_text(), "\n"), classify_line), summarize_lines
        ),
        field_names,
    )


def with_text_statistics(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Add exact counts for each full text, splitting words on ASCII whitespace. All counts are 0 for null text.

    The columns are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, occurrences of ``#*$%&|<>``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by
    any 5-gram that occurs more than once. ``base_failed`` flags texts that are too short or too repetitive.
    """

    def compute_statistics(text: Column) -> Column:
        non_blank_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
        )
        return bind_once(
            regexp_extract_all(text, lit(_WORD_PATTERN), 0),
            lambda words: struct(
                _array_size(words).alias("n_words"),
                length(array_join(words, "")).cast("long").alias("word_chars"),
                _count(text, _SYMBOL_PATTERN).alias("n_symbols"),
                bind_once(
                    non_blank_lines,
                    lambda lines: _array_size(lines)
                    - _array_size(array_distinct(lines)),
                ).alias("n_dup_lines"),
                _count_repeated_words(words).alias("n_repeat_words"),
            ),
        )

    field_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return with_struct_fields(
        docs, bind_once(sanitize_text(), compute_statistics), field_names
    ).withColumn("base_failed", base_failed)


def judge_quality(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add the columns of :func:`with_text_statistics` and :func:`clean_lines`, plus ``kept``, true if both checks pass."""
    return clean_lines(with_text_statistics(docs), rules).withColumn(
        "kept", col("passed") & ~col("base_failed")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, so this takes O(n log n).

    Integers sort much faster than strings, so all n-grams are first sorted by their hash, packed into one long with
    their start position. Only n-grams that share a hash are then sorted by their words.
    """
    num_ngrams = size(words) - (_WINDOW_WORDS - 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, _WINDOW_WORDS)

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda entry, i: key(entry).isin(
                    *[key(get(sorted_entries, i + offset)) for offset in (-1, 1)]
                ),
            )

        return bind_once(sort_array(entries), keep_adjacent_duplicates)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            array_join(get_ngram(start), " ").alias("words"), start.alias("start")
        )

    def count_covered_words(sorted_starts: Column) -> Column:
        gaps = transform(
            sorted_starts,
            lambda start, i: least(
                get(sorted_starts, i + 1) - start, lit(_WINDOW_WORDS)
            ),
        )
        return aggregate(gaps, lit(0).cast("long"), lambda acc, gap: acc + gap)

    starts = sequence(lit(1), num_ngrams)
    packed_hashes = transform(
        starts,
        lambda start: shiftleft(F.hash(get_ngram(start)).cast("long"), 32).bitwiseOR(
            start
        ),
    )
    candidates = transform(
        find_duplicates(packed_hashes, lambda packed: shiftright(packed, 32)),
        unpack_ngram,
    )
    repeated_ngrams = find_duplicates(candidates, lambda candidate: candidate["words"])
    return when(
        num_ngrams > 1,
        bind_once(sort_array(repeated_ngrams["start"]), count_covered_words),
    ).otherwise(0)


def _array_size(values: Column) -> Column:
    return size(values).cast("long")


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")
