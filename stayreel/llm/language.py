"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, including word boundary markers. Each text is
assigned the language whose profile has the smallest out-of-place distance to the text's n-grams.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from stayreel.llm.batches import (
    map_batches,
    expand_spans,
    to_python_strings,
    slice_texts,
    add_text_udf_columns,
)
from stayreel.llm.characters import SPACE, normalize_text, folding_table
from stayreel.llm.documents import sanitize_text
from stayreel.operators.ranking import top_k

UNDETERMINED = "und"

# Profiles are broadcast to every task, so the number of languages is capped.
_MAX_LANGUAGES = 2_000

_WORD_CHAR_CATEGORIES = "LM"
_BITS_PER_CHARACTER = 21

# N-grams are counted in chunks of about this length, split at word boundaries.
_CHUNK_PATTERN = re.compile(r".{1,100000}\S*", re.DOTALL)


@dataclass(frozen=True)
class LanguageProfiles:
    """The ``size`` most frequent n-grams of each language, as parallel arrays sorted by n-gram."""

    languages: tuple[str, ...]
    size: int
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def closeness(self, ranked_ngrams: np.ndarray) -> np.ndarray:
        """Return the similarity to each language: 1 minus the normalized mean out-of-place distance.

        Distances are normalized by the maximum distance, which is the penalty for an n-gram missing from the profile.
        """
        starts, ends = (
            self.grams.searchsorted(ranked_ngrams, side) for side in ("left", "right")
        )
        match_idx = expand_spans(starts, ends - starts)
        out_of_place = np.abs(
            self.ranks[match_idx]
            - np.repeat(np.arange(len(ranked_ngrams)), ends - starts)
        )
        scores = np.bincount(
            self.language_numbers[match_idx],
            np.maximum(self.size - out_of_place, 0),
            len(self.languages),
        )
        return scores / (self.size * len(ranked_ngrams))


def train_language_profiles(docs: DataFrame, size: int = 1_000) -> LanguageProfiles:
    """Build a profile for each ``lang`` from exact n-gram counts over its texts. Rows with a null ``lang`` are ignored.

    Counts are pre-aggregated within each task, so a dominant language does not become a hot key.
    """
    table = folding_table(_WORD_CHAR_CATEGORIES)

    def count_ngrams_by_language(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[row_slice] for row_slice in slice_texts(batch["text"])):
                for lang in chunk["lang"].unique():
                    texts = to_python_strings(
                        chunk["text"].filter(pc.equal(chunk["lang"], lang))
                    )
                    ngrams, counts = _count_ngrams(" ".join(texts), table)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    labeled_docs = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts = map_batches(
        labeled_docs, count_ngrams_by_language, "lang string, gram bigint, count bigint"
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    ranked = (
        top_k(total_counts, ["lang"], [desc("count"), "gram"], size)
        .limit(_MAX_LANGUAGES * size + 1)
        .toArrow()
    )

    ranked = ranked.sort_by("gram")
    languages, language_idx = np.unique(
        np.array(to_python_strings(ranked["lang"]), object), return_inverse=True
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    return LanguageProfiles(
        tuple(languages),
        size,
        ranked["gram"].to_numpy(),
        language_idx,
        ranked["rank"].to_numpy() - 1,
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, grams_per_text: int = 300
) -> DataFrame:
    """Add ``lang_pred``, the closest language, and ``score``, from 0 (no shared n-grams) to 1 (identical ranks).

    Uses only the ``text`` column and requires no shuffle. Frequency ties between n-grams are broken by length (shortest
    first) and then by code point; ties between languages are broken by name. Texts that are null or contain no letters
    get ``und`` with a score of 0, as do all texts if ``profiles`` has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (profiles, folding_table(_WORD_CHAR_CATEGORIES))
    )

    def predict_language(text: str) -> tuple[str, float]:
        model, table = broadcast_model.value
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text, table)
        scores = model.closeness(
            ngrams[np.argsort(-counts, kind="stable")[:grams_per_text]]
        )
        return model.languages[scores.argmax()], scores.max()

    output_schema = "lang_pred string, score double"
    return add_text_udf_columns(
        docs,
        lambda texts: list(map(predict_language, to_python_strings(texts))),
        output_schema,
        sanitize_text(),
    )


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.25
) -> DataFrame:
    """Drop documents that contain no letters or score below ``min_score``, and return the rest unchanged.

    If ``profiles`` has no languages, the score check is skipped and every document containing a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    scored_docs = identify_language(
        docs.select(struct("*").alias("row"), "text"), profiles
    )
    return scored_docs.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _count_ngrams(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, along with their counts."""
    chunk_counts = [
        np.unique(_extract_ngrams(chunk, table), return_counts=True)
        for chunk in _CHUNK_PATTERN.findall(text) or [""]
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    ngrams, inverse_idx = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse_idx, counts).astype(np.int64)


def _extract_ngrams(text: str, table: np.ndarray) -> np.ndarray:
    """Return the character n-grams of each word in a text, packing each n-gram's code points into one integer."""
    codes = normalize_text(f" {text} ", table)[0].astype(np.int64)
    in_word = codes != SPACE
    bigrams = codes[:-1] << _BITS_PER_CHARACTER | codes[1:]
    trigrams = bigrams[:-1] << _BITS_PER_CHARACTER | codes[2:]
    return np.concatenate([codes[in_word], bigrams, trigrams[in_word[1:-1]]])
