"""Toxicity scoring with multiple-instance learning: train on document labels and identify the toxic sentences.

A sentence is scored by the cues it contains, which are whole words and word prefixes (stems). A document's score is
the noisy-OR of its sentence scores, so a single toxic sentence is not diluted by many clean ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, flatten, log, size, when

from stayreel.llm import noisy_or
from stayreel.llm.batches import (
    to_list_array,
    apply_text_udf,
    list_lengths,
    map_batches,
    offsets,
    to_python_strings,
    slice_texts,
    add_text_udf_columns,
)
from stayreel.llm.documents import sanitize_text
from stayreel.operators.joins import should_broadcast, filter_by_keys, spread_join
from stayreel.sources.workspace import materialize

# Matches cover the text without gaps: each sentence includes its trailing punctuation and whitespace.
_SENTENCE_PATTERN = re.compile(r"[^.!?。！？\n]+[.!?。！？\s]*|[.!?。！？\s]+")
_WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"

# Appended to whole words to distinguish them from identical prefixes of longer words.
_WORD_END_MARKER = "$"
_STEM_LENGTHS = (4, 5, 6, 7, 8)

# Minimum log-likelihood ratio, in nats, for a cue being associated with toxic documents versus evenly distributed.
_MIN_EVIDENCE = 3.5

_SCORES_SCHEMA = (
    "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. The ``cues`` raise a sentence's score and are index-aligned with the scorer's weights."""

    cues: tuple[str, ...]
    scorer: noisy_or.NoisyOr


def label_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``toxic`` for each labelled document. Conflicting labels resolve to toxic."""
    grouped_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = materialize(
        grouped_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    texts = docs.select("doc_id", "text")
    if not should_broadcast(doc_labels, texts):
        texts = filter_by_keys(texts, doc_labels.select("doc_id"))
    return spread_join(texts, doc_labels, "doc_id").select("text", "toxic")


def train_toxicity(
    labelled: DataFrame,
    max_cues: int = 20_000,
    sample_size: int = 3_000_000,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train a sentence scorer from document-level ``text`` and ``toxic`` columns. Null labels are ignored.

    Spark measures each word's and stem's association with toxic documents over the full dataset, and the top
    ``max_cues`` become the features. Their weights are then fitted on a random sample of whole documents, sized so
    that documents plus cue occurrences total about ``sample_size``; smaller datasets are used in full. For
    regularization, each cue is treated as if it also occurred in ``penalty`` clean documents. Without toxic
    examples, all scores are near 0.
    """
    labelled = labelled.select(
        sanitize_text().alias("text"), col("toxic").cast("boolean")
    ).dropna()
    cues = _select_top_cues(labelled, max_cues)
    sample = _sample_bags(labelled, cues, sample_size)
    bags = sample["sentences"].combine_chunks()
    parent_indices = [
        pc.list_parent_indices(lists).to_numpy() for lists in (bags, bags.flatten())
    ]
    scorer = noisy_or.fit(
        sample["toxic"].to_numpy(),
        *parent_indices,
        bags.flatten().flatten().to_numpy(),
        penalty,
    )
    nonzero = np.flatnonzero(scorer.weights)
    return ToxicityModel(
        tuple(cues[idx] for idx in nonzero),
        replace(scorer, weights=scorer.weights[nonzero]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``offending``, the sentences scoring at or above the threshold.

    Each sentence has a score and zero-based code point offsets, ``start`` (inclusive) and ``end`` (exclusive). A null
    or empty text has no sentences and gets the model's minimum score. Does not trigger a shuffle.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        sentences = _split_sentences(texts)
        text_ids = pc.list_parent_indices(sentences).to_numpy()
        flat_sentences = sentences.flatten()
        hazards = model.scorer.instance_hazards(
            *_find_cues(flat_sentences, model.cues), len(flat_sentences)
        )
        scores = noisy_or.hazard_to_probability(hazards)

        char_offsets = offsets(pc.utf8_length(flat_sentences).to_numpy())
        flagged = np.flatnonzero(scores >= sentence_threshold)
        text_starts = char_offsets[sentences.offsets.to_numpy()[text_ids[flagged]]]
        start = char_offsets[flagged] - text_starts
        end = char_offsets[flagged + 1] - text_starts
        spans = pa.record_batch({"start": start, "end": end, "score": scores[flagged]})
        columns = {
            "score": noisy_or.hazard_to_probability(
                model.scorer.bag_hazards(hazards, text_ids, len(texts))
            ),
            "offending": to_list_array(
                spans.to_struct_array(),
                np.bincount(text_ids[flagged], minlength=len(texts)),
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    return add_text_udf_columns(docs, score_batch, _SCORES_SCHEMA, sanitize_text())


def _select_top_cues(labelled: DataFrame, max_cues: int) -> list[str]:
    """Return the words and stems most associated with toxicity, by log-likelihood ratio of document frequencies."""

    def count_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in slice_texts(batch["text"])):
                text_ids, token_ids, features = _extract_features(chunk["text"])
                encoded = features.flatten().dictionary_encode()
                feature_ids = to_list_array(encoded.indices, list_lengths(features))
                text_ids, cue_ids = _expand_token_features(
                    *_distinct_pairs(text_ids, token_ids), feature_ids
                )
                is_toxic, cues = (
                    chunk["toxic"].to_numpy(zero_copy_only=False)[text_ids],
                    encoded.dictionary,
                )
                n_toxic, n_total = (
                    np.bincount(ids, minlength=len(cues))
                    for ids in (cue_ids[is_toxic], cue_ids)
                )
                yield pa.record_batch({"cue": cues, "toxic": n_toxic, "all": n_total})

    base_rate = labelled.agg(avg(col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return []

    def llr_term(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (rate * col("all")))
        ).otherwise(0)

    counts = map_batches(labelled, count_cues, "cue string, toxic bigint, all bigint")
    totals = counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("all").alias("all")
    )
    toxic_count = col("toxic")
    clean_count = col("all") - col("toxic")
    llr = llr_term(toxic_count, base_rate) + llr_term(clean_count, 1 - base_rate)
    candidates = totals.filter(
        (toxic_count > base_rate * col("all")) & (llr >= _MIN_EVIDENCE)
    )
    return to_python_strings(
        candidates.orderBy(llr.desc(), "cue").limit(max_cues).toArrow()["cue"]
    )


def _sample_bags(labelled: DataFrame, cues: list[str], sample_size: int) -> pa.Table:
    """Sample documents, keeping only the ``sentences`` that contain cues, each encoded as a list of cue indices."""

    def encode_bags(texts: pa.Array) -> pa.Array:
        sentences = _split_sentences(texts)
        sentence_ids, cue_ids = _find_cues(sentences.flatten(), cues)
        matched, cues_per_sentence = np.unique(sentence_ids, return_counts=True)
        matched_per_text = np.bincount(
            pc.list_parent_indices(sentences).to_numpy()[matched], minlength=len(texts)
        )
        return to_list_array(
            to_list_array(cue_ids, cues_per_sentence), matched_per_text
        )

    encoded = apply_text_udf(encode_bags, "array<array<int>>", col("text"))
    bags = materialize(labelled.select("toxic", encoded.alias("sentences")))
    total_size = bags.agg(F.sum(1 + size(flatten("sentences")))).first()[0] or 1
    return bags.sample(min(1.0, sample_size / total_size), seed=1).toArrow()


def _split_sentences(texts: pa.Array) -> pa.ListArray:
    return pa.array(
        list(map(_SENTENCE_PATTERN.findall, to_python_strings(texts))),
        pa.list_(pa.string()),
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Split on whitespace and return each occurrence's text index and token id, plus each token's words and stems."""
    token_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    tokens = token_lists.flatten().dictionary_encode()
    word_lists = pc.split_pattern_regex(tokens.dictionary, _WORD_SEPARATOR_PATTERN)
    words = pa.table(
        {"token": pc.list_parent_indices(word_lists), "word": word_lists.flatten()}
    )
    word_lengths = pc.utf8_length(words["word"])

    def build_features(min_length: int, feature: pa.Array) -> pa.Table:
        return words.set_column(1, "feature", feature).filter(
            pc.greater_equal(word_lengths, min_length)
        )

    whole_words = build_features(
        1, pc.binary_join_element_wise(words["word"], _WORD_END_MARKER, "")
    )
    stems = (
        build_features(length, pc.utf8_slice_codeunits(words["word"], 0, length))
        for length in _STEM_LENGTHS
    )
    features = pa.concat_tables([whole_words, *stems]).combine_chunks().sort_by("token")
    feature_counts = np.bincount(
        features["token"].to_numpy(), minlength=len(tokens.dictionary)
    )
    text_ids = pc.list_parent_indices(token_lists).to_numpy()
    return (
        text_ids,
        tokens.indices.to_numpy(),
        to_list_array(features["feature"].combine_chunks(), feature_counts),
    )


def _find_cues(
    sentences: pa.Array, cues: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (sentence index, cue index) pairs for the cues found in each sentence."""
    sentence_ids, token_ids, features = _extract_features(sentences)
    cue_ids = pc.index_in(features.flatten(), pa.array(cues, pa.string()))
    cue_token_ids = (
        pc.list_parent_indices(features).filter(cue_ids.is_valid()).to_numpy()
    )
    cue_counts = np.bincount(cue_token_ids, minlength=len(features))
    has_cue = cue_counts[token_ids] > 0
    return _expand_token_features(
        sentence_ids[has_cue],
        token_ids[has_cue],
        to_list_array(cue_ids.drop_null(), cue_counts),
    )


def _expand_token_features(
    text_ids: np.ndarray, token_ids: np.ndarray, feature_ids: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode (text, token) pairs into distinct (text, feature) pairs using each token's list of feature ids."""
    feature_lists = feature_ids.take(token_ids)
    return _distinct_pairs(
        np.repeat(text_ids, list_lengths(feature_lists)),
        feature_lists.flatten().to_numpy(),
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF
