"""Word shingling: shingle hashes, MinHash sketches and exact pairwise overlaps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stayreel.llm.batches import (
    list_lengths,
    splitmix64,
    offsets,
    expand_spans,
    to_python_strings,
)

SKETCH_SIZE = 128

# Shingles that occur in more texts than this are cheaper to count by matrix multiplication than pairwise.
_RARE_SHINGLE_THRESHOLD = 16
_MATRIX_CELLS = 2**21


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of all ``width``-word shingles, and the shingle count per text.

    Texts are lowercased and split on whitespace. A text with fewer words yields one shingle, even if it is empty.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().dictionary_encode()
    lengths = list_lengths(words)
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            to_python_strings(encoded.dictionary.cast(pa.binary())),
        ),
        np.uint64,
    )

    starts = offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[expand_spans(starts[:-1], lengths)] = word_hashes[encoded.indices.to_numpy()]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for step in range(width):
        rolling_hashes = (
            rolling_hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded[step : step + len(rolling_hashes)]
        )
    counts = np.maximum(lengths - width + 1, 1)
    return splitmix64(rolling_hashes[expand_spans(starts[:-1], counts)]), counts


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text."""
    hashes, counts = shingle_hashes(texts, width)
    return [
        np.unique(text_hashes) for text_hashes in np.split(hashes, counts.cumsum()[:-1])
    ]


def compute_minhashes(texts: pa.Array, width: int) -> list[bytes]:
    """Return each text's MinHash sketch: the low 16 bits of its minimum hash under ``SKETCH_SIZE`` permutations."""
    hashes, counts = shingle_hashes(texts, width)
    hashes32 = hashes.astype(np.uint32)
    starts = offsets(counts)[:-1]
    multipliers = (
        splitmix64(np.arange(SKETCH_SIZE, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = np.stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return [sketch.tobytes() for sketch in minhashes.astype("<u2")]


def sketch_matrix(sketches: pa.Array) -> np.ndarray:
    """Return one matrix row per sketch. The fraction of positions where two rows match estimates Jaccard similarity."""
    return np.frombuffer(b"".join(to_python_strings(sketches)), "<u2").reshape(
        -1, SKETCH_SIZE
    )


def compute_overlap_matrix(texts: pa.Array, width: int) -> np.ndarray:
    """Return the number of distinct shingles shared by each pair of texts. The diagonal holds the set sizes."""
    hashes, counts = shingle_hashes(texts, width)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_ids = np.repeat(np.arange(len(texts)), counts)[order]
    is_new_shingle = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    is_new_posting = is_new_shingle | (np.diff(text_ids, prepend=-1) != 0)
    text_ids = text_ids[is_new_posting]
    starts = np.flatnonzero(is_new_shingle[is_new_posting])
    doc_freqs = np.diff(starts, append=len(text_ids))

    overlaps = np.zeros((len(texts), len(texts)), np.int32)
    for freq in np.unique(
        doc_freqs[(doc_freqs > 1) & (doc_freqs <= _RARE_SHINGLE_THRESHOLD)]
    ):
        postings = text_ids[starts[doc_freqs == freq, None] + np.arange(freq)]
        for left_ids in postings.T:
            np.add.at(
                overlaps.ravel(),
                (left_ids[:, None] * len(texts) + postings).ravel(),
                np.int32(1),
            )

    frequent = np.flatnonzero(doc_freqs > _RARE_SHINGLE_THRESHOLD)
    chunk_size = max(1, _MATRIX_CELLS // len(texts))
    for chunk in (
        frequent[start : start + chunk_size]
        for start in range(0, len(frequent), chunk_size)
    ):
        incidence = np.zeros((len(texts), len(chunk)), np.float32)
        incidence[
            text_ids[expand_spans(starts[chunk], doc_freqs[chunk])],
            np.repeat(np.arange(len(chunk)), doc_freqs[chunk]),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, np.bincount(text_ids))
    return overlaps
