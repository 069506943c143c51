"""Load Hugging Face ``tokenizers`` files and distribute them to the workers."""

from __future__ import annotations

import itertools
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stayreel.llm.batches import to_list_array, list_lengths, offsets, to_python_strings

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

ID_COLUMNS_SCHEMA = "ids array<int>, id_bytes binary"

# The tokenizers library is fastest on sequences of a few hundred words.
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file on the submitting machine. The directory defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], name))


def build_id_columns(ids: pa.ListArray) -> dict[str, pa.Array]:
    """Return the ``ids`` column and its ``id_bytes`` encoding: little-endian uint32, as data loaders expect."""
    byte_offsets = (4 * offsets(list_lengths(ids))).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.flatten().to_numpy().astype("<i4", copy=False)),
    ]
    return {
        "ids": ids,
        "id_bytes": pa.Array.from_buffers(pa.binary(), len(ids), buffers),
    }


class Vocabulary:
    """A tokenizer without truncation or padding. Pickled as its file contents, so workers do not need the file."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer: Tokenizer | None = None

    def __getstate__(self) -> dict:
        return {**vars(self), "_tokenizer": None}

    @property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, loaded lazily once per process."""
        if self._tokenizer is None:
            # Each task has one core, so the library's thread pool would only compete with other tasks.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def encode_each(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each word, encoded independently and without adding special tokens."""
        ids, lengths = [], [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoded = self.tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoded.ids)
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(chunk))
            )
        return to_list_array(
            np.fromiter(itertools.chain.from_iterable(ids), np.int32),
            np.concatenate(lengths),
        )


class WordEncodingCache:
    """Caches token ids by word, so that each distinct word is encoded once.

    Beyond ``max_bytes``, new words are encoded but not cached. Frequent words appear early, so nothing is evicted.
    """

    def __init__(self, vocabulary: Vocabulary, max_bytes: int):
        self._vocabulary = vocabulary
        self._most_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = vocabulary.encode_each([])

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding any cache misses."""
        encoded = words.dictionary_encode()
        # Build the hash table on the requested words, the smaller side, and probe it with the cached words.
        request_indices = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[request_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            request_indices.is_valid()
        ).to_numpy()

        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [self._ids, self._vocabulary.encode_each(to_python_strings(new_words))]
        )
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= self._most_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices).take(encoded.indices)
