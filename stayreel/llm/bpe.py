"""Byte-level BPE encoding via a distinct-word table, and decoding via a token lookup table.

Spark splits the texts into words, each distinct word in the corpus is encoded once, and the token ids are joined back.
One row per word occurrence would shuffle many times the corpus size, so documents are grouped into dictionary-encoded
blocks: a block stores its distinct words once, plus a dictionary index (slot) for each word position. The
distinct-word table is hash-partitioned by word into buckets. Each block sends one bundle of words to each bucket and
receives their token ids in response.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    struct,
    transform,
)

from stayreel.llm.batches import (
    to_list_array,
    list_lengths,
    map_batches,
    offsets,
    release_memory,
    slice_by_weight,
    to_python_strings,
)
from stayreel.llm.documents import unwrap_row, sanitize_text
from stayreel.llm.vocabulary import (
    ID_COLUMNS_SCHEMA,
    Vocabulary,
    WordEncodingCache,
    build_id_columns,
)
from stayreel.session import choose_num_partitions
from stayreel.sources.workspace import materialize

# A word ends before whitespace, or between its leading letters and one of ".,;:!?". The tokenizer's own regex never
# merges across these boundaries, regardless of its Unicode version, so words can be encoded independently.
_WORD_PATTERN = r"(?U)\s*+(?:\p{L}++(?:(?![.,;:!?])\S++)?+|\S*+)"

_BUNDLE_KEY_SCHEMA = "block bigint, bucket bigint"

# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"

_WORDS_PER_BATCH = 2**19
_BUNDLE_BYTES_PER_BATCH = 2**21
_MAX_TABLE_BYTES_PER_TASK = 2**28
_MAX_PIECES = 2**21

# Generating a row costs far more than joining it, so decoding packs this many ids into each row.
_IDS_PER_ROW = 16

# Bytes that byte-level vocabularies map to the same code point. The rest map, in order, to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(
    docs: DataFrame, tokenizer_file: str, words_per_block: int = 4_000_000
) -> DataFrame:
    """Tokenize each row of ``docs``, returning its ``doc_id`` and token ``ids``, also serialized as ``id_bytes``.

    No special tokens are added, and nothing is truncated or padded. Null or empty text yields no ids. A block is
    flushed after the Arrow batch that brings it to ``words_per_block``, which bounds memory and doesn't affect the
    result. Each word is shuffled at most once per block, so frequent words don't become hot keys.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _load_byte_level_vocabulary(tokenizer_file)
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    num_partitions = choose_num_partitions(docs)

    def repartition_by_block(df: DataFrame) -> DataFrame:
        """Distribute blocks round-robin. They are few and large, so hash partitioning would cause skew."""
        source_partition = shiftright("block", 32)
        block_index = col("block") % 2**32
        target_partition = pmod(
            source_partition + F.hash(block_index), num_partitions
        ).cast("int")
        return df.withColumn("task", target_partition).repartitionById(
            num_partitions, "task"
        )

    # Sort so that a retried task builds the same blocks.
    texts = docs.select("doc_id", sanitize_text().alias("text")).sortWithinPartitions(
        "doc_id", "text"
    )
    words = regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    words_df = texts.select(
        "doc_id", spark_partition_id().alias("part"), words.alias("words")
    )
    block_schema = (
        f"block bigint, doc_ids array<{id_type}>, lengths array<bigint>, slots binary, entry_of_slot binary, "
        "bundles array<struct<block: bigint, bucket: bigint, words: binary>>"
    )
    # Both consumers of the blocks reuse this shuffle, so the texts are split only once.
    blocks = repartition_by_block(
        map_batches(
            words_df,
            lambda batches: _build_blocks(batches, words_per_block, num_partitions),
            block_schema,
        )
    )

    bundles = map_batches(
        blocks, _flatten_bundles, f"{_BUNDLE_KEY_SCHEMA}, words binary"
    )
    by_bucket = bundles.repartitionById(num_partitions, col("bucket").cast("int"))
    encoded = map_batches(
        by_bucket,
        lambda batches: _encode_bundles(batches, vocabulary.value),
        f"{_BUNDLE_KEY_SCHEMA}, ids binary",
    )
    cogrouped = blocks.groupBy("task", "block").cogroup(
        repartition_by_block(encoded).groupBy("task", "block")
    )
    return cogrouped.applyInArrow(
        _assemble_documents, f"doc_id {id_type}, {ID_COLUMNS_SCHEMA}"
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    As in the tokenizers library, unknown ids are skipped and invalid UTF-8 becomes U+FFFD. Null ids are also
    skipped, and a null or empty list decodes to an empty string. The token lookup table is broadcast, which avoids
    a shuffle and preserves the order of the ids.
    """
    pieces = materialize(
        df.sparkSession.createDataFrame(
            _pieces(_load_byte_level_vocabulary(tokenizer_file))
        ).coalesce(1)
    )
    starts = sequence(lit(1), greatest(size("ids"), lit(1)), lit(_IDS_PER_ROW))
    id_chunks = transform(starts, lambda start: F.slice("ids", start, _IDS_PER_ROW))
    # arrays_zip pads the shorter array with nulls, so the source row is attached only to its first chunk.
    source_row = array(struct("*").withField("ids", lit(False)))
    chunks_df = df.select(
        inline(arrays_zip(source_row, id_chunks)).alias("row", "stretch")
    )
    for pos in range(_IDS_PER_ROW):
        lookup = broadcast(pieces.toDF(f"id_{pos}", f"piece_{pos}"))
        chunks_df = chunks_df.join(
            lookup, get("stretch", pos) == col(f"id_{pos}"), "left"
        )

    chunk_bytes = concat(
        *[coalesce(f"piece_{pos}", lit(b"")) for pos in range(_IDS_PER_ROW)]
    )
    schema = chunks_df.select("row", lit("").alias("text")).schema
    texts = map_batches(
        chunks_df.select("row", chunk_bytes.alias("piece")), _concat_pieces, schema
    )
    return unwrap_row(texts, {"text": col("text")}).drop("ids")


def _load_byte_level_vocabulary(tokenizer_file: str) -> Vocabulary:
    vocabulary = Vocabulary(tokenizer_file)
    definition = json.loads(vocabulary.definition)
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel"
    is_plain = (
        is_byte_level
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    spans_words = any(
        token["lstrip"] or token["rstrip"] or len(token["content"].split()) != 1
        for token in added_tokens
    )
    if (
        definition["normalizer"]
        or not is_plain
        or spans_words
        or len(definition["model"]["vocab"]) > _MAX_PIECES
    ):
        raise ValueError(
            f"{tokenizer_file} isn't a plain byte-level tokenizer of at most {_MAX_PIECES} pieces"
        )
    return vocabulary


def _build_blocks(
    batches: Iterable[pa.RecordBatch], words_per_block: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    buffer, block_index = [], 0
    for batch in batches:
        dict_encoded = to_list_array(
            batch["words"].flatten().dictionary_encode(), list_lengths(batch["words"])
        )
        buffer.append(batch.drop_columns("words").append_column("words", dict_encoded))
        if sum(len(buffered["words"].values) for buffered in buffer) >= words_per_block:
            yield _build_block(pa.Table.from_batches(buffer), block_index, num_buckets)
            buffer, block_index = [], block_index + 1
    if buffer:
        yield _build_block(pa.Table.from_batches(buffer), block_index, num_buckets)


def _build_block(docs: pa.Table, block_index: int, num_buckets: int) -> pa.RecordBatch:
    """Pack documents into a single block row. Its entries are the distinct words, in bundle order.

    Frequent words get the lowest slots, so the slots compress to under two bytes per word position.
    """
    block_id = docs["part"][0].as_py() << 32 | block_index
    dict_encoded = pc.list_flatten(docs["words"]).combine_chunks()
    release_memory()
    words = dict_encoded.dictionary.cast(pa.binary())
    word_indices = dict_encoded.indices.to_numpy()
    word_buckets = (
        np.fromiter(map(zlib.crc32, to_python_strings(words)), np.int64) % num_buckets
    )
    entries = pa.table(
        {"bucket": word_buckets, "word": words, "number": np.arange(len(words))}
    )
    entries = entries.sort_by([("bucket", "ascending"), ("word", "ascending")])

    bucket_ids, bucket_sizes = np.unique(word_buckets, return_counts=True)
    payloads = pc.binary_join(
        to_list_array(entries["word"].combine_chunks(), bucket_sizes), _WORD_SEPARATOR
    )
    bundles = {
        "block": [block_id] * len(bucket_ids),
        "bucket": bucket_ids,
        "words": list(map(zstandard.compress, to_python_strings(payloads))),
    }

    entry_to_word = entries["number"].to_numpy()
    word_counts = np.zeros(len(words), np.int64)
    np.add.at(word_counts, word_indices, 1)
    slot_to_entry = np.argsort(-word_counts[entry_to_word], kind="stable")
    word_to_slot = np.argsort(entry_to_word[slot_to_entry]).astype(np.uint32)
    doc_count = np.array([len(docs)])
    columns = {
        "block": [block_id],
        "doc_ids": to_list_array(docs["doc_id"].combine_chunks(), doc_count),
        "lengths": to_list_array(
            pc.list_value_length(docs["words"]).to_numpy().astype(np.int64), doc_count
        ),
        "slots": [_compress_ints(word_to_slot[word_indices])],
        "entry_of_slot": [_compress_ints(slot_to_entry)],
        "bundles": to_list_array(
            pa.record_batch(bundles).to_struct_array(), np.array([len(bucket_ids)])
        ),
    }
    return pa.record_batch(columns)


def _flatten_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_struct_array(batch["bundles"].flatten())
        for batch in batches
    )


def _encode_bundles(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode one partition of the distinct-word table. Each word's ids are incremented by 1 and terminated by a 0."""
    cache = WordEncodingCache(vocabulary, _MAX_TABLE_BYTES_PER_TASK)
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["words"]).to_numpy(), _BUNDLE_BYTES_PER_BATCH
        ):
            payloads = pa.array(
                list(
                    map(
                        zstandard.decompress,
                        to_python_strings(batch["words"][row_slice]),
                    )
                ),
                pa.binary(),
            )
            bundles = pc.split_pattern(payloads, _WORD_SEPARATOR)
            encoded = to_list_array(
                cache.look_up(bundles.flatten().cast(pa.string())),
                list_lengths(bundles),
            )
            bundle_ids = (bundle.values for bundle in encoded)
            compressed = [
                _compress_ints(
                    np.insert(
                        ids.flatten().to_numpy() + 1, list_lengths(ids).cumsum(), 0
                    )
                )
                for ids in bundle_ids
            ]
            yield batch[row_slice].set_column(
                2, "ids", pa.array(compressed, pa.binary())
            )


def _assemble_documents(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Rebuild a block's documents, replacing each word with its token ids from the encoded bundles in ``answers``."""
    release_memory()
    (block,) = blocks.to_struct_array()
    flat_ids = np.concatenate(
        [
            _decompress_ints(compressed)
            for compressed in answers.sort_by("bucket")["ids"]
        ]
    )
    ids_by_entry = to_list_array(
        flat_ids[flat_ids > 0] - 1,
        np.diff(np.flatnonzero(flat_ids == 0), prepend=-1) - 1,
    )
    ids_by_slot = ids_by_entry.take(_decompress_ints(block["entry_of_slot"]))
    slots = _decompress_ints(block["slots"])
    doc_lengths = block["lengths"].values.to_numpy()
    doc_offsets = offsets(doc_lengths)

    def build_batch(doc_slice: slice) -> pa.RecordBatch:
        ids_by_word = ids_by_slot.take(
            slots[doc_offsets[doc_slice.start] : doc_offsets[doc_slice.stop]]
        )
        ids = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets(doc_lengths[doc_slice])),
            ids_by_word.values,
        )
        return pa.record_batch(
            {"doc_id": block["doc_ids"].values[doc_slice], **build_id_columns(ids)}
        )

    return pa.Table.from_batches(
        map(build_batch, slice_by_weight(doc_lengths, _WORDS_PER_BATCH))
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers with zstd, splitting them into byte planes first as the high bytes are mostly 0."""
    return zstandard.compress(
        values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(),
        level=1,
    )


def _decompress_ints(compressed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed.as_buffer()), np.uint8
    ).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<i4").ravel()


def _pieces(vocabulary: Vocabulary) -> pa.Table:
    """Build the lookup table that maps each token ``id`` to its raw bytes (``piece``)."""
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }
    token_to_id = vocabulary.tokenizer.get_vocab()
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in token_to_id
    ]
    return pa.table({"id": pa.array(token_to_id.values(), pa.int32()), "piece": pieces})


def _concat_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate and decode each document's pieces. A non-null ``row`` starts a document, which may span batches."""
    pending_row, pending_chunks = None, []

    def build_batch(rows: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        decoded = [text.decode(errors="replace") for text in texts]
        return pa.record_batch({"row": rows, "text": pa.array(decoded, pa.string())})

    for batch in batches:
        doc_starts = (
            pc.indices_nonzero(batch["row"].is_valid()).to_numpy().astype(np.int64)
        )
        pieces_by_doc = to_list_array(
            batch["piece"].fill_null(b""),
            np.diff(doc_starts, prepend=0, append=len(batch)),
        )
        continuation, *texts = pc.binary_join(
            pieces_by_doc, pa.scalar(b"", batch["piece"].type)
        ).to_pylist()
        pending_chunks.append(continuation)
        if texts:
            rows = batch["row"].take(doc_starts)
            if pending_row is not None:
                rows, texts = pa.concat_arrays([pending_row, rows]), [
                    b"".join(pending_chunks),
                    *texts,
                ]
            yield build_batch(rows[:-1], texts[:-1])
            pending_row = rows[-1:]
            pending_chunks = texts[-1:]
    if pending_row is not None:
        yield build_batch(pending_row, [b"".join(pending_chunks)])
