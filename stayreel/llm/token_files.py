"""Store a corpus as a single sequence of token ids, in binary files with random access to every token.

A corpus directory contains ``tokens/*.dac`` and the Parquet table ``manifest``. Each file is a sequence of segments,
and each segment is a directly addressable code holding a few million tokens of whole documents. The manifest has one
row per segment: its ``file``, ``offset`` and ``bytes``, the corpus position of its first token as ``start``, and its
documents' ``doc_ids`` and ``lengths``. Each task attempt writes its own file, and only the attempt that Spark commits
is recorded in the manifest, so executor loss and speculative execution can leave orphan files but never corrupt data.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    xxhash64,
)

from stayreel.llm import direct_codes
from stayreel.llm.batches import (
    to_list_array,
    list_lengths,
    map_batches,
    offsets,
    release_memory,
    slice_by_weight,
    to_python_strings,
)
from stayreel.llm.documents import sanitize_text
from stayreel.llm.vocabulary import (
    ID_COLUMNS_SCHEMA,
    Vocabulary,
    WordEncodingCache,
    build_id_columns,
)
from stayreel.operators.joins import spread_join
from stayreel.operators.ordering import running_sum, sort_balanced
from stayreel.sources import files
from stayreel.sources.workspace import materialize

_MAX_CACHE_BYTES = 2**25

# Positions are matched to segments by joining on pages of about a million tokens.
_PAGE_BITS = 20


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    corpus_dir: str,
    end_id: int,
    text_bytes_per_segment: int = 2**23,
) -> None:
    """Tokenize every text, append ``end_id`` to each, and write the token ids in document order.

    A null or empty text yields only the end id, and duplicate rows are all written. The directory must be new or
    empty, and on a file system that Arrow can access from the executors: a local mount, HDFS, S3, GCS or Azure.
    """
    spark = docs.sparkSession
    if files.matching(spark, corpus_dir, "*"):
        raise FileExistsError(f"{corpus_dir} isn't empty")
    root = files.as_uri(spark, corpus_dir)
    encoder_bc = spark.sparkContext.broadcast(_CachingEncoder(tokenizer_file, end_id))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            batch[rows]
            for batch in batches
            for rows in slice_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), text_bytes_per_segment
            )
        )
        if (first_segment := next(segments, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens/{partition_id:06d}-{uuid.uuid4().hex}.dac"
        file_system, path = _resolve_uri(root)
        file_system.create_dir(f"{path}/tokens")
        with file_system.open_output_stream(f"{path}/{file_name}") as file:
            for segment in itertools.chain([first_segment], segments):
                ids, lengths = encoder_bc.value.encode(segment["text"])
                release_memory()
                entry = {
                    "part": [partition_id],
                    "file": [file_name],
                    "offset": [file.tell()],
                }
                entry["bytes"] = [file.write(direct_codes.encode(ids))]
                entry["doc_ids"] = to_list_array(
                    segment["doc_id"], np.array([len(segment)])
                )
                yield pa.record_batch({**entry, "lengths": [lengths]})

    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "text_hash", xxhash64("text")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"part bigint, file string, offset bigint, bytes bigint, doc_ids array<{id_type}>, lengths array<bigint>"
    entries = map_batches(
        sort_balanced(texts, ["doc_id", "text_hash"]), write_partition, schema
    )

    token_count = aggregate(
        "lengths", lit(0).cast("long"), lambda total, length: total + length
    )
    with_counts = materialize(entries.withColumn("tokens", token_count))
    with_ends = running_sum(
        with_counts, [], ["offset"], col("tokens"), "end", slice_by=col("part")
    )
    manifest = with_ends.withColumn("start", col("end") - col("tokens")).drop(
        "part", "tokens"
    )
    manifest.write.parquet(f"{corpus_dir}/manifest")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids`` and ``id_bytes``, including its end id."""
    root = files.as_uri(spark, corpus_dir)
    manifest = spark.read.parquet(f"{corpus_dir}/manifest")

    def read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (
            segment for batch in batches for segment in batch.to_struct_array()
        ):
            lengths = segment["lengths"].values.to_numpy()
            ids = to_list_array(_open(root, segment).all().view(np.int32), lengths)
            starts = segment["start"].as_py() + offsets(lengths)[:-1]
            doc_columns = {
                "doc_id": segment["doc_ids"].values,
                "start": starts,
                "n_tokens": lengths,
            }
            yield pa.record_batch({**doc_columns, **build_id_columns(ids)})

    id_type = manifest.schema["doc_ids"].dataType.elementType.simpleString()
    # The manifest is tiny compared to the token files, so its size must not determine the parallelism.
    segments = manifest.repartition(max(1, manifest.select("file").distinct().count()))
    return map_batches(
        segments,
        read_segments,
        f"doc_id {id_type}, start bigint, n_tokens bigint, {ID_COLUMNS_SCHEMA}",
    )


def lookup_tokens(positions: DataFrame, corpus_dir: str) -> DataFrame:
    """Return the ``id`` at each ``position``, without decoding other tokens. Out-of-range positions are dropped."""
    spark = positions.sparkSession
    root = files.as_uri(spark, corpus_dir)
    manifest = spark.read.parquet(f"{corpus_dir}/manifest").drop("doc_ids", "lengths")

    def lookup_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_starts = np.unique(batch["start"].to_numpy(), return_index=True)[
                1
            ].tolist()
            for group in (
                batch[start:end]
                for start, end in itertools.pairwise([*group_starts, len(batch)])
            ):
                local_positions = pc.subtract(
                    group["position"], group["start"]
                ).to_numpy()
                ids = (
                    _open(root, group.to_struct_array()[0])
                    .at(local_positions)
                    .view(np.int32)
                )
                yield pa.record_batch({"position": group["position"], "id": ids})

    position = col("position").cast("long")
    pages = sequence(
        shiftright("start", _PAGE_BITS), shiftright(col("end") - 1, _PAGE_BITS)
    )
    queries = positions.select(
        position.alias("position"), shiftright(position, _PAGE_BITS).alias("page")
    )
    joined = spread_join(queries, manifest.withColumn("page", explode(pages)), "page")
    in_range = joined.filter(
        position.between(col("start"), col("end") - 1)
    ).sortWithinPartitions("position")
    return in_range.mapInArrow(lookup_partition, "position bigint, id int")


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    file_system, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system
    ), path


def _open(root: str, segment: pa.StructScalar) -> direct_codes.DirectlyAddressableCodes:
    file_system, path = _resolve_uri(root)
    with file_system.open_input_file(f"{path}/{segment['file']}") as file:
        file.seek(segment["offset"].as_py())
        return direct_codes.DirectlyAddressableCodes(
            file.read_buffer(segment["bytes"].as_py())
        )


class _CachingEncoder:
    """Encodes texts word by word when the tokenizer allows it, using a size-bounded word cache per worker."""

    def __init__(self, tokenizer_file: str, end_id: int):
        self._vocabulary = Vocabulary(tokenizer_file)
        self._end_id = end_id
        tokenizer = self._vocabulary.tokenizer
        drops_whitespace = (
            tokenizer.pre_tokenizer
            and not tokenizer.pre_tokenizer.pre_tokenize_str(" \t\n\v\f\r")
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._by_word = bool(drops_whitespace) and all(
            len(content.split()) == 1 for content in added_tokens
        )
        self._words = WordEncodingCache(self._vocabulary, _MAX_CACHE_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, each followed by the end id, and the count per text."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            ids_per_word = self._words.look_up(words.flatten())
            ids = pa.ListArray.from_arrays(
                ids_per_word.offsets.take(words.offsets), ids_per_word.values
            )
        else:
            ids = self._vocabulary.encode_each(to_python_strings(texts))
        lengths = list_lengths(ids)
        return (
            np.insert(ids.flatten().to_numpy(), lengths.cumsum(), self._end_id),
            lengths + 1,
        )
