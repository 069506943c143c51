"""Benchmark contamination detection, tolerant of typos and of differences in case, punctuation and whitespace."""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    md5,
    pmod,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from stayreel.llm.batches import (
    to_list_array,
    apply_text_udf,
    offsets,
    to_python_strings,
)
from stayreel.llm.characters import normalize_text, folding_table
from stayreel.llm.documents import unwrap_row, sanitize_text, with_struct_fields
from stayreel.llm.qgram_filter import BARRIER, Q, QGramIndex
from stayreel.operators.joins import sparse_join
from stayreel.sources import files
from stayreel.sources.workspace import materialize, new_scratch_path

_WORD_CHAR_CATEGORIES = "LMN"

# Serialized indexes are stored in chunks to keep rows small.
_CHUNK_SCHEMA = "piece bigint, content binary, block bigint"
_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class MatchConfig:
    """Configuration for fuzzy quote matching. Texts are normalized to lowercase alphanumeric words before comparison.

    An item matches with up to ``error_rate`` edits per character. So does any substring of it whose length minus its
    edit count is at least ``quote_chars``. Items shorter than ``min_chars``, such as "Yes", are not evidence of
    contamination and never match. To locate a quote within an item, the item is split into equal-length passages of
    at most ``passage_chars``, numbered from 0. Passages do not affect what matches.

    The benchmark is indexed in blocks of about ``block_chars`` characters, at roughly 60 bytes per character, and a
    worker holds at most ``blocks_per_pass`` blocks at a time. Both settings bound memory without changing the result.
    """

    error_rate: float = 0.1
    passage_chars: int = 200
    min_chars: int = 24
    block_chars: int = 1_000_000
    blocks_per_pass: int = 4
    quote_chars: int = 50

    def __post_init__(self) -> None:
        if not (
            0 <= self.error_rate < 1 / Q
            and Q <= self.min_chars
            and 2 * Q <= self.passage_chars <= 10_000
        ):
            raise ValueError(
                f"the filter needs an error rate under 1/{Q} and passages of {2 * Q} to 10,000 characters"
            )
        if self.quote_chars < Q:
            raise ValueError(f"the filter needs quotes of at least {Q} characters")
        if min(self.block_chars, self.blocks_per_pass) < 1:
            raise ValueError("block_chars and blocks_per_pass must be at least 1")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add each document's ``quotes`` of benchmark items (``item_id``, ``text``) and a ``contaminated`` flag.

    A quote is the best match whose midpoint falls in a given ``passage`` of an ``item_id``. Matches are ranked by
    length minus a penalty for ``edits``, with ties going to the earliest.
    ``start`` (inclusive) and ``end`` (exclusive) are zero-based code point offsets into the document.
    Null or empty texts and items never match. Documents are searched within their partitions, so a widely quoted
    passage causes no skew. Documents are only shuffled if the benchmark is large enough to need multiple passes.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 0) / config.block_chars
    )
    blocks = map(
        docs.sparkSession.sparkContext.broadcast,
        _build_index_blocks(items, num_blocks, config),
    )
    if num_blocks <= config.blocks_per_pass:
        docs_with_quotes = with_struct_fields(
            docs, struct(_find_quotes(blocks, item_type).alias("quotes")), ["quotes"]
        )
    else:
        docs_with_quotes = _search_in_passes(
            docs, blocks, item_type, config.blocks_per_pass
        )
    return docs_with_quotes.withColumn("contaminated", size("quotes") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that quote any benchmark item and return the rest unchanged."""
    flagged_docs = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, config
    )
    return flagged_docs.filter(~col("contaminated")).select("row.*")


def _quotes_schema(item_type: str) -> str:
    return f"array<struct<start: bigint, end: bigint, item_id: {item_type}, passage: bigint, edits: bigint>>"


def _find_quotes(blocks: Iterable[Broadcast], item_type: str) -> Column:
    """Return a column of the sorted, distinct quotes that these index blocks match in each row's text."""

    def search_block(block: Broadcast) -> Column:
        return apply_text_udf(
            lambda texts: block.value.loaded.quotes_in(texts),
            _quotes_schema(item_type),
            sanitize_text(),
        )

    return sort_array(
        array_distinct(
            concat(array().cast(_quotes_schema(item_type)), *map(search_block, blocks))
        )
    )


def _search_in_passes(
    docs: DataFrame, blocks: Iterator[Broadcast], item_type: str, blocks_per_pass: int
) -> DataFrame:
    """Add ``quotes`` by searching ``blocks_per_pass`` index blocks at a time.

    Each pass materializes only its matches and destroys its broadcasts before the next ones are created.
    """
    empty_quotes = array().cast(_quotes_schema(item_type))
    digest = unhex(md5(sanitize_text())).alias("digest")

    def explode_quotes(quotes: Column) -> DataFrame:
        return docs.select(digest, explode(quotes).alias("quote"))

    pass_results = [explode_quotes(empty_quotes).limit(0)]
    while pass_blocks := list(itertools.islice(blocks, blocks_per_pass)):
        pass_results.append(
            materialize(explode_quotes(_find_quotes(pass_blocks, item_type)))
        )
        for block in pass_blocks:
            block.destroy()

    grouped = functools.reduce(DataFrame.union, pass_results).groupBy("digest")
    quotes_by_digest = materialize(
        grouped.agg(sort_array(collect_set("quote")).alias("quotes"))
    )
    keyed_docs = docs.select(struct("*").alias("row"), digest)
    return unwrap_row(
        sparse_join(keyed_docs, quotes_by_digest, ["digest"], "left"),
        {"quotes": coalesce("quotes", empty_quotes)},
    )


@dataclass(frozen=True)
class _IndexBlock:
    """A q-gram index over whole benchmark items, with each item's ID, normalized length and passage count."""

    index: QGramIndex
    item_ids: pa.Array
    lengths: np.ndarray
    passages: np.ndarray
    table: np.ndarray

    def quotes_in(self, texts: pa.Array) -> pa.ListArray:
        texts = to_python_strings(texts)
        text_starts = offsets([len(text) + 1 for text in texts])
        # Join the texts with a letter, which survives normalization, then replace each separator with BARRIER.
        codes, keep_mask = normalize_text("x".join([*texts, ""]), self.table)
        original_positions = np.flatnonzero(keep_mask)
        codes[original_positions.searchsorted(text_starts[1:] - 1)] = BARRIER

        matches = self.index.search(codes)
        matches = matches[
            np.lexsort(
                [matches["offset"], matches["end"], matches["start"], -matches["score"]]
            )
        ]
        start = original_positions[matches["start"]]
        end = original_positions[matches["end"] - 1] + 1
        text_idx = text_starts.searchsorted(start, "right") - 1
        item_idx = matches["pattern"]
        passage = (
            (matches["offset"] + matches["length"] // 2)
            * self.passages[item_idx]
            // self.lengths[item_idx]
        )
        best_idx = np.unique(
            text_idx * self.passages.sum() + offsets(self.passages)[item_idx] + passage,
            return_index=True,
        )[1]

        item_ids = self.item_ids.take(item_idx[best_idx])
        text_offsets = text_starts[text_idx[best_idx]]
        columns = [
            start[best_idx] - text_offsets,
            end[best_idx] - text_offsets,
            item_ids,
            passage[best_idx],
            matches["edits"][best_idx],
        ]
        quotes = pa.StructArray.from_arrays(
            columns, ["start", "end", "item_id", "passage", "edits"]
        )
        return to_list_array(
            quotes, np.bincount(text_idx[best_idx], minlength=len(texts))
        )


@dataclass(frozen=True)
class _StoredIndexBlock:
    """A serialized index block, given as file URIs or as a table of chunks.

    Each worker loads it once and caches it for the lifetime of its broadcast.
    """

    source: list[str] | pa.Table

    @functools.cached_property
    def loaded(self) -> _IndexBlock:
        chunks = (
            self.source
            if isinstance(self.source, pa.Table)
            else pa.concat_tables(map(_read, self.source))
        )
        return cloudpickle.loads(
            b"".join(chunks.sort_by("piece")["content"].to_pylist())
        )


def _build_index_blocks(
    items: DataFrame, count: int, config: MatchConfig
) -> Iterator[_StoredIndexBlock]:
    """Hash-partition the items into ``count`` blocks, index them on the executors and write them to scratch storage.

    Search tasks read the blocks directly from storage. If only Spark can access it, each block is collected to the
    driver to be broadcast instead.
    """
    if not count:
        return

    def build_index_chunks(block: pa.Table) -> pa.Table:
        index_block = _build_index_block(block, config)
        serialized = cloudpickle.dumps(index_block) if index_block else b""
        chunks = pa.array(
            [
                serialized[i : i + _CHUNK_BYTES]
                for i in range(0, len(serialized), _CHUNK_BYTES)
            ],
            pa.binary(),
        )
        block_ids = pa.repeat(block["block"][0], len(chunks))
        return pa.table(
            {"piece": np.arange(len(chunks)), "content": chunks, "block": block_ids}
        )

    spark = items.sparkSession
    index_dir = new_scratch_path(spark, "index")
    bucketed_items = items.withColumn("block", pmod(xxhash64("item_id", "text"), count))
    bucketed_items.groupBy("block").applyInArrow(
        build_index_chunks, _CHUNK_SCHEMA
    ).write.partitionBy("block").parquet(index_dir)
    for block_dir in files.matching(spark, index_dir, "block=*"):
        uris = [
            files.as_uri(spark, file)
            for file in files.matching(spark, block_dir, "*.parquet")
        ]
        yield _StoredIndexBlock(
            uris if _can_open(uris[0]) else spark.read.parquet(block_dir).toArrow()
        )


def _build_index_block(items: pa.Table, config: MatchConfig) -> _IndexBlock | None:
    """Build an index block for these items, or return None if all are too short to match."""
    table = folding_table(_WORD_CHAR_CATEGORIES)
    normalized = [
        normalize_text(f" {text} ", table)[0][1:-1]
        for text in to_python_strings(items["text"])
    ]
    lengths = np.array([len(codes) for codes in normalized])
    eligible_idx = np.flatnonzero(lengths >= config.min_chars)
    if not len(eligible_idx):
        return None
    index = QGramIndex(
        [normalized[i] for i in eligible_idx], config.error_rate, config.quote_chars
    )
    passage_counts = -(-lengths[eligible_idx] // config.passage_chars)
    return _IndexBlock(
        index,
        items["item_id"].take(eligible_idx).combine_chunks(),
        lengths[eligible_idx],
        passage_counts,
        table,
    )


def _open(uri: str) -> pa.NativeFile:
    file_system, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return file_system.open_input_file(path)


def _can_open(uri: str) -> bool:
    try:
        _open(uri).close()
    except (pa.ArrowException, OSError):
        return False
    return True


def _read(uri: str) -> pa.Table:
    with _open(uri) as file:
        return pq.ParquetFile(file).read(use_threads=False)
