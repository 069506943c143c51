"""End-to-end pipeline from raw documents to token ids, chaining the ``stayreel.llm`` operators.

Each stage consumes the full output of the previous one. Its result is materialized as Parquet in the shared
directory and read back, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from stayreel.llm import bpe
from stayreel.llm.contamination import drop_contaminated
from stayreel.llm.documents import unwrap_row
from stayreel.llm.language import filter_known_languages, train_language_profiles
from stayreel.llm.near_duplicates import drop_near_duplicates
from stayreel.llm.queries import BYTE_TOKENIZER
from stayreel.llm.repeated_lines import remove_repeated_lines
from stayreel.llm.vocabulary import resolve_tokenizer_path
from stayreel.sources.dataset import load_table
from stayreel.sources.workspace import materialize

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Several copies of each batch are held outside the executor heap. The setting is not restored, because a stage's
    DataFrame is evaluated lazily after the stage returns. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters and, if ``lang`` has any labels, those matching none of the labeled languages."""
    _limit_arrow_batch_size(spark)
    return filter_known_languages(docs, train_language_profiles(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line sequences, update ``n_chars`` for modified documents, and drop any that become blank."""
    metadata = struct("*").withField("text", lit(None).cast("string")).alias("row")
    cleaned = remove_repeated_lines(docs.select(metadata, "doc_id", "text"))
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return unwrap_row(
        cleaned.filter(is_unchanged | col("text").rlike(r"\S")),
        {"text": col("text"), "n_chars": n_chars},
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Null and empty texts form a single cluster."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the dataset's benchmark. Null and empty texts never match."""
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``token_ids``, ``n_tokens`` and decoded ``text`` (empty for null input)."""
    _limit_arrow_batch_size(spark)
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER)
    # Materialize the ids before decoding so that each task needs one Python worker instead of two.
    encoded = materialize(bpe.encode(docs, tokenizer).select("doc_id", "ids"))
    token_columns = {"token_ids": col("ids"), "n_tokens": size("ids").cast("long")}
    return bpe.decode(encoded.withColumns(token_columns), tokenizer)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents. Empty input produces an empty result."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
