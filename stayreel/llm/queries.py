"""Queries that run the operators on a dataset's ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from stayreel.llm import bpe
from stayreel.llm.contamination import find_contamination
from stayreel.llm.language import identify_language, train_language_profiles
from stayreel.llm.main_text import extract_main_text
from stayreel.llm.near_duplicates import similarity_classes
from stayreel.llm.quality import RULES, judge_quality
from stayreel.llm.repeated_lines import remove_repeated_lines
from stayreel.llm.sharding import document_size, shard_documents
from stayreel.llm.token_files import read_token_files, write_token_files
from stayreel.llm.toxicity import label_documents, score_toxicity, train_toxicity
from stayreel.llm.vocabulary import resolve_tokenizer_path
from stayreel.sources.dataset import load_table
from stayreel.sources.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 40
TOXICITY_THRESHOLD = 0.3


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained without the 25% holdout set."""
    docs = load_table(spark, data_dir, "documents")
    profiles = train_language_profiles(docs.filter(~_is_held_out()))
    return identify_language(docs, profiles).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and offending sentences, using a model trained without the 25% holdout set."""
    docs = load_table(spark, data_dir, "documents")
    model = train_toxicity(
        label_documents(
            docs, load_table(spark, data_dir, "labels").filter(~_is_held_out())
        )
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model, TOXICITY_THRESHOLD)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "offending"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at a Jaccard threshold of 0.8 on 5-word shingles."""
    return similarity_classes(load_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document's text."""
    return remove_repeated_lines(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of nearly equal byte size."""
    return shard_documents(
        load_table(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce(col("text"), lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(load_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains benchmark text."""
    contamination = find_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    return contamination.select("doc_id", "contaminated", "quotes")


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        load_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        output_dir,
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("id_bytes").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    digest_cols = {
        "n_tokens": size("ids").cast("long"),
        "ids_sha256": sha2("id_bytes", 256),
    }
    encoded = bpe.encode(load_table(spark, data_dir, "documents"), tokenizer_path)
    decoded = bpe.decode(
        encoded.withColumns(digest_cols).drop("id_bytes"), tokenizer_path
    )
    return decoded.select(
        "doc_id", *digest_cols, sha2("text", 256).alias("decoded_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, line removal metrics and whether it passes the quality filters."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    removal_cols = [
        *[f"n_{rule}_lines" for rule in RULES],
        "lost_share",
        length("clean_text").alias("clean_chars"),
    ]
    return judge_quality(load_table(spark, data_dir, "documents")).select(
        "doc_id", *stat_cols, "base_failed", "kept", *removal_cols
    )


def _is_held_out() -> Column:
    """Select a deterministic 25% holdout set by ``doc_id`` hash. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
