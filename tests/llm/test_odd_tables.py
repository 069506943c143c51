"""Contract tests for all operators: edge-case rows, extra columns and empty input."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from stayreel.llm import bpe
from stayreel.llm.contamination import find_contamination
from stayreel.llm.language import identify_language, train_language_profiles
from stayreel.llm.main_text import extract_main_text
from stayreel.llm.near_duplicates import similarity_classes
from stayreel.llm.quality import judge_quality
from stayreel.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from stayreel.llm.repeated_lines import remove_repeated_lines
from stayreel.llm.sharding import shard_documents
from stayreel.llm.token_files import read_token_files, write_token_files
from stayreel.llm.toxicity import label_documents, score_toxicity, train_toxicity
from stayreel.llm.vocabulary import resolve_tokenizer_path
from stayreel.sources.workspace import materialize, new_scratch_path
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    build_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def toxicity(docs):
    labels = docs.select("doc_id", nullif(col("doc_id") % 3, lit(2)).alias("toxic"))
    return score_toxicity(docs, train_toxicity(label_documents(docs, labels)))


def contamination(docs):
    return find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "left(text, 60) AS text")
    )


def token_files(docs):
    output_dir = new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), output_dir, end_id=1
    )
    return read_token_files(docs.sparkSession, output_dir)


COLUMN_OPERATORS = {
    "language": lambda docs: identify_language(
        docs, train_language_profiles(docs.withColumn("lang", lit("xx")))
    ),
    "toxicity": toxicity,
    "repeated_lines": remove_repeated_lines,
    "sharding": lambda docs: shard_documents(docs, 3),
    "main_text": lambda docs: extract_main_text(docs.withColumn("html", col("text"))),
    "contamination": contamination,
    "quality": judge_quality,
}
TABLE_OPERATORS = {
    "near_duplicates": similarity_classes,
    "token_files": token_files,
    "bpe": lambda docs: bpe.decode(
        bpe.encode(docs, resolve_tokenizer_path(BYTE_TOKENIZER)),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    ),
}
OPERATORS = COLUMN_OPERATORS | TABLE_OPERATORS


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_row_per_edge_case_row_with_conflicting_columns(spark, name):
    result = materialize(
        OPERATORS[name](
            with_conflicting_columns(create_documents_df(spark, build_edge_case_rows()))
        )
    )
    assert_rows_equal(
        result.select("doc_id"), [row[:1] for row in build_edge_case_rows()]
    )
    if name in COLUMN_OPERATORS:
        assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("name", COLUMN_OPERATORS)
def test_output_columns_overwrite_existing_columns(spark, name):
    docs = create_documents_df(spark, [(1, "One short and quite ordinary sentence.")])
    expected = COLUMN_OPERATORS[name](docs)
    stale_docs = docs.withColumns(
        {
            column: lit("stale")
            for column in expected.columns
            if column not in docs.columns
        }
    )
    assert COLUMN_OPERATORS[name](stale_docs).collect() == expected.collect()
