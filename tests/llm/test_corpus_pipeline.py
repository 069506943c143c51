import random

import pytest
from pyspark.sql.functions import col, length, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from stayreel.llm.queries import BYTE_TOKENIZER
from stayreel.llm.vocabulary import resolve_tokenizer_path
from stayreel.sources.workspace import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    build_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows

QUESTION = generate_random_text(random.Random(1), 20)


def add_metadata_columns(docs):
    return docs.withColumns(
        {
            "lang": lit("xx"),
            "source": lit("web"),
            "n_chars": length("text").cast("long"),
        }
    )


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, folder):
    rng = random.Random(2)
    first, second, third = (generate_random_text(rng, 150) for _ in range(3))
    texts = [
        first,
        "123 456",
        None,
        first,
        f"{second}\n{first}",
        f"{first} again",
        f"{third} {QUESTION}",
        "short one",
    ]
    add_metadata_columns(create_documents_df(spark, enumerate(texts))).write.parquet(
        f"{folder}/documents.parquet"
    )

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_ids_by_stage = [
        [0, 3, 4, 5, 6, 7],
        [0, 4, 5, 6, 7],
        [0, 4, 6, 7],
        [0, 4, 7],
    ]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = materialize(stage(spark, docs, folder))
        assert collect_sorted_rows(
            docs.filter("n_chars = length(text)").select("doc_id")
        ) == [(doc_id,) for doc_id in ids]

    encode = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER)).encode
    expected_texts = {0: first, 4: second, 7: "short one"}
    expected = [
        (doc_id, encode(text).ids, len(encode(text)), text)
        for doc_id, text in expected_texts.items()
    ]
    assert_rows_equal(corpus_pipeline.run(spark, folder), expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, folder, name, stage
):
    docs = with_conflicting_columns(
        add_metadata_columns(create_documents_df(spark, build_edge_case_rows()))
    )
    metadata_with_nulls = {
        column: when(col("doc_id") % 2 == 1, col(column))
        for column in ("lang", "source", "n_chars")
    }
    extra_columns = {
        column: lit("mine")
        for column in ("score", "n_removed_lines", "class_id", "quotes", "ids")
    }
    docs = docs.withColumns(metadata_with_nulls | extra_columns)
    result = materialize(stage(spark, docs, folder))
    assert result.count() > 5
    if name != "bpe":
        assert result.dtypes == docs.dtypes
        assert_conflicting_columns_preserved(result)
        assert_rows_equal(
            result.select(*extra_columns).distinct(), [("mine",) * len(extra_columns)]
        )


def test_empty_corpus_returns_no_rows(spark, folder):
    add_metadata_columns(create_documents_df(spark, [])).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
