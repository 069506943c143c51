import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from stayreel.llm import bpe
from stayreel.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from stayreel.llm.vocabulary import resolve_tokenizer_path
from stayreel.session import temporary_settings
from stayreel.sources.dataset import load_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    build_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_query_plan, collect_sorted_rows

# Fragments that exercise the split boundaries of the pre-tokenizer regex.
BOUNDARY_FRAGMENTS = [
    *" \n\t\r  \x85\x1f.,!'\"-a1é漢́",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.mark.parametrize("words_per_block", [4_000_000, 1])
def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, tokenizer, words_per_block
):
    rng = random.Random(6)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    rows = [
        *build_edge_case_rows(),
        *[
            (doc_id, "".join(rng.choices(BOUNDARY_FRAGMENTS, k=12)))
            for doc_id in range(2_000)
        ],
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        encoded = bpe.encode(
            create_documents_df(spark, rows), tokenizer_path, words_per_block
        ).selectExpr("doc_id", "ids", "ids AS kept")
        expected = [
            (
                doc_id,
                tokenizer.encode(text or "", add_special_tokens=False).ids,
                text or "",
            )
            for doc_id, text in rows
        ]
        assert_rows_equal(bpe.decode(encoded, tokenizer_path), expected)


def test_decode_matches_reference_tokenizer_without_shuffle(spark, tokenizer):
    rng = random.Random(8)
    # IDs below 256 are single bytes, so random sequences of them are rarely valid UTF-8.
    id_sequences = [
        [],
        [50_256, 99_999, 40],
        *[rng.choices(range(limit), k=20) for limit in (256, 50_257) * 100],
    ]
    rows = [*enumerate(id_sequences), (-1, None), (-2, [None, 40])]
    encoded = with_conflicting_columns(
        spark.createDataFrame(rows, "number int, ids array<int>")
    )
    decoded = bpe.decode(encoded, resolve_tokenizer_path(BYTE_TOKENIZER))
    assert (
        get_query_plan(decoded).count("Exchange")
        == get_query_plan(decoded).count("BroadcastExchange")
        > 0
    )
    expected = enumerate(
        tokenizer.decode_batch(id_sequences, skip_special_tokens=False)
    )
    assert_rows_equal(
        decoded.select("number", "text"), [*expected, (-1, ""), (-2, "I")]
    )
    assert_conflicting_columns_preserved(decoded)


def test_encode_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            create_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        )


def test_sample_dataset_round_trips(spark, sample, tokenizer):
    expected = []
    for doc_id, text in collect_sorted_rows(
        load_table(spark, sample, "documents").select("doc_id", "text")
    ):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_rows_equal(bpe_round_trip(spark, sample), expected)
