import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stayreel.llm import direct_codes
from stayreel.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_output
from stayreel.llm.token_files import read_token_files, lookup_tokens, write_token_files
from stayreel.llm.vocabulary import resolve_tokenizer_path
from stayreel.sources.dataset import load_table
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_random_text
from tests.support import assert_rows_equal, collect_sorted_rows


def reference_token_layout(rows: list[tuple], tokenizer_name: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    offset = 0
    result = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        result.append(
            (
                doc_id,
                offset,
                len(token_ids),
                token_ids,
                np.array(token_ids, "<u4").tobytes(),
            )
        )
        offset += len(token_ids)
    return result


@pytest.mark.parametrize(
    "count, different", [(0, 1), (1, 1), (512, 256), (5_000, 300), (400_000, 100_000)]
)
def test_encoded_ids_support_random_access(count, different):
    rng = np.random.default_rng(count)
    token_ids = rng.permutation(np.arange(count) % different * 3)
    codes = direct_codes.DirectlyAddressableCodes(direct_codes.encode(token_ids))
    positions = rng.permutation(count)
    assert len(codes) == count
    assert np.array_equal(codes.all(), token_ids)
    assert np.array_equal(codes.at(positions), token_ids[positions])


def test_frequent_ids_compress_to_about_one_byte():
    token_ids = 50_000 - np.random.default_rng(0).zipf(1.5, 100_000) % 50_000
    assert len(direct_codes.encode(token_ids)) < 1.35 * len(token_ids)


@pytest.mark.parametrize("tokenizer_name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_files_match_reference_tokenizer_in_document_order(
    spark, tmp_path, tokenizer_name
):
    rng = random.Random(2)
    output_dir = tmp_path / "token files"
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_random_text(rng, rng.randint(1, 400)) for _ in range(80)],
    ]
    rows = [(None, "first"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    docs_df = create_documents_df(spark, rng.sample(rows, len(rows)))
    tokenizer_path = resolve_tokenizer_path(tokenizer_name)
    write_token_files(
        docs_df, tokenizer_path, str(output_dir), end_id=1, text_bytes_per_segment=4_000
    )

    (output_dir / "tokens" / "000000-lost-attempt.dac").write_bytes(b"half a file")
    expected = reference_token_layout(rows, tokenizer_name)
    assert_rows_equal(read_token_files(spark, str(output_dir)), expected)

    corpus_tokens = [token for row in expected for token in row[3]]
    positions_df = spark.range(-7, len(corpus_tokens) + 20, 7).toDF("position")
    assert_rows_equal(
        lookup_tokens(positions_df, str(output_dir)),
        list(enumerate(corpus_tokens))[::7],
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, tokenizer_path, str(output_dir), end_id=1)


def test_sample_round_trips_through_token_files(spark, sample):
    expected = reference_token_layout(
        collect_sorted_rows(
            load_table(spark, sample, "documents").select("doc_id", "text")
        ),
        WORD_TOKENIZER,
    )
    assert_rows_equal(
        token_output(spark, sample),
        [(*row[:3], zlib.crc32(row[4])) for row in expected],
    )
