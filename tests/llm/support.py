"""Synthetic text and edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "key",
    "size",
    "count",
    "node",
    "digest",
    "run",
    "deleted",
    "piece",
    "words",
    "_shard",
    "a.b",
)

# Synthetic texts covering edge cases in whitespace, Unicode scripts, length and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "12 345 !?",
    "a",
    "It's  two   spaces,   isn't it?\n\n\n  Yes.  ",
    "x\x1c\x1d y\x85 z  　 w᠎ v\x0b\x0cu\x00t",
    "before  <|endoftext|>after<|startoftext|> <|ENDOFTEXT|>",
    "ΟΔΥΣΣΕΥΣ İstanbul straße é ́x 漢字かな。한글 👩‍👩‍👧 \U00031350,\U0001e4d0. �",
    "long" * 3_000,
]


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate random words from a vocabulary large enough that two texts are unlikely to share a word 5-gram."""
    return " ".join(
        "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows, num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(rows), DOCUMENT_SCHEMA).coalesce(num_partitions)


def build_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts and one very long text, plus duplicate rows, duplicate IDs and null IDs."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_random_text(random.Random(0), 60_000)], 100
        )
    )
    return [
        *rows,
        *rows[5:7],
        (105, "another text under a used id"),
        (None, "no id at all"),
        (None, None),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
        | {"meta": create_map(lit(1), lit(2))}
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    actual = result.select(
        *[f"`{name}`" for name in CONFLICTING_COLUMN_NAMES], col("meta")[1]
    ).distinct()
    assert [tuple(row) for row in actual.collect()] == [(*CONFLICTING_COLUMN_NAMES, 2)]
