import random

import pytest

from stayreel.llm.queries import line_dedup
from stayreel.llm.repeated_lines import MinRunLength, remove_repeated_lines
from stayreel.sources.dataset import load_table
from tests.llm.support import create_documents_df
from tests.support import assert_rows_equal, collect_sorted_rows


def brute_force_deduplicate_lines(
    rows: list[tuple], min_run: MinRunLength
) -> list[tuple]:
    """Deduplicate lines by scanning the corpus in order and tracking every run of lines, of any length."""
    seen_runs, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank_lines)):
            for end in range(start, len(non_blank_lines)):
                run = tuple(line for _, line in non_blank_lines[start : end + 1])
                if run in seen_runs and (
                    len(run) >= min_run.lines or sum(map(len, run)) >= min_run.chars
                ):
                    removed_indices.update(
                        index for index, _ in non_blank_lines[start : end + 1]
                    )
                seen_runs.add(run)
        last_non_blank_indices = [
            max(
                (index for index, _ in non_blank_lines if index <= position),
                default=None,
            )
            for position in range(len(lines))
        ]
        retained_lines = [
            line
            for line, index in zip(lines, last_non_blank_indices)
            if index not in removed_indices
        ]
        results.append((doc_id, "\n".join(retained_lines), len(removed_indices)))
    return results


@pytest.mark.parametrize(
    "least",
    [
        MinRunLength(1, 99),
        MinRunLength(3, 20),
        MinRunLength(4, 999),
        MinRunLength(5, 30),
    ],
)
def test_removes_duplicate_runs_and_keeps_first_occurrence(spark, as_if_large, least):
    rng = random.Random(least.lines)
    lines = ["a", " a\r", "b", "cc", "ddddd", "e" * 12, "f" * 19, "g" * 20, "", "  "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in range(200)
    ]
    assert_rows_equal(
        remove_repeated_lines(create_documents_df(spark, rows), least),
        brute_force_deduplicate_lines(rows, least),
    )


def test_line_dedup_matches_brute_force_on_sample(spark, sample):
    rows = collect_sorted_rows(
        load_table(spark, sample, "documents").select("doc_id", "text")
    )
    assert_rows_equal(
        line_dedup(spark, sample), brute_force_deduplicate_lines(rows, MinRunLength())
    )


def test_null_id_sorts_first_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (1, "own\na\nb\n\nc\nend"),
        (None, "a\nb\nc"),
        (None, "a\nb\nc"),
        (2, None),
        (3, "x\nx\nx\nx\nx"),
    ]
    expected = [
        (1, "own\nend", 3),
        (None, "a\nb\nc", 0),
        (None, "a\nb\nc", 0),
        (2, None, 0),
        (3, "x", 4),
    ]
    assert_rows_equal(remove_repeated_lines(create_documents_df(spark, rows)), expected)


def test_handles_documents_with_many_lines(spark):
    lines = [f"line {i}" for i in range(50_000)]
    rows = [(1, "\n".join(lines[10:])), (2, "\n".join(lines))]
    assert_rows_equal(
        remove_repeated_lines(create_documents_df(spark, rows)),
        [(*rows[0], 0), (2, "\n".join(lines[:10]), 49_990)],
    )
