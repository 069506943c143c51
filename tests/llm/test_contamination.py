import random

import numpy as np
import pytest
from pyspark import Broadcast, SparkContext, TaskContext

from stayreel.llm import contamination, qgram_filter
from stayreel.llm.contamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from stayreel.llm.qgram_filter import QGramIndex
from stayreel.llm.queries import decontamination
from stayreel.sources.dataset import load_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    build_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_query_plan, collect_sorted_rows

ITEMS_SCHEMA = "item_id string, text string"
QUESTION = "Which planet of the solar system has the most moons, and when was the last of them found?"


def reference_edit_distance(
    pattern: np.ndarray, text: np.ndarray, anywhere: bool = True
) -> int:
    """Compute the full-DP edit distance to the closest substring, or to the whole text if `anywhere` is false."""
    offsets = np.arange(len(text) + 1)
    row = np.zeros_like(offsets) if anywhere else offsets
    for code in pattern:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text != code)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min() if anywhere else row[-1]


@pytest.mark.parametrize(
    "letters, error_rate", [(2, 0.1), (4, 0.12), (20, 0.1), (20, 0)]
)
def test_qgram_filter_has_no_false_negatives(monkeypatch, letters, error_rate):
    monkeypatch.setattr(qgram_filter, "_STRETCH_CHARS", 512)
    monkeypatch.setattr(qgram_filter, "_MOST_HITS_AT_ONCE", 300)
    rng = np.random.default_rng(letters)
    patterns = [
        rng.integers(letters, size=length, dtype=np.uint32)
        for length in rng.integers(8, 150, 120)
    ]
    codes = []
    for pattern in patterns:
        quote = list(pattern)
        for _ in range(rng.integers(len(pattern) // 7 + 1)):
            pos = rng.integers(len(quote))
            quote[pos : pos + rng.integers(2)] = rng.integers(
                letters, size=rng.integers(2)
            )
        codes += [*quote, *rng.integers(letters, size=rng.integers(9))]
    text = np.array(codes, np.uint32)
    index = QGramIndex(patterns, error_rate)

    matches = index.search(text)
    for pattern_id, pattern in enumerate(patterns):
        pattern_matches = matches[matches["pattern"] == pattern_id]
        min_edits = reference_edit_distance(pattern, text)
        assert min(pattern_matches["edits"], default=None) == (
            min_edits if min_edits <= index.budgets[pattern_id] else None
        )
        for match in pattern_matches[pattern_matches["edits"] == min_edits][:3]:
            assert (
                reference_edit_distance(
                    pattern, text[match["start"] : match["end"]], anywhere=False
                )
                == min_edits
            )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(block_chars=300)])
def test_locates_quotes_despite_case_punctuation_and_typos(spark, matching):
    rng = random.Random(4)
    essay = generate_random_text(rng, 100)
    filler = generate_random_text(rng, 50_000)
    items = [
        ("q", QUESTION),
        ("q", QUESTION),
        (None, essay),
        ("short", "Yes"),
        ("empty", ""),
        ("null", None),
    ]
    # Intentional typos: one deletion, one substitution and one insertion.
    corrupted = "WHICH planet of the solr system -- has the mosd moons and when was the laast of them\nfound"
    texts = [
        f"{filler} 😀 {corrupted}!",
        f"Yes. {essay[120:400]}",
        QUESTION[:45],
        QUESTION[45:],
        filler,
        "",
        None,
    ]
    docs = create_documents_df(spark, enumerate(texts), 1)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)

    result = find_contamination(docs, benchmark, matching)
    assert "Exchange" not in get_query_plan(result)
    (full_match,), (partial_match,), *clean = [
        row.quotes for row in result.orderBy("doc_id").collect()
    ]
    assert (
        full_match.item_id,
        full_match.edits,
        texts[0][full_match.start : full_match.end],
    ) == ("q", 3, corrupted)
    assert (partial_match.item_id, partial_match.passage, partial_match.edits) == (
        None,
        1,
        0,
    )
    assert clean == [[]] * 5
    assert_rows_equal(
        drop_contaminated(docs, benchmark, matching), list(enumerate(texts))[2:]
    )


def has_fuzzy_substring_match(
    pattern: np.ndarray, text: np.ndarray, error_rate: float, min_match_chars: int
) -> bool:
    """Check if the pattern or a long enough substring matches within its edit budget, using full DP per start offset."""
    offsets = np.arange(len(text) + 1)
    rows = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for length in range(1, len(pattern) + 1):
        rows = rows[:-1]
        mismatches = text != pattern[length - 1 :, None]
        rows = np.hstack(
            [rows[:, :1] + 1, np.minimum(rows[:, 1:] + 1, rows[:, :-1] + mismatches)]
        )
        rows = np.minimum.accumulate(rows - offsets, axis=1) + offsets
        max_edits = min(int(error_rate * length), length // qgram_filter.Q - 1)
        if rows.min() <= max_edits and (
            length - rows.min() >= min_match_chars or length == len(pattern)
        ):
            return True
    return False


@pytest.mark.parametrize(
    "letters, error_rate, least",
    [(2, 0.1, 50), (4, 0.12, 50), (20, 0.1, 50), (20, 0.05, 24)],
)
def test_qgram_filter_partial_matches_agree_with_full_alignment(
    monkeypatch, letters, error_rate, least
):
    monkeypatch.setattr(qgram_filter, "_STRETCH_CHARS", 64)
    rng, outcomes = np.random.default_rng(letters), []
    for _ in range(150):
        pattern = rng.integers(letters, size=rng.integers(40, 180), dtype=np.uint32)
        quote = list(
            pattern[
                rng.integers(len(pattern) // 4) : len(pattern)
                - rng.integers(len(pattern) // 4)
            ]
        )
        for _ in range(rng.integers(len(quote) // 4)):
            pos = rng.integers(len(quote))
            quote[pos : pos + rng.integers(3)] = rng.integers(
                letters, size=rng.integers(3)
            )
        text = np.array(
            [*rng.integers(letters, size=9), *quote, *rng.integers(letters, size=9)],
            np.uint32,
        )
        barrier_pos = rng.integers(len(text))

        text_with_barrier = np.insert(text, barrier_pos, qgram_filter.BARRIER)
        matches = QGramIndex([pattern], error_rate, least).search(text_with_barrier)
        outcomes.append(
            any(
                has_fuzzy_substring_match(pattern, segment, error_rate, least)
                for segment in np.split(text, [barrier_pos])
            )
        )
        assert (len(matches) > 0) == outcomes[-1]
        for match in matches:
            pattern_span = pattern[match["offset"] :][: match["length"]]
            text_span = text_with_barrier[match["start"] : match["end"]]
            assert qgram_filter.BARRIER not in text_span
            assert (
                reference_edit_distance(pattern_span, text_span, anywhere=False)
                <= match["edits"]
                <= error_rate * len(pattern_span)
            )
    assert 20 < sum(outcomes) < 130


def test_detects_partial_quotes_and_quotes_with_missing_line(spark):
    rng = random.Random(6)
    lines = [generate_random_text(rng, 18) for _ in range(3)]
    item = "\n".join(lines)
    words = item.split()
    excerpts = [
        " ".join(span) for span in (words[:12], words[8:46], words[21:33], words[-12:])
    ]
    # Intentional corruption: drop the middle line, and replace every twelfth character of one excerpt.
    corrupted = "".join(
        "z" if pos % 12 == 11 else char for pos, char in enumerate(excerpts[2])
    )
    quotes = [*excerpts, f"{lines[0]}\n{lines[2]}", corrupted, item[100:140]]
    texts = [
        f"{generate_random_text(rng, 30)} {quote} {generate_random_text(rng, 30)}"
        for quote in quotes
    ]

    result = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        spark.createDataFrame([("i", item)], ITEMS_SCHEMA),
    )
    rows = result.orderBy("doc_id").collect()
    assert [row.contaminated for row in rows] == [True] * 6 + [False]
    for row, excerpt in zip(rows, excerpts):
        assert [
            (row.text[quote.start : quote.end].strip(), quote.edits)
            for quote in row.quotes
        ] == [(excerpt, 0)]


def test_multi_pass_search_limits_live_broadcasts_and_matches_single_pass(
    spark, monkeypatch
):
    rng = random.Random(5)
    items = [(str(item_id), generate_random_text(rng, 20)) for item_id in range(12)]
    all_items_text = " ".join(text for _, text in items)
    contaminated_rows = [
        (1, all_items_text),
        (1, all_items_text),
        (1, items[0][1]),
        (None, items[7][1]),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*contaminated_rows, *build_edge_case_rows()])
    )
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA).coalesce(1)
    expected = collect_sorted_rows(
        find_contamination(docs, benchmark).select("doc_id", "quotes", "contaminated")
    )
    assert sorted(
        len(quotes) for _, quotes, contaminated in expected if contaminated
    ) == [1, 1, 12, 12]

    live_counts = [0]
    broadcast = SparkContext.broadcast
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: live_counts.append(live_counts[-1] + 1) or broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda *args: live_counts.append(live_counts[-1] - 1) or destroy(*args),
    )
    result = find_contamination(
        docs, benchmark, MatchConfig(block_chars=350, blocks_per_pass=2)
    )
    assert max(live_counts) == 2 and live_counts.count(0) > 2
    assert_rows_equal(result.select("doc_id", "quotes", "contaminated"), expected)
    assert_conflicting_columns_preserved(result)


def test_benchmark_is_indexed_and_read_only_on_executors(spark, monkeypatch):
    docs = create_documents_df(spark, [(1, QUESTION), (2, "other")])
    benchmark = spark.createDataFrame([("q", QUESTION)], ITEMS_SCHEMA)

    def build_index_on_executor(*args):
        return (
            QGramIndex(*args)
            if TaskContext.get()
            else pytest.fail("indexed outside a task")
        )

    monkeypatch.setattr(contamination, "QGramIndex", build_index_on_executor)
    monkeypatch.setattr(
        type(benchmark), "toArrow", lambda *_: pytest.fail("fetched outside a task")
    )
    assert drop_contaminated(docs, benchmark).collect() == [(2, "other")]


def test_supports_shared_storage_readable_only_by_spark(spark, monkeypatch):
    docs = create_documents_df(spark, [(1, QUESTION), (2, "other")])
    benchmark = spark.createDataFrame([("q", QUESTION)], ITEMS_SCHEMA)
    monkeypatch.setattr(
        contamination.files, "as_uri", lambda *_: "unknown://store/file"
    )
    assert_rows_equal(drop_contaminated(docs, benchmark), [(2, "other")])


def test_large_benchmark_of_short_items_keeps_all_documents(spark):
    benchmark = spark.createDataFrame(
        [("a", "Yes"), ("b", "No")], ITEMS_SCHEMA
    ).coalesce(1)
    result = drop_contaminated(
        create_documents_df(spark, [(1, "Yes")]),
        benchmark,
        MatchConfig(block_chars=3, blocks_per_pass=1),
    )
    assert_rows_equal(result, [(1, "Yes")])


def test_empty_benchmark_keeps_all_documents(spark):
    assert_rows_equal(
        drop_contaminated(
            create_documents_df(spark, [(1, QUESTION)]),
            spark.createDataFrame([], ITEMS_SCHEMA),
        ),
        [(1, QUESTION)],
    )


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError):
        MatchConfig(error_rate=0.2)


def test_flags_sample_documents_containing_benchmark_items(spark, sample):
    items = [
        text.lower()
        for _, text in collect_sorted_rows(load_table(spark, sample, "benchmark"))
    ]
    texts = collect_sorted_rows(
        load_table(spark, sample, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, any(item in text.lower() for item in items)) for doc_id, text in texts
    ]
    assert sum(contaminated for _, contaminated in expected) > 10
    assert_rows_equal(decontamination(spark, sample).drop("quotes"), expected)
