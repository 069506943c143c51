import random
import re
from collections import Counter

from stayreel.llm.quality import LineRules, clean_lines, with_text_statistics
from stayreel.llm.queries import quality_rules
from stayreel.sources.dataset import load_table
from tests.llm.support import create_documents_df, build_edge_case_rows
from tests.support import assert_rows_equal, get_query_plan, collect_sorted_rows

CLEAN_LINE = "This line is a sentence of ordinary length, and it says something about the home of a family."


def reference_quality_stats(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "#é ", "\n", " \x0b", " "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 90)))
        for doc_id in range(1_000, 1_500)
    ]
    # Enough distinct n-grams to cause 32-bit hash collisions, and enough identical ones that pairwise comparison would hang.
    rows += [
        (1, " ".join(map(str, range(300_000)))),
        (2, "la " * 100_000),
        *build_edge_case_rows(),
    ]
    stats_df = with_text_statistics(create_documents_df(spark, rows)).drop("text")
    assert_rows_equal(
        stats_df, [(doc_id, *reference_quality_stats(text)) for doc_id, text in rows]
    )


def test_filters_lines_then_rejects_documents_with_too_much_removed(spark):
    # Synthetic web page noise.
    noise_lines = [
        "Home | News | About us.",
        "» Read more",
        "© 2020. All Rights Reserved.",
        "no stop",
        "WOW!!! $$$!",
    ]
    texts = [
        "\n".join([CLEAN_LINE, *noise_lines, "", CLEAN_LINE, CLEAN_LINE]),
        "\n".join([CLEAN_LINE, *noise_lines]),
        "他说。",
        " \n",
        None,
    ]
    removed_chars = sum(map(len, noise_lines))
    expected = [
        (
            0,
            "\n".join([CLEAN_LINE, "", CLEAN_LINE, CLEAN_LINE]),
            2,
            1,
            2,
            removed_chars / (removed_chars + 3 * len(CLEAN_LINE)),
            True,
        ),
        (
            1,
            CLEAN_LINE,
            2,
            1,
            2,
            removed_chars / (removed_chars + len(CLEAN_LINE)),
            False,
        ),
        (2, "他说。", 0, 0, 0, 0.0, True),
        (3, " \n", 0, 0, 0, 0.0, False),
        (4, "", 0, 0, 0, 0.0, False),
    ]
    assert_rows_equal(
        clean_lines(create_documents_df(spark, enumerate(texts))).drop("text"), expected
    )


def test_filter_phrases_are_configurable(spark):
    docs_df = create_documents_df(
        spark, [(1, "Home.\nAll rights reserved.\nImpressum.")]
    )
    for phrases, expected_line_count in [((), 3), (("impressum",), 2)]:
        rules = LineRules(navigation_phrases=(), boilerplate_phrases=phrases)
        assert (
            len(clean_lines(docs_df, rules).first().clean_text.split("\n"))
            == expected_line_count
        )


def test_quality_rules_match_sample_labels_without_python_udfs_or_shuffle(
    spark, sample
):
    quality_df = quality_rules(spark, sample)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(quality_df))
    predictions_df = (
        quality_df.filter("NOT base_failed")
        .join(load_table(spark, sample, "labels"), "doc_id")
        .select("kept", "quality")
    )
    confusion_matrix = Counter(collect_sorted_rows(predictions_df))
    assert confusion_matrix[False, 0] > 20 and confusion_matrix[True, 1] > 300
    assert confusion_matrix[False, 1] + confusion_matrix[True, 0] <= 2
