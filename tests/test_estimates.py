"""Approximate results stay within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col

from stayreel.operators.sketches import (
    approx_distinct_with_subtotals,
    find_frequent_values,
)
from stayreel.plans.movies.queries import (
    approx_similar_raters,
    genre_top_movies_by_person,
)
from stayreel.plans.movies.sql import EXACT_SIMILAR_RATERS
from stayreel.plans.places.queries import approx_frequent_tags
from stayreel.plans.places.sql import EXACT_TAG_USES
from stayreel.plans.travel.queries import approx_country_visitors, approx_stay_quantiles
from stayreel.plans.travel.sql import EXACT_COUNTRY_VISITORS, SORTED_STAY_LENGTHS
from tests.awkward_data import write_dataset
from tests.support import assert_rows_equal, collect_sorted_rows, fetch_sql_rows


def assert_frequency_estimates(
    estimates: dict, exact_counts: dict, min_support: float
) -> None:
    threshold = min_support * sum(exact_counts.values())
    assert {
        value for value, count in exact_counts.items() if count >= threshold
    } <= estimates.keys()
    assert all(exact_counts[value] >= threshold / 2 for value in estimates)
    assert all(
        abs(count - exact_counts[value]) <= threshold / 4
        for value, count in estimates.items()
    )


def test_country_visitors(spark, dataset):
    expected = sorted(fetch_sql_rows(EXACT_COUNTRY_VISITORS, dataset))
    actual = collect_sorted_rows(approx_country_visitors(spark, dataset))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        abs(approx_row[2] - exact_row[2]) <= max(2, 0.05 * exact_row[2])
        for approx_row, exact_row in zip(actual, expected)
    )


def test_approx_distinct_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(900_000).selectExpr(
        "'k' AS key", "int(id % 2) AS detail", "string(id % 300001) AS value"
    )
    estimates = collect_sorted_rows(
        approx_distinct_with_subtotals(df, "key", "detail", "value", "n")
    )
    assert [detail for _, detail, _ in estimates] == [None, 0, 1]
    assert all(abs(n - 300_001) <= 0.03 * 300_001 for *_, n in estimates)


def test_stay_quantiles(spark, dataset):
    stay_lengths = dict(fetch_sql_rows(SORTED_STAY_LENGTHS, dataset))
    actual = collect_sorted_rows(approx_stay_quantiles(spark, dataset))
    assert [row[:2] for row in actual] == sorted(
        (country, len(seconds)) for country, seconds in stay_lengths.items()
    )
    for country, visit_count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in stay_lengths[country]
            assert (
                bisect_left(stay_lengths[country], estimate) / visit_count
                <= quantile + 0.01
            )
            assert (
                bisect_right(stay_lengths[country], estimate) / visit_count
                >= quantile - 0.01
            )


def test_frequent_tags(spark, dataset):
    assert_frequency_estimates(
        dict(collect_sorted_rows(approx_frequent_tags(spark, dataset))),
        dict(fetch_sql_rows(EXACT_TAG_USES, dataset)),
        0.001,
    )


def test_frequent_values_when_cardinality_exceeds_sketch_size(spark):
    values_df = spark.range(300_000).selectExpr(
        "string(if(id % 2 = 0, id, -floor(1 / rand(1)))) AS value"
    )
    exact_counts = dict(collect_sorted_rows(values_df.groupBy("value").count()))
    assert_frequency_estimates(
        dict(collect_sorted_rows(find_frequent_values(values_df, "value", 0.01, "n"))),
        exact_counts,
        0.01,
    )
    assert (
        find_frequent_values(
            values_df.filter(col("value") == "none"), "value", 0.01, "n"
        ).collect()
        == []
    )


def test_similar_raters(spark, sample):
    exact_pairs = set(fetch_sql_rows(EXACT_SIMILAR_RATERS, sample))
    approx_pairs = collect_sorted_rows(approx_similar_raters(spark, sample))
    assert set(approx_pairs) <= exact_pairs
    assert len(approx_pairs) == len(set(approx_pairs)) >= 0.9 * len(exact_pairs) > 0


def test_near_duplicate_accounts_count_as_one_person(spark, tmp_path):
    duplicate_account_ratings = [
        (user_id, movie_id, 5.0, 1, 1)
        for user_id in range(4)
        for movie_id in [1, *range(100, 120), 200 + user_id]
    ]
    other_ratings = [
        (10, 1, 3.0, 1, 1),
        *[(user_id, 2, None, None, 1) for user_id in (10, 11, 12, 12)],
    ]
    movies = [
        (1, "Pushed", "Drama"),
        (2, None, "Drama| Drama"),
        (3, "Unrated", "Drama"),
        (100, "Unfiled", None),
    ]
    ranked_df = genre_top_movies_by_person(
        spark,
        write_dataset(
            tmp_path,
            {"movies": movies, "ratings": duplicate_account_ratings + other_ratings},
        ),
    )
    assert_rows_equal(
        ranked_df, [("Drama", 1, 2, None, 3), ("Drama", 2, 1, "Pushed", 2)]
    )
