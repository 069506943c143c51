"""Test reports against small inputs with hand-calculated expected results."""

import math

from stayreel.plans.incremental.editions import GazetteerVersionVisitStats
from stayreel.plans.movies.audiences import compute_genre_standard_errors
from stayreel.plans.movies.file_jobs import write_quoting_effect
from stayreel.plans.travel.countries import estimate_survival_curves
from tests.support import assert_rows_equal, run, write
from tests.test_visits import create_photos_df

SECONDS_PER_DAY = 86_400


def test_survival_curve_estimates_fraction_of_visits_exceeding_duration(spark):
    visits = [(0, "B"), (0.5, "B"), (1, "B"), (1.5, None), (2.5, "B"), (9, None)]
    rows = [
        ("A", int(days * SECONDS_PER_DAY), next_country)
        for days, next_country in visits
    ]
    survival_df = estimate_survival_curves(
        spark.createDataFrame(rows, "country string, seconds long, next_country string")
    )
    expected = [
        (0, 6, 1, 5 / 6),
        (1, 5, 2, 3 / 6),
        (2, 3, 0, 3 / 6),
        (3, 2, 1, 1 / 4),
        (9, 1, 0, 1 / 4),
    ]
    assert_rows_equal(survival_df.drop("country"), expected)


def test_genre_standard_errors_are_clustered_by_user(spark):
    movies_df = spark.createDataFrame(
        [(1, "One", "Drama"), (2, "Two", "Drama|Noir")], ["movie_id", "title", "genres"]
    )
    ratings_df = spark.createDataFrame(
        [(1, 1, 5.0), (1, 2, 5.0), (2, 1, 2.0)], ["user_id", "movie_id", "rating"]
    )
    # The mean Drama rating is 4, so the per-user residual sums are 2 and -2.
    expected_std_error = math.sqrt(2 / (2 - 1) * (2**2 + 2**2)) / 3
    assert_rows_equal(
        compute_genre_standard_errors(movies_df, ratings_df),
        [("Drama", 4.0, expected_std_error, 3, 2), ("Noir", 5.0, None, 1, 1)],
    )


def test_movie_with_quoted_title_is_counted_only_with_quote_aware_parsing(
    spark, tmp_path
):
    movies_path = write(
        tmp_path / "movies.csv", "1,Plain,Drama", '2,"Good, The",Drama|Western'
    )
    ratings_path = write(tmp_path / "ratings.csv", "1,1,2,0", "1,2,5,0", "2,2,5,0")
    quoting_effect_df = write_quoting_effect(
        spark, movies_path, ratings_path, str(tmp_path / "out")
    )
    assert_rows_equal(
        quoting_effect_df, [("Drama", 1, 2.0, 3, 4.0), ("Western", 0, None, 2, 5.0)]
    )


def test_gazetteer_update_rewrites_only_affected_rows(spark, tmp_path):
    photos_path, state_path, output_path = (
        str(tmp_path / name) for name in ("photos", "state", "out")
    )
    create_photos_df(
        spark, {"ann": "a@0 b@1 a@3 c@4 c@9", "bo": "a@0 a@2"}
    ).write.parquet(photos_path)

    def run_update_command(**country_by_place: str):
        places_path = write(
            tmp_path / "places.txt",
            *[
                f"{place_id}\t\t\t\t{country}\t\t"
                for place_id, country in country_by_place.items()
            ],
        )
        run(
            "update-gazetteer",
            "--photos",
            photos_path,
            "--places",
            places_path,
            "--state",
            state_path,
            "--output",
            output_path,
        )
        return spark.read.parquet(output_path).drop("owner")

    run_update_command(a="A", b="B")
    expected_changes = [
        ("A", "changed", 2, 1, SECONDS_PER_DAY, 4 * SECONDS_PER_DAY),
        ("B", "removed", 1, 0, 2 * SECONDS_PER_DAY, 0),
        ("C", "added", 0, 1, 0, 5 * SECONDS_PER_DAY),
    ]
    assert_rows_equal(run_update_command(a="A", b="A", c="C"), expected_changes)
    assert_rows_equal(run_update_command(a="A", b="A", c="C"), [])

    visit_stats = GazetteerVersionVisitStats(
        spark.read.parquet(photos_path), state_path
    )
    totals_df = visit_stats.result().select("owner", "country", "visits", "total_days")
    assert_rows_equal(
        totals_df, [("ann", "A", 1, 4.0), ("ann", "C", 1, 5.0), ("bo", "A", 1, 2.0)]
    )
    assert [visit_stats.table.written_by(batch_id).count() for batch_id in (2, 3)] == [
        3,
        0,
    ]
