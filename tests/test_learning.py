"""Test that the models outperform naive baselines on holdout data without data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from stayreel.plans.learning import queries, sql
from stayreel.plans.learning.countries import backtest_next_countries
from stayreel.plans.learning.genres import predict_genres
from stayreel.plans.learning.themes import compute_country_topics
from stayreel.plans.travel.locating import located_photos
from stayreel.plans.travel.visits import find_visits
from stayreel.sources.dataset import load_movies_and_ratings, load_photos_and_places
from tests.awkward_data import build_edge_case_tables, write_dataset
from tests.support import assert_rows_equal, collect_sorted_rows, fetch_sql_rows


def group_by_key(pairs) -> defaultdict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


@pytest.fixture(scope="module")
def altered(tmp_path_factory):
    """Write the edge-case dataset with different labels in its latest (holdout) batch."""
    tables = build_edge_case_tables()
    tables["ratings"] = [
        (
            user,
            movie,
            1.0 if batch_no == 5 and rating and 0.5 <= rating <= 5 else rating,
            time,
            batch_no,
        )
        for user, movie, rating, time, batch_no in tables["ratings"]
    ]
    holdout_ids = {photo[0] for photo in tables["photos"] if photo[-1] == 5}
    tables["photos"] = [
        (p[0], "other", *p[2:4], "pole", *p[5:]) if p[0] in holdout_ids else p
        for p in tables["photos"]
    ]
    return write_dataset(tmp_path_factory.mktemp("altered"), tables)


@pytest.mark.parametrize(
    "query", [queries.predict_ratings, queries.predict_photo_country]
)
def test_holdout_labels_do_not_affect_predictions(spark, awkward, altered, query):
    assert_rows_equal(query(spark, altered), collect_sorted_rows(query(spark, awkward)))


def test_predict_ratings(spark, dataset):
    valid_ratings = fetch_sql_rows(sql.VALID_RATINGS, dataset)
    holdout = [
        ((user, movie), rating)
        for user, movie, rating, is_holdout in valid_ratings
        if is_holdout
    ]
    actual = collect_sorted_rows(queries.predict_ratings(spark, dataset))
    assert [row[:2] for row in actual] == sorted({pair for pair, _ in holdout})
    assert all(0.5 <= row[2] <= 5 for row in actual)
    if len(holdout) >= 1_000:
        predictions = {row[:2]: row[2] for row in actual}
        train_mean = np.mean([row[2] for row in valid_ratings if not row[3]])
        error = np.linalg.norm([predictions[pair] - rating for pair, rating in holdout])
        assert error <= 0.85 * np.linalg.norm(
            [train_mean - rating for _, rating in holdout]
        )


def test_recommends_most_popular_unseen_movies_in_user_community(spark, dataset):
    seen = group_by_key(fetch_sql_rows(sql.TRAIN_INTERACTIONS, dataset))
    genres = group_by_key(fetch_sql_rows(sql.CATALOG_GENRES, dataset))
    global_counts = Counter(movie for movies in seen.values() for movie in movies)
    candidates = {
        movie for (movie,) in fetch_sql_rows(sql.CATALOG_MOVIES, dataset)
    } & global_counts.keys()
    community = {}
    community_counts = defaultdict(Counter)
    for user, movies in seen.items():
        genre_counts = Counter(genre for movie in movies for genre in genres[movie])
        community[user] = max(
            genre_counts, key=lambda genre: (genre_counts[genre], genre), default=None
        )
        community_counts[community[user]].update(movies if genre_counts else [])

    def recommend(user, counts):
        return sorted(
            candidates - seen[user],
            key=lambda m: (-counts[m], 0 if counts[m] else -global_counts[m], m),
        )[:10]

    expected = [
        (user, *ranked)
        for user in seen
        for ranked in enumerate(recommend(user, community_counts[community[user]]), 1)
    ]
    assert_rows_equal(queries.recommend_movies(spark, dataset), expected)

    holdout = set(fetch_sql_rows(sql.HOLDOUT_INTERACTIONS, dataset))
    if len(holdout) >= 1_000:
        baseline_hits = sum(
            (user, movie) in holdout
            for user in seen
            for movie in recommend(user, global_counts)
        )
        assert (
            sum((user, movie) in holdout for user, _, movie in expected)
            >= 1.3 * baseline_hits
        )


def test_predict_movie_genres(spark, dataset):
    genres = group_by_key(fetch_sql_rows(sql.CATALOG_GENRES, dataset))
    genre_counts = Counter(genre for labels in genres.values() for genre in labels)
    labelled_count = len(genres)
    actual = collect_sorted_rows(queries.predict_movie_genres(spark, dataset))
    catalog = sorted(fetch_sql_rows(sql.CATALOG_MOVIES, dataset))
    assert [row[:2] for row in actual] == [
        (movie, len(genres[movie])) for (movie,) in catalog
    ]
    assert all(genre in genre_counts for *_, genre in actual)
    if labelled_count >= 200:
        assert (
            sum(genre in genres[movie] for movie, _, genre in actual)
            >= max(genre_counts.values()) + 0.5 * labelled_count
        )


def test_genre_prediction_does_not_leak_target_movie_labels(spark, awkward):
    movies_df, ratings_df = load_movies_and_ratings(spark, awkward)
    relabelled_df = movies_df.withColumn(
        "genres", when(col("movie_id") == 1, "Western|Own").otherwise(col("genres"))
    )
    before, after = (
        collect_sorted_rows(predict_genres(df, ratings_df))[0][2]
        for df in (movies_df, relabelled_df)
    )
    assert before == after

    two_movies_df = spark.createDataFrame(
        [(1, "One", "Own"), (2, None, None)], movies_df.schema
    )
    assert_rows_equal(
        predict_genres(two_movies_df, ratings_df.limit(0)),
        [(1, 1, None), (2, 0, "Own")],
    )


def test_taste_segments(spark, dataset):
    rated = defaultdict(set)
    for user, movie, genre in fetch_sql_rows(sql.RATED_GENRES, dataset):
        rated[user].add((movie, genre))
    actual = collect_sorted_rows(queries.taste_segments(spark, dataset))
    assert [row[:2] for row in actual] == sorted(
        (user, len({movie for movie, _ in pairs})) for user, pairs in rated.items()
    )
    segments = np.array([segment for *_, segment in actual])
    assert set(segments) <= set(range(6))
    if len(actual) >= 500:
        genres = sorted({genre for pairs in rated.values() for _, genre in pairs})
        profiles = np.array(
            [
                [np.mean([g == genre for _, g in rated[row[0]]]) for genre in genres]
                for row in actual
            ]
        )
        centroids = np.array(
            [profiles[segments == segment].mean(axis=0) for segment in range(6)]
        )
        distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
        assert (
            distances[np.arange(len(actual)), segments].sum()
            <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


def test_one_segment_per_profile_when_fewer_profiles_than_segments(spark, tmp_path):
    movies = [(0, "Sad", "Drama"), (1, "Fun", "Comedy")]
    ratings = [(user, user % 2, 3.0, 1, 1) for user in range(10)]
    actual = collect_sorted_rows(
        queries.taste_segments(
            spark, write_dataset(tmp_path, {"movies": movies, "ratings": ratings})
        )
    )
    assert (
        len({(user % 2, segment) for user, _, segment in actual})
        == len({segment for *_, segment in actual})
        == 2
    )


def test_predict_photo_country(spark, dataset):
    photos = fetch_sql_rows(sql.LABELLED_PHOTOS, dataset)
    train_counts = Counter(
        country for *_, country, is_holdout in photos if country and not is_holdout
    )
    actual = collect_sorted_rows(queries.predict_photo_country(spark, dataset))
    assert [row[:2] for row in actual] == sorted(
        {photo[:2] for photo in photos if photo[3]}
    )
    assert all(country in train_counts for *_, country in actual)
    holdout = [photo[:3] for photo in photos if photo[3] and photo[2]]
    if len(holdout) >= 1_000:
        predictions = set(actual)
        majority_class = train_counts.most_common(1)[0][0]
        assert np.mean([row in predictions for row in holdout]) >= 0.5 + np.mean(
            [row[2] == majority_class for row in holdout]
        )


def test_predict_next_country(spark, dataset):
    routes = dict(fetch_sql_rows(sql.OWNER_ROUTES, dataset))
    train_counts = Counter(
        country
        for route in routes.values()
        for country in (route[:-1] if len(route) >= 3 else route)
    )
    actual = collect_sorted_rows(queries.predict_next_country(spark, dataset))
    expected_keys = sorted(
        (owner, route[-2]) for owner, route in routes.items() if len(route) >= 3
    )
    assert [row[:2] for row in actual] == expected_keys
    assert all(
        predicted in train_counts and predicted != current
        for _, current, predicted in actual
    )
    if len(actual) >= 200:
        baseline_hits = [
            next(c for c, _ in train_counts.most_common() if c != current)
            == routes[owner][-1]
            for owner, current, _ in actual
        ]
        assert np.mean(
            [predicted == routes[owner][-1] for owner, _, predicted in actual]
        ) >= 0.25 + np.mean(baseline_hits)


def test_holdout_visits_do_not_affect_predictions(spark, awkward):
    visits_df = find_visits(located_photos(*load_photos_and_places(spark, awkward)))
    relabelled_df = visits_df.withColumn(
        "country",
        expr("if(next_country IS NULL AND visit_no >= 3, 'Elsewhere', country)"),
    )
    assert_rows_equal(
        backtest_next_countries(relabelled_df),
        collect_sorted_rows(backtest_next_countries(visits_df)),
    )


def test_recovers_synthetic_topics_and_excludes_place_names(spark):
    rng = np.random.default_rng(8)
    beach_tags, ski_tags = (
        [f"{topic}{n}" for n in range(10)] for topic in ("beach", "ski")
    )
    beach_shares = {
        "Isle": 0.9,
        "Coast": 0.9,
        "Bay": 0.9,
        "Alps": 0.1,
        "Fjord": 0.1,
        "Peak": 0.1,
    }
    rows = [
        (
            f"owner{n}",
            country,
            " ".join(
                [country, *rng.choice(beach_tags if n < 100 * share else ski_tags, 5)]
            ),
        )
        for country, share in beach_shares.items()
        for n in range(100)
    ]
    photos_df = spark.createDataFrame(
        [*rows, (None, "Isle", "x"), ("ann", "Isle", None)],
        ["owner", "place_id", "tags"],
    )
    places_df = spark.createDataFrame(
        [(country, country) for country in beach_shares], ["place_id", "place_name"]
    )

    topic_rows = compute_country_topics(photos_df, places_df, topics=2).collect()
    assert {frozenset(row.top_tags) for row in topic_rows} == {
        frozenset(beach_tags),
        frozenset(ski_tags),
    }
    actual_shares = {
        row.country: row.share for row in topic_rows if row.top_tags[0] in beach_tags
    }
    assert actual_shares == pytest.approx(beach_shares, abs=0.1)


def test_every_country_has_complete_topic_distribution(spark, awkward):
    totals = collect_sorted_rows(
        queries.tag_topics(spark, awkward)
        .groupBy("country")
        .agg(count("*"), F.sum("share"))
    )
    assert [row[1:] for row in totals] == [(12, pytest.approx(1))] * 7


@pytest.mark.parametrize("countries", [1, 5])
def test_visitors_with_only_rare_tags_are_counted(spark, countries):
    common_tags = " ".join(f"tag{n}" for n in range(2_500))
    rows = [
        (f"owner{n}", f"land{n % min(2, countries)}", common_tags) for n in range(6)
    ]
    rows += [(f"guest{n}", f"land{n % countries}", f"own{n}") for n in range(20)]
    photos_df = spark.createDataFrame(rows, ["owner", "place_id", "tags"])
    places_df = photos_df.select(
        "place_id", col("place_id").alias("place_name")
    ).distinct()
    totals_df = (
        compute_country_topics(photos_df, places_df, topics=2, width=512)
        .groupBy("country", "visitors")
        .sum("share")
    )
    assert_rows_equal(
        totals_df,
        [
            (*country_count, 1.0)
            for country_count in Counter(row[1] for row in rows).items()
        ],
    )
