"""Per-movie and per-user reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from stayreel.functions.text import is_finite
from stayreel.operators.graphs import connected_components
from stayreel.operators.joins import spread_join
from stayreel.operators.ordering import SortedRows, collect_sorted_lists
from stayreel.operators.ranking import top_k
from stayreel.operators.similar_sets import find_similar_set_edges, find_similar_sets
from stayreel.operators.top_partners import find_top_partners
from stayreel.plans.movies.catalogue import (
    mean_rating,
    explode_genres,
    aggregate_user_genre_ratings,
)
from stayreel.plans.movies.genres import compute_mean_ratings
from stayreel.sources.workspace import materialize

_HISTORY_ORDER = ("rated_at", "movie_id", "rating")


def compute_movie_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the rating count, distinct rater count and mean of finite ratings for each rated catalogue movie."""
    stats = ratings.groupBy("movie_id").agg(
        count("*").alias("ratings"),
        count_distinct("user_id").alias("raters"),
        avg(when(is_finite("rating"), col("rating"))).alias("avg_rating"),
    )
    return movies.select("movie_id", "title").join(stats, "movie_id")


def find_similar_movies(
    ratings: DataFrame, k: int = 5, min_shared: int = 5
) -> DataFrame:
    """Find each movie's exact top ``k`` neighbours by Jaccard similarity of their rater sets."""
    neighbours = find_top_partners(ratings, "movie_id", "user_id", k, min_shared)
    return neighbours.select(
        "a", "rank", "b", "shared", "similarity"
    ).withColumnsRenamed(
        {"a": "movie_id", "b": "other_movie_id", "shared": "shared_raters"}
    )


def find_near_duplicate_accounts(
    ratings: DataFrame, threshold: float = 0.7, min_movies: int = 10
) -> DataFrame:
    """Find pairs of accounts that rated nearly the same movies and may belong to the same person."""
    pairs = find_similar_sets(ratings, "user_id", "movie_id", threshold, min_movies)
    return pairs.withColumnsRenamed(
        {"a": "user_a", "b": "user_b", "shared": "shared_movies"}
    )


def deduplicate_ratings_by_person(
    ratings: DataFrame, threshold: float = 0.7, min_movies: int = 10
) -> DataFrame:
    """Return distinct (``person``, ``movie_id``) pairs, so each person counts once per movie.

    Each connected component of near-duplicate accounts (see :func:`find_near_duplicate_accounts`) is treated as
    one person, identified by its minimum ``user_id``.
    """
    edges = find_similar_set_edges(
        ratings, "user_id", "movie_id", threshold, min_movies
    )
    user_to_person = connected_components(edges).toDF("user_id", "person")
    with_person = spread_join(
        ratings.select("user_id", "movie_id"), user_to_person, "user_id", "left"
    )
    return with_person.select(
        coalesce("person", "user_id").alias("person"), "movie_id"
    ).distinct()


def rank_favourite_genres(
    movies: DataFrame, ratings: DataFrame, k: int = 3
) -> DataFrame:
    """Rank each user's ``k`` most-rated genres, including the user's mean rating and the genre's overall mean."""
    user_genre_stats = aggregate_user_genre_ratings(movies, ratings).select(
        "user_id", "genre", "n", mean_rating()
    )
    favourites = top_k(
        user_genre_stats, ["user_id"], [desc("n"), desc("avg_rating"), "genre"], k
    )

    genre_means = materialize(
        compute_mean_ratings(explode_genres(movies), ratings).toDF(
            "genre", "genre_avg_rating"
        )
    )
    with_genre_means = spread_join(favourites, genre_means, "genre")
    return with_genre_means.select(
        "user_id", "rank", "genre", "n", "avg_rating", "genre_avg_rating"
    )


def compute_genre_standard_errors(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each genre's mean rating and standard error, for testing whether genres differ significantly.

    Ratings from the same user are correlated, so the standard error is clustered by user: the sampling units are
    ``raters``, not individual ratings. It is null for a genre with a single rater.
    """
    user_genre_totals = materialize(
        aggregate_user_genre_ratings(movies, ratings).drop("user_id")
    )
    means = materialize(
        user_genre_totals.groupBy("genre").agg(
            (F.sum("total") / F.sum("n")).alias("avg_rating")
        )
    )
    rater_count = count("*")
    residual = col("total") - col("n") * col("avg_rating")
    std_error = sqrt(
        try_divide(rater_count, rater_count - 1) * F.sum(residual * residual)
    ) / F.sum("n")
    by_genre = spread_join(user_genre_totals, means, "genre").groupBy(
        "genre", "avg_rating"
    )
    return by_genre.agg(
        std_error.alias("standard_error"),
        F.sum("n").alias("ratings"),
        rater_count.alias("raters"),
    )


def paginate_rating_histories(ratings: DataFrame, page_size: int = 100) -> DataFrame:
    """Split each user's chronologically ordered ratings into numbered pages of at most ``page_size`` entries.

    Unlike a single array per user, this scales to histories of any length.
    """
    sorted_rows = SortedRows(
        ratings.select("user_id", *_HISTORY_ORDER), _HISTORY_ORDER, keys=["user_id"]
    )
    pages = sorted_rows.numbered("position").groupBy(
        "user_id", ceil(col("position") / page_size).alias("page_no")
    )
    return pages.agg(
        count("*").alias("n"),
        sort_array(collect_list(struct(*_HISTORY_ORDER))).alias("history"),
    )


def collect_rating_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings into one chronological array, nulls first, preserving every row unchanged.

    Long histories are sorted in chunks across multiple tasks, and the final step only concatenates the chunks.
    The array must still fit in one row; if it might not, use :func:`paginate_rating_histories`.
    """
    histories = collect_sorted_lists(ratings, ["user_id"], _HISTORY_ORDER, "history")
    return histories.select(
        "user_id", size("history").cast("long").alias("n"), "history"
    )
