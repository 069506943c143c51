"""Per-genre reports. The ``genres`` input has columns ``movie_id``, ``title`` and ``genre``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    struct,
    try_divide,
    when,
)

from stayreel.functions.text import is_finite
from stayreel.functions.times import is_plausible_epoch, utc_year
from stayreel.operators.joins import spread_join
from stayreel.operators.ranking import collect_ranked_lists, top_k
from stayreel.plans.movies.catalogue import (
    aggregate_genre_ratings,
    mean_rating,
    most_rated_order,
    count_ratings,
    aggregate_movie_ratings,
)
from stayreel.sources.workspace import materialize


def compute_mean_ratings(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the mean rating per genre, giving equal weight to each rating rather than each movie."""
    return aggregate_genre_ratings(genres, ratings).select("genre", mean_rating())


def rank_most_rated(genres: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """Rank the top ``k`` movies per genre by rating row count. Unrated movies are excluded."""
    ranked = top_k(
        spread_join(genres, count_ratings(ratings), "movie_id"),
        ["genre"],
        most_rated_order(),
        k,
    )
    return ranked.select("genre", "rank", "movie_id", "title", "n")


def rank_best_rated(
    genres: DataFrame, ratings: DataFrame, k: int = 5, min_ratings: int = 10
) -> DataFrame:
    """Rank the top ``k`` movies per genre by mean rating, among those with at least ``min_ratings`` ratings."""
    means = (
        aggregate_movie_ratings(ratings)
        .filter(col("n") >= min_ratings)
        .select("movie_id", "n", mean_rating())
    )
    ranked = top_k(
        genres.join(means, "movie_id"),
        ["genre"],
        [desc("avg_rating"), desc("n"), "movie_id"],
        k,
    )
    return ranked.select("genre", "rank", "movie_id", "title", "n", "avg_rating")


def build_scorecards(genres: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return movie and rating counts, mean rating and the ``k`` most-rated movies for every genre, rated or not."""
    finite_rating = when(is_finite("rating"), col("rating"))
    movie_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n"),
        count(finite_rating).alias("finite"),
        F.sum(finite_rating).alias("total"),
    )
    genre_movies = materialize(
        genres.join(movie_stats, "movie_id", "left").fillna(0, "n")
    )

    genre_stats = genre_movies.groupBy("genre").agg(
        count("*").alias("movies"),
        F.sum("n").alias("ratings"),
        try_divide(F.sum("total"), F.sum("finite")).alias("avg_rating"),
    )
    ranked = top_k(genre_movies.filter("n > 0"), ["genre"], most_rated_order(), k)
    top_movies = collect_ranked_lists(
        ranked, ["genre"], struct("movie_id", "title", "n"), "top_movies"
    )
    return genre_stats.join(top_movies, "genre", "left").withColumn(
        "top_movies", coalesce("top_movies", array())
    )


def compute_yearly_trends(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the rating count, mean, prior-year mean and running mean per genre and UTC year."""
    dated_ratings = ratings.filter(is_plausible_epoch("rated_at")).withColumn(
        "rated_year", utc_year("rated_at")
    )
    running_window = Window.partitionBy("genre").orderBy("rated_year")
    prior_year_window = running_window.rangeBetween(-1, -1)
    return aggregate_genre_ratings(genres, dated_ratings, "rated_year").select(
        "genre",
        "rated_year",
        col("n").alias("ratings"),
        mean_rating(),
        (
            F.sum("total").over(prior_year_window) / F.sum("n").over(prior_year_window)
        ).alias("prior_avg_rating"),
        (F.sum("total").over(running_window) / F.sum("n").over(running_window)).alias(
            "running_avg_rating"
        ),
    )


def compute_rating_distributions(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the count, share and cumulative share of each rating value per genre.

    Each window partition holds one row per distinct rating value, regardless of how many ratings the genre has.
    """
    genre_window = Window.partitionBy("genre")
    return aggregate_genre_ratings(genres, ratings, "rating").select(
        "genre",
        "rating",
        "n",
        (col("n") / F.sum("n").over(genre_window)).alias("share"),
        (
            F.sum("n").over(genre_window.orderBy("rating"))
            / F.sum("n").over(genre_window)
        ).alias("cumulative_share"),
    )
