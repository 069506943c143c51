"""Shared transformations for the movie jobs.

Except in per-user reports, ratings are aggregated per movie before being joined to the catalogue. Map-side partial
aggregation reduces even a hot key to one row per task, and individual ratings are never exploded by genre.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    transform,
    trim,
)

from stayreel.functions.text import is_finite, split_literal
from stayreel.operators.joins import spread_join


def parse_genres() -> Column:
    """Parse the ``genres`` column into an array of distinct, trimmed, non-empty genres. Null yields an empty array."""
    tokens = transform(
        split_literal(coalesce("genres", lit("")), "|"), lambda token: trim(token)
    )
    return array_distinct(array_remove(tokens, ""))


def explode_genres(movies: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per movie and ``genre``, with ``movie_id``, ``title`` and any ``extra_cols``."""
    return movies.select(
        "movie_id", "title", *extra_cols, explode(parse_genres()).alias("genre")
    )


def filter_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a finite rating, including values outside the usual rating scale."""
    return ratings.filter(is_finite("rating"))


def count_ratings(ratings: DataFrame) -> DataFrame:
    """Count rating rows per movie as ``n``, regardless of the rating value."""
    return ratings.groupBy("movie_id").agg(count("*").alias("n"))


def aggregate_movie_ratings(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the count ``n`` and sum ``total`` of finite ratings, grouped by movie and ``group_cols``."""
    return (
        filter_finite_ratings(ratings)
        .groupBy("movie_id", *group_cols)
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
    )


def aggregate_genre_ratings(
    genres: DataFrame, ratings: DataFrame, *group_cols: str
) -> DataFrame:
    """Roll up :func:`aggregate_movie_ratings` by genre. A rating counts once per matching row in ``genres``."""
    joined = spread_join(
        genres.select("movie_id", "genre"),
        aggregate_movie_ratings(ratings, *group_cols),
        "movie_id",
    )
    return joined.groupBy("genre", *group_cols).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def aggregate_user_genre_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the count ``n`` and sum ``total`` of finite ratings per user and genre.

    Genre arrays are exploded after the join, so ratings only fan out immediately before aggregation.
    """
    finite_ratings = filter_finite_ratings(ratings).select(
        "user_id", "movie_id", "rating"
    )
    with_genres = spread_join(
        finite_ratings,
        movies.select("movie_id", parse_genres().alias("genres")),
        "movie_id",
    )
    by_user_genre = with_genres.withColumn("genre", explode("genres")).groupBy(
        "user_id", "genre"
    )
    return by_user_genre.agg(count("*").alias("n"), F.sum("rating").alias("total"))


def mean_rating() -> Column:
    """Return ``total / n``, aliased as ``avg_rating``."""
    return (col("total") / col("n")).alias("avg_rating")


def most_rated_order() -> list[Column]:
    """Return the sort order for most-rated rankings. Title and ID break ties to keep results deterministic."""
    return [desc("n"), asc_nulls_last("title"), asc("movie_id")]
