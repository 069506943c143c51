"""Cluster users by the genres they rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    from_json,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructField, StructType

from stayreel.functions.lists import collect_ordered_list
from stayreel.operators.joins import spread_join
from stayreel.operators.ordering import SortedRows
from stayreel.plans.movies.catalogue import explode_genres
from stayreel.sources.workspace import materialize


def build_taste_profiles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each user's count of rated ``movies`` and their genre distribution, ignoring movies with no genre.

    ``profile`` is a sparse vector with one dimension per genre, so a long tail of rare genres adds no overhead.
    """
    genres = explode_genres(movies)
    genre_index = SortedRows(genres.select("genre").distinct(), ["genre"]).numbered(
        "genre_no"
    )
    dimensions = collect_list(col("genre_no") - 1).alias("dimensions")
    movie_dimensions = materialize(
        spread_join(genres, genre_index, "genre").groupBy("movie_id").agg(dimensions)
    )

    rated_movies = spread_join(
        ratings.select("user_id", "movie_id").distinct(), movie_dimensions, "movie_id"
    )
    user_dimensions = rated_movies.select(
        "user_id", posexplode("dimensions").alias("nth", "dimension")
    )
    # Add a movie to the movie count only under its first genre, to avoid double counting.
    counts = user_dimensions.groupBy("user_id", "dimension").agg(
        count("*").alias("n"), count_if(col("nth") == 0).alias("movies")
    )
    users = counts.groupBy("user_id").agg(
        F.sum("movies").alias("movies"),
        F.sum("n").alias("total"),
        collect_ordered_list(struct("dimension", "n"), ["dimension"]).alias("counts"),
    )
    shares = transform("counts.n", lambda n: n / col("total"))
    profile = _sparse_vector(genre_index.count(), col("counts.dimension"), shares)
    return users.select("user_id", "movies", profile.alias("profile"))


def segment_users(
    profiles: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each profile a zero-based ``segment`` using k-means."""
    features = materialize(profiles)
    if features.isEmpty():
        return features.select("user_id", "movies", lit(0).alias("segment"))
    # The default solver fails when there are fewer distinct profiles than segments.
    k_means = KMeans(
        featuresCol="profile",
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        maxIter=60,
        tol=1e-3,
        solver="row",
    )
    return (
        k_means.fit(features).transform(features).select("user_id", "movies", "segment")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON. Spark has no built-in function for this, and JSON avoids a Python UDF."""
    fields = (
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = to_json(struct(struct(*fields).alias("vector")))
    return from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]
