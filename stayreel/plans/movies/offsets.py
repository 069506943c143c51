"""Movie scores adjusted for user rating bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stayreel.operators.fixed_point import solve_fixed_point
from stayreel.operators.joins import salted_join
from stayreel.plans.movies.catalogue import aggregate_movie_ratings
from stayreel.sources.workspace import materialize


def compute_bias_adjusted_scores(
    ratings: DataFrame, reg_param: float = 10.0
) -> DataFrame:
    """Compute each rated movie's ``ratings`` count and ``score``, the global mean plus the movie's bias.

    Each rating is modelled as global mean + user bias + movie bias. The biases minimise the sum of squared errors
    with L2 regularisation of strength ``reg_param``. At the optimum, each bias is the sum of its residuals (after
    subtracting the global mean and the other side's biases) divided by its rating count plus ``reg_param``.
    Substituting the user equations into the movie equations gives a fixed-point problem over movie -> user -> movie
    edges.
    """
    totals = materialize(aggregate_movie_ratings(ratings, "user_id"))
    global_mean = lit(totals.agg(F.sum("total") / F.sum("n")).first()[0])
    agg_exprs = F.sum("n").alias("ratings"), F.sum(
        col("total") - global_mean * col("n")
    ).alias("excess")
    users, movies = (
        materialize(totals.groupBy(key).agg(*agg_exprs))
        for key in ("user_id", "movie_id")
    )

    damped_count = col("ratings") + reg_param
    weight = (-col("n") / damped_count).alias("weight")
    with_users = salted_join(totals, users, ["user_id"])
    with_movies = salted_join(totals, movies, ["movie_id"])
    edges_to_users = with_users.select(
        col("movie_id").alias("source"), col("user_id").alias("target"), weight
    )
    edges_to_movies = with_movies.select(
        col("user_id").alias("source"), col("movie_id").alias("target"), weight
    )

    # The part of each movie's residual explained by user biases, assuming all movie biases are zero.
    user_bias_sum = F.sum(col("n") * col("excess") / damped_count)
    user_effects = with_users.groupBy("movie_id").agg(user_bias_sum.alias("explained"))
    constant = ((col("excess") - col("explained")) / damped_count).alias("constant")
    constants = movies.join(user_effects.hint("merge"), "movie_id").select(
        col("movie_id").alias("node"), constant
    )

    biases = (
        solve_fixed_point([edges_to_users, edges_to_movies], constants)
        .toDF("movie_id", "offset")
        .hint("merge")
    )
    return movies.join(biases, "movie_id").select(
        "movie_id", "ratings", (global_mean + col("offset")).alias("score")
    )
