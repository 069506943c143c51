"""Recommend movies that are popular among users with the same top genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    posexplode_outer,
    sequence,
    struct,
    when,
)

from stayreel.operators.joins import spread_join
from stayreel.operators.ordering import SortedRows
from stayreel.operators.ranking import top_k
from stayreel.plans.movies.catalogue import parse_genres
from stayreel.session import choose_num_partitions
from stayreel.sources.workspace import materialize

# Sentinel key for the ranking across all users. It cannot collide with a genre name.
_GLOBAL_COMMUNITY = ""
_POSITIONS_PER_BLOCK = 1_000


def recommend(movies: DataFrame, history: DataFrame, k: int = 10) -> DataFrame:
    """For each user in ``history``, return the top ``k`` catalogue movies that others have rated and they haven't.

    Users with the same most-rated genre form a community. Candidates are ranked by their number of raters in the
    user's community. Movies with no raters there come next, ranked by global popularity.

    The ranking is exact without scoring every user-movie pair: for a user who has rated n movies, the top ``k``
    unseen movies are always within the first n + k positions of a popularity ranking.
    """
    interactions = materialize(history.select("user_id", "movie_id").distinct())
    rated_movies = spread_join(
        interactions,
        movies.select("movie_id", parse_genres().alias("genres")),
        "movie_id",
        "left",
    )
    users = materialize(_assign_communities(rated_movies))

    ranking_key = explode(
        array_distinct(array("community", lit(_GLOBAL_COMMUNITY)))
    ).alias("chart")
    memberships = users.select("user_id", ranking_key, (col("seen") + k).alias("depth"))
    rankings = _rank_movies_by_community(
        movies, spread_join(interactions, memberships.drop("depth"), "user_id")
    )

    candidates = spread_join(
        _explode_positions(memberships), rankings, ["chart", "position"]
    )
    unseen = candidates.join(
        interactions, ["user_id", "movie_id"], "left_anti"
    ).groupBy("user_id", "movie_id")
    is_own_community = col("chart") != _GLOBAL_COMMUNITY
    best_positions = unseen.agg(
        F.min(when(is_own_community, col("position"))).alias("own"),
        F.min("position").alias("any"),
    )
    return top_k(best_positions, ["user_id"], [asc_nulls_last("own"), "any"], k).select(
        "user_id", "rank", "movie_id"
    )


def _assign_communities(rated_movies: DataFrame) -> DataFrame:
    """Return each user's most-rated genre as ``community`` and their rated movie count as ``seen``."""
    user_genres = rated_movies.select(
        "user_id", posexplode_outer("genres").alias("nth", "genre")
    )
    is_first_genre = coalesce("nth", lit(0)) == 0
    genre_counts = user_genres.groupBy("user_id", "genre").agg(
        count("genre").alias("n"), count_if(is_first_genre).alias("seen")
    )
    top_genre = coalesce(F.max(struct("n", "genre"))["genre"], lit(_GLOBAL_COMMUNITY))
    return genre_counts.groupBy("user_id").agg(
        top_genre.alias("community"), F.sum("seen").alias("seen")
    )


def _rank_movies_by_community(movies: DataFrame, interactions: DataFrame) -> DataFrame:
    """Rank the catalogue movies rated in each community by rater count, with the rank in ``position``."""
    counts = interactions.groupBy("chart", "movie_id").agg(
        (-count("*")).alias("most_first")
    )
    ranked = SortedRows(
        counts.join(movies, "movie_id", "left_semi"),
        ["most_first", "movie_id"],
        keys=["chart"],
    )
    return materialize(ranked.numbered("position").drop("most_first"))


def _explode_positions(memberships: DataFrame) -> DataFrame:
    """Emit one row per ``position`` from 1 to ``depth``. Large ranges are repartitioned in blocks to avoid skew."""
    blocks = memberships.withColumn(
        "start", explode(sequence(lit(1), "depth", lit(_POSITIONS_PER_BLOCK)))
    )
    end = least(col("start") + _POSITIONS_PER_BLOCK - 1, "depth")
    repartitioned = blocks.repartition(
        choose_num_partitions(memberships), "user_id", "start"
    )
    return repartitioned.select(
        "user_id", "chart", explode(sequence("start", end)).alias("position")
    )
