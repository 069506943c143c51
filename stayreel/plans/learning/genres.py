"""Predict each movie's genre from other movies that share its title words or raters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    when,
)

from stayreel.operators.joins import spread_join
from stayreel.plans.movies.catalogue import parse_genres
from stayreel.sources.workspace import materialize

# Votes are scaled to integers so that sums and ties don't depend on row order.
_VOTE_SCALE = 10**9

# Added to a voter's movie count to down-weight rare words and infrequent raters.
_WORD_DAMPING, _RATER_DAMPING = 2, 10

# Combined weight of a movie's raters, relative to one title word.
_AUDIENCE_WEIGHT = 3


def predict_genres(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each movie's ``listed_genres`` count and a leave-one-out ``predicted_genre``.

    Each title word and each rater votes for the genres of its other movies. A large audience has the combined weight
    of three words. Movies with no votes fall back to the most frequent genre among the other movies. A movie's own
    labels are always excluded, so a prediction that differs from them may indicate a labelling error.
    """
    labelled_movies = materialize(
        movies.select("movie_id", "title", parse_genres().alias("genres"))
    )
    title_words = array_distinct(
        regexp_extract_all(lower("title"), lit(r"[\p{L}\p{M}]+"), 0)
    )
    movie_words = labelled_movies.select(
        "movie_id", "genres", explode(title_words).alias("voter")
    )
    interactions = ratings.select("movie_id", col("user_id").alias("voter")).distinct()
    movie_raters = materialize(
        spread_join(interactions, labelled_movies.drop("title"), "movie_id")
    )

    word_votes = _sum_genre_votes(movie_words, _WORD_DAMPING, "words")
    rater_votes = _sum_genre_votes(movie_raters, _RATER_DAMPING, "raters")
    votes = word_votes.join(rater_votes, ["movie_id", "genre"], "full")
    audience_share = col("raters") / (
        F.sum("raters").over(Window.partitionBy("movie_id")) + 2 * _VOTE_SCALE
    )
    scored = votes.fillna(0).withColumn(
        "score", col("words") / _VOTE_SCALE + _AUDIENCE_WEIGHT * audience_share
    )
    top_genres = scored.groupBy("movie_id").agg(
        F.max(struct("score", "genre"))["genre"].alias("winner")
    )
    return labelled_movies.join(top_genres, "movie_id", "left").select(
        "movie_id",
        size("genres").alias("listed_genres"),
        coalesce("winner", _leave_one_out_top_genre(labelled_movies)).alias(
            "predicted_genre"
        ),
    )


def _sum_genre_votes(
    movie_voters: DataFrame, damping: int, output_col: str
) -> DataFrame:
    """For each movie and genre, sum that genre's share of each voter's other movies."""
    counts = (
        movie_voters.select("voter", explode("genres").alias("genre"))
        .groupBy("voter", "genre")
        .count()
    )
    genre_histograms = counts.groupBy("voter").agg(
        collect_list(struct("genre", "count")).alias("ballot")
    )
    weights = movie_voters.groupBy("voter").agg(
        ceil(_VOTE_SCALE / (F.count("*") + damping)).alias("weight")
    )
    exploded_votes = spread_join(
        movie_voters, genre_histograms.join(weights, "voter"), "voter"
    ).select("*", inline("ballot"))
    other_movie_count = col("count") - array_contains("genres", col("genre")).cast(
        "int"
    )
    return (
        exploded_votes.filter(other_movie_count > 0)
        .groupBy("movie_id", "genre")
        .agg(F.sum(other_movie_count * col("weight")).alias(output_col))
    )


def _leave_one_out_top_genre(labelled_movies: DataFrame) -> Column:
    """Return the most frequent genre, excluding the movie's own ``genres`` from the counts.

    A movie with n genres lowers only n counts, so it is enough to collect the top max(n) + 1 genres.
    """
    max_genres = labelled_movies.agg(F.max(size("genres"))).first()[0] or 0
    counts = (
        labelled_movies.select(explode("genres").alias("genre"))
        .groupBy("genre")
        .count()
    )
    top_genres = counts.orderBy(desc("count"), desc("genre")).take(max_genres + 1)
    if not top_genres:
        return lit(None).cast("string")
    candidates = [
        struct(
            (count - array_contains("genres", genre).cast("long")).alias("others"),
            lit(genre).alias("genre"),
        )
        for genre, count in top_genres
    ]
    top_candidate = array_max(array(*candidates))
    return when(top_candidate["others"] > 0, top_candidate["genre"])
