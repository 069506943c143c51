"""Movie jobs that read the movie and rating text files and write a directory containing a single text file.

By default, lines are split on every comma, so movies with a comma in the title are dropped; set ``quoted_titles`` to
keep them. Header lines are treated as data unless ``header`` is set. IDs are compared as strings, and neither lines
nor genres are deduplicated. Each job returns a lazy DataFrame over its written output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from stayreel.functions.text import (
    prevent_pushdown,
    parse_decimal,
    split_literal,
    strip_blanks,
)
from stayreel.operators.joins import spread_join
from stayreel.operators.ranking import collect_ranked_lists
from stayreel.plans.movies.catalogue import aggregate_movie_ratings
from stayreel.plans.movies.genres import compute_mean_ratings, rank_most_rated
from stayreel.sources.formats import (
    RATING_FORMAT,
    parse_movies,
    parse_ratings,
    split_movies,
)
from stayreel.sources.sinks import write_json_records
from stayreel.sources.text_files import Paths, read_lines


def _parse_raw_genres(movie_lines: DataFrame, quoted: bool) -> DataFrame:
    return split_movies(movie_lines, quoted=quoted).withColumn(
        "genre", explode(split_literal("genres", "|"))
    )


def _parse_raw_ratings(rating_lines: DataFrame) -> DataFrame:
    rating = prevent_pushdown(parse_decimal(strip_blanks("rating")))
    return RATING_FORMAT.split(rating_lines).select("movie_id", rating.alias("rating"))


def write_genre_means(
    spark: SparkSession,
    movie_paths: Paths,
    rating_paths: Paths,
    output: str,
    quoted_titles: bool = False,
    header: bool = False,
) -> DataFrame:
    """Write the mean rating of each genre.

    IDs and genres are used verbatim, without trimming whitespace.
    """
    genres = _parse_raw_genres(read_lines(spark, movie_paths, header), quoted_titles)
    ratings = _parse_raw_ratings(read_lines(spark, rating_paths, header))
    return write_json_records(
        compute_mean_ratings(genres, ratings), output, one_file=True
    )


def write_quoting_effect(
    spark: SparkSession, movie_paths: Paths, rating_paths: Paths, output: str
) -> DataFrame:
    """Write each genre's rating count and mean, both including and excluding movies with quoted titles."""
    movie_lines = read_lines(spark, movie_paths)
    plain, quoted = (
        _parse_raw_genres(movie_lines, quote_aware).withColumn(
            "quoted", lit(quote_aware)
        )
        for quote_aware in (False, True)
    )
    totals = aggregate_movie_ratings(
        _parse_raw_ratings(read_lines(spark, rating_paths))
    )

    agg_exprs = []
    for prefix, condition in (("plain", ~col("quoted")), ("quoted", col("quoted"))):
        n, total = (F.sum(when(condition, col(column))) for column in ("n", "total"))
        agg_exprs += [
            coalesce(n, lit(0)).alias(f"{prefix}_ratings"),
            (total / n).alias(f"{prefix}_avg_rating"),
        ]
    joined = spread_join(
        plain.union(quoted).select("movie_id", "genre", "quoted"), totals, "movie_id"
    )
    return write_json_records(
        joined.groupBy("genre").agg(*agg_exprs), output, one_file=True
    )


def write_top_movies(
    spark: SparkSession,
    movie_paths: Paths,
    rating_paths: Paths,
    output: str,
    k: int = 5,
    nested: bool = False,
    quoted_titles: bool = False,
    header: bool = False,
) -> DataFrame:
    """Write the ``k`` most-rated movies of each genre, one line per movie or, if ``nested``, one line per genre.

    Rating lines are counted regardless of the rating value. Whitespace around lines and genres is trimmed.
    """
    movie_lines = read_lines(spark, movie_paths, header).withColumn(
        "line", strip_blanks("line")
    )
    genres = (
        parse_movies(movie_lines, quoted=quoted_titles)
        .withColumn("genre", explode("genres"))
        .drop("genres")
    )
    ranked = rank_most_rated(
        genres, parse_ratings(read_lines(spark, rating_paths, header)), k
    ).drop("movie_id")
    records = (
        collect_ranked_lists(ranked, ["genre"], struct("title", "n"), "top_movies")
        if nested
        else ranked
    )
    return write_json_records(records, output, one_file=True)
