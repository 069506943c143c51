"""Entry points for running the movie jobs on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayreel.plans.movies import audiences, file_jobs, genres, offsets
from stayreel.plans.movies.catalogue import explode_genres
from stayreel.sources.archive import restore_text_files
from stayreel.sources.dataset import load_table, load_movies_and_ratings
from stayreel.sources.workspace import new_scratch_path


def _restore_text_files(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return restore_text_files(spark, data_dir, "movie_lines"), restore_text_files(
        spark, data_dir, "rating_lines"
    )


def _load_genres_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    movies, ratings = load_movies_and_ratings(spark, data_dir)
    return explode_genres(movies), ratings


def genre_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per genre from the movie and rating text files."""
    return file_jobs.write_genre_means(
        spark,
        *_restore_text_files(spark, data_dir),
        new_scratch_path(spark, "genre_means"),
    )


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most-rated movies per genre from the movie and rating text files."""
    return file_jobs.write_top_movies(
        spark,
        *_restore_text_files(spark, data_dir),
        new_scratch_path(spark, "top_movies"),
    )


def genre_top_movies_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per genre listing its five most-rated movies, from the movie and rating text files."""
    return file_jobs.write_top_movies(
        spark,
        *_restore_text_files(spark, data_dir),
        new_scratch_path(spark, "top_lists"),
        nested=True,
    )


def genre_quoting_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's rating count and mean with and without quote-aware parsing of the movie file."""
    return file_jobs.write_quoting_effect(
        spark,
        *_restore_text_files(spark, data_dir),
        new_scratch_path(spark, "quoting_effect"),
    )


def genre_top_movies_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five movies per genre by distinct raters, counting near-duplicate accounts as one person."""
    movie_genres, ratings = _load_genres_and_ratings(spark, data_dir)
    return genres.rank_most_rated(
        movie_genres, audiences.deduplicate_ratings_by_person(ratings)
    ).withColumnRenamed("n", "people")


def genre_avg_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per genre, with standard errors clustered by user."""
    return audiences.compute_genre_standard_errors(
        *load_movies_and_ratings(spark, data_dir)
    )


def genre_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie and rating counts, mean rating and the five most-rated movies for every genre in the catalogue."""
    return genres.build_scorecards(*_load_genres_and_ratings(spark, data_dir))


def genre_best_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five movies per genre by mean rating, among those with at least ten ratings."""
    return genres.rank_best_rated(*_load_genres_and_ratings(spark, data_dir))


def genre_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year trends in each genre's rating count and mean rating."""
    return genres.compute_yearly_trends(*_load_genres_and_ratings(spark, data_dir))


def genre_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full rating distribution for each genre."""
    return genres.compute_rating_distributions(
        *_load_genres_and_ratings(spark, data_dir)
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct rater count and mean rating for every rated movie."""
    return audiences.compute_movie_stats(*load_movies_and_ratings(spark, data_dir))


def debiased_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie scores adjusted for user rating bias."""
    return offsets.compute_bias_adjusted_scores(load_table(spark, data_dir, "ratings"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar movies for each movie, by Jaccard similarity of their rater sets."""
    return audiences.find_similar_movies(load_table(spark, data_dir, "ratings"))


def approx_similar_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that rated nearly the same movies and may inflate the most-rated rankings."""
    return audiences.find_near_duplicate_accounts(
        load_table(spark, data_dir, "ratings")
    )


def user_favourite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's three most-rated genres, including the user's mean rating and the genre's overall mean."""
    return audiences.rank_favourite_genres(*load_movies_and_ratings(spark, data_dir))


def user_rating_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's ratings into one chronological array."""
    return audiences.collect_rating_histories(load_table(spark, data_dir, "ratings"))


def user_rating_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's chronologically ordered ratings into pages of 100 to support histories of any length."""
    return audiences.paginate_rating_histories(load_table(spark, data_dir, "ratings"))
