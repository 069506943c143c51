"""Queries that run each streaming job to completion by replaying a dataset's batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayreel.sources.archive import add_text_files
from stayreel.sources.dataset import (
    load_table,
    load_movies_and_ratings,
    load_photos_and_places,
)
from stayreel.sources.workspace import new_scratch_path
from stayreel.streaming.photos import CurrentCountries, DailyPhotoCounts, PhotoIngestion
from stayreel.streaming.ratings import (
    GenreLeaderboard,
    GenreMeans,
    RatingSessions,
    TrendingMovies,
)
from stayreel.streaming.replay import iter_batches, replay
from stayreel.streaming.visits import FinalizedVisits, IncrementalVisits


def _load_untagged_photos_and_places(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load photos and places, dropping ``tags``: it makes up most of the photo data and no streaming job reads it."""
    photos, places = load_photos_and_places(spark, data_dir)
    return photos.drop("tags"), places


def stream_photo_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest photo files as they arrive, quarantine malformed lines, and return line counts per batch directory."""
    input_dir = new_scratch_path(spark, "inbox")
    ingestion = PhotoIngestion(spark, new_scratch_path(spark, "photo_intake"))
    for batch_df in iter_batches(load_table(spark, data_dir, "photo_lines"), "folder"):
        add_text_files(batch_df, input_dir, by=["folder"])
        for query in ingestion.follow(input_dir, availableNow=True):
            query.awaitTermination()
    return ingestion.tally()


def stream_country_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's visits from a photo stream, updating them when late photos arrive."""
    photos, places = _load_untagged_photos_and_places(spark, data_dir)
    return replay(
        IncrementalVisits(places, new_scratch_path(spark, "revised_visits")), photos
    )


def stream_closed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each finalized visit from a photo stream once, quarantining photos that arrive too late."""
    photos, places = _load_untagged_photos_and_places(spark, data_dir)
    return replay(
        FinalizedVisits(places, new_scratch_path(spark, "closed_visits")), photos
    )


def stream_current_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each owner's most recent country from a photo stream."""
    photos, places = _load_untagged_photos_and_places(spark, data_dir)
    return replay(
        CurrentCountries(places, new_scratch_path(spark, "current_countries")), photos
    )


def stream_country_daily_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photos per country and day from a stream, deduplicating redelivered photos."""
    photos, places = _load_untagged_photos_and_places(spark, data_dir)
    return replay(
        DailyPhotoCounts(places, new_scratch_path(spark, "daily_photos")), photos
    )


def stream_genre_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mean rating per genre from a rating stream."""
    movies, ratings = load_movies_and_ratings(spark, data_dir)
    return replay(GenreMeans(movies, new_scratch_path(spark, "genre_means")), ratings)


def stream_genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the five most-rated movies per genre from a rating stream."""
    movies, ratings = load_movies_and_ratings(spark, data_dir)
    return replay(
        GenreLeaderboard(movies, new_scratch_path(spark, "genre_leaders")), ratings
    )


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most-rated movies in each four-week sliding window of a rating stream."""
    return replay(
        TrendingMovies(spark, new_scratch_path(spark, "trending_movies")),
        load_table(spark, data_dir, "ratings"),
    )


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's streamed ratings into sessions of continuous activity."""
    return replay(
        RatingSessions(spark, new_scratch_path(spark, "rating_sessions")),
        load_table(spark, data_dir, "ratings"),
    )
