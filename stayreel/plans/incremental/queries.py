"""Entry points that run the incremental jobs over all batches in a dataset directory, starting from empty tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayreel.plans.incremental.editions import GazetteerVersionVisitStats
from stayreel.plans.incremental.photos import CurrentPhotos
from stayreel.plans.incremental.ratings import IncrementalGenreMeans
from stayreel.plans.incremental.visits import CurrentVisitStats
from stayreel.sources.archive import restore_text_files
from stayreel.sources.dataset import (
    load_table,
    load_movies_and_ratings,
    load_photos_and_places,
)
from stayreel.sources.formats import parse_places
from stayreel.sources.text_files import read_lines
from stayreel.sources.workspace import new_scratch_path


def photo_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the photo batches into one current table, deduplicating resent and edited photos."""
    return CurrentPhotos(spark, new_scratch_path(spark, "current_photos")).catch_up(
        load_table(spark, data_dir, "photos")
    )


def visit_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visit statistics incrementally, one batch at a time."""
    photos, places = load_photos_and_places(spark, data_dir)
    return CurrentVisitStats(
        places, new_scratch_path(spark, "current_visit_stats")
    ).catch_up(photos)


def genre_avg_with_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the mean rating per genre, using each user's latest rating of each movie."""
    movies, ratings = load_movies_and_ratings(spark, data_dir)
    return IncrementalGenreMeans(
        movies, new_scratch_path(spark, "revised_genre_means")
    ).catch_up(ratings)


def apply_gazetteer_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the initial visit statistics, apply the gazetteer's text file version, and return the change log."""
    photos, places = load_photos_and_places(spark, data_dir)
    job = GazetteerVersionVisitStats(
        photos, new_scratch_path(spark, "edition_visit_stats")
    )
    job.apply_edition(places)
    return job.apply_edition(
        parse_places(
            read_lines(spark, restore_text_files(spark, data_dir, "place_lines"))
        )
    )
