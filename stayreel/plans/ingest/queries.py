"""Entry points that run the ingestion jobs and audits on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayreel.plans.ingest import audits, loading, quarantine
from stayreel.sources.archive import restore_text_files
from stayreel.sources.dataset import load_movies_and_ratings, load_photos_and_places
from stayreel.sources.workspace import new_scratch_path


def ingest_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the photo text files into a typed table."""
    return loading.load_table(
        spark,
        "photos",
        restore_text_files(spark, data_dir, "photo_lines"),
        new_scratch_path(spark, "photos"),
    )


def ingest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gazetteer text file into a typed table."""
    return loading.load_table(
        spark,
        "places",
        restore_text_files(spark, data_dir, "place_lines"),
        new_scratch_path(spark, "places"),
    )


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie file into a typed table with genre arrays, preserving quoted titles that contain commas."""
    return loading.load_table(
        spark,
        "movies",
        restore_text_files(spark, data_dir, "movie_lines"),
        new_scratch_path(spark, "movies"),
    )


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating file into a typed table."""
    return loading.load_table(
        spark,
        "ratings",
        restore_text_files(spark, data_dir, "rating_lines"),
        new_scratch_path(spark, "ratings"),
    )


def photo_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the owner, date and place of every photo as text lines."""
    return loading.write_photo_extract(
        spark,
        restore_text_files(spark, data_dir, "photo_lines"),
        new_scratch_path(spark, "extract"),
    )


def compact_photo_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the unevenly sized photo files into a table and summarize each yearly partition."""
    root = restore_text_files(
        spark, data_dir, "photo_lines", by=["folder", "file_name"]
    )
    return loading.summarize_yearly_partitions(
        loading.compact_photos(spark, root, new_scratch_path(spark, "compacted_photos"))
    )


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that the file jobs drop from all four inputs, with the rejection reason."""
    paths = {
        source: restore_text_files(spark, data_dir, source)
        for source in quarantine.SOURCE_FORMATS
    }
    return quarantine.quarantine_malformed(
        spark, paths, new_scratch_path(spark, "quarantine")
    )


def photo_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the photos that the visit jobs drop, by batch and reason."""
    return audits.audit_dropped_photos(*load_photos_and_places(spark, data_dir))


def rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned ratings, invalid values, invalid timestamps and duplicates per batch."""
    return audits.audit_ratings(*load_movies_and_ratings(spark, data_dir))


def country_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the countries in place names and place URLs, and count the photos for each pair."""
    return audits.audit_country_spellings(*load_photos_and_places(spark, data_dir))
