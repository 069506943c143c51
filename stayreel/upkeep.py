"""Runs streaming and incremental jobs by name against the given paths. Repeating a call resumes the job."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayreel.plans.incremental.photos import CurrentPhotos
from stayreel.plans.incremental.ratings import IncrementalGenreMeans
from stayreel.plans.incremental.visits import CurrentVisitStats
from stayreel.sources.dataset import PHOTO_BATCH_SCHEMA, RATING_BATCH_SCHEMA
from stayreel.sources.files import create_file_stream_reader
from stayreel.streaming.jobs import IncrementalJob, StreamJob
from stayreel.streaming.photos import CurrentCountries, DailyPhotoCounts, PhotoIngestion
from stayreel.streaming.ratings import (
    GenreLeaderboard,
    GenreMeans,
    RatingSessions,
    TrendingMovies,
)
from stayreel.streaming.visits import FinalizedVisits, IncrementalVisits


class JobSpec(NamedTuple):
    """A job class, its input schema, and the name of its lookup table, if any."""

    job: type[StreamJob]
    arriving: str
    lookup: str | None = None


JOB_SPECS = {
    "current-photos": JobSpec(CurrentPhotos, PHOTO_BATCH_SCHEMA),
    "visit-stats": JobSpec(CurrentVisitStats, PHOTO_BATCH_SCHEMA, "places"),
    "visits": JobSpec(IncrementalVisits, PHOTO_BATCH_SCHEMA, "places"),
    "closed-visits": JobSpec(FinalizedVisits, PHOTO_BATCH_SCHEMA, "places"),
    "current-countries": JobSpec(CurrentCountries, PHOTO_BATCH_SCHEMA, "places"),
    "daily-photos": JobSpec(DailyPhotoCounts, PHOTO_BATCH_SCHEMA, "places"),
    "genre-means": JobSpec(GenreMeans, RATING_BATCH_SCHEMA, "movies"),
    "revised-genre-means": JobSpec(
        IncrementalGenreMeans, RATING_BATCH_SCHEMA, "movies"
    ),
    "top-movies": JobSpec(GenreLeaderboard, RATING_BATCH_SCHEMA, "movies"),
    "trending-movies": JobSpec(TrendingMovies, RATING_BATCH_SCHEMA),
    "rating-sessions": JobSpec(RatingSessions, RATING_BATCH_SCHEMA),
}
INCREMENTAL_JOB_NAMES = [
    name for name, spec in JOB_SPECS.items() if issubclass(spec.job, IncrementalJob)
]


def create_job(
    spark: SparkSession, result: str, state: str, lookup_table: str | None = None
) -> StreamJob:
    """Create the job registered as ``result`` in ``JOB_SPECS``, with its tables in the ``state`` directory."""
    job_cls, _, lookup_name = JOB_SPECS[result]
    if lookup_name and not lookup_table:
        raise ValueError(f"{result} needs the {lookup_name} table as its lookup")
    return job_cls(spark.read.parquet(lookup_table) if lookup_name else spark, state)


def catch_up(
    spark: SparkSession,
    result: str,
    deliveries: str,
    state: str,
    lookup_table: str | None = None,
) -> DataFrame:
    """Apply the unprocessed batches in the Parquet table at ``deliveries`` and return the updated result."""
    if result not in INCREMENTAL_JOB_NAMES:
        raise ValueError(
            f"{result} keeps its state in a stream, so it can only follow one"
        )
    return create_job(spark, result, state, lookup_table).catch_up(
        spark.read.parquet(deliveries)
    )


def follow(
    spark: SparkSession,
    result: str,
    inbox: str,
    state: str,
    lookup_table: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job on the Parquet files arriving in ``inbox``.

    By default, process the available files and return. If ``every`` is a trigger interval such as ``"1 minute"``,
    run until stopped.
    """
    job = create_job(spark, result, state, lookup_table)
    job.follow(
        create_file_stream_reader(spark)
        .schema(JOB_SPECS[result].arriving)
        .parquet(inbox),
        **_trigger_options(every),
    ).awaitTermination()
    return job.result()


def take_in_photos(
    spark: SparkSession, inbox: str, state: str, every: str | None = None
) -> DataFrame:
    """Ingest photo text files arriving under ``inbox``, quarantine malformed lines, and return line counts per batch.

    ``every`` is the trigger interval, as in :func:`follow`.
    """
    ingestion = PhotoIngestion(spark, state)
    queries = ingestion.follow(inbox, **_trigger_options(every))
    try:
        # Poll each query in turn, so a failure in either is raised while the other is still running.
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
    return ingestion.tally()


def _trigger_options(every: str | None) -> dict:
    return {"processingTime": every} if every else {"availableNow": True}
