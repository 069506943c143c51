"""Streaming rating means, rankings and sessions. No watermark is set, because late ratings must always be counted."""

from __future__ import annotations

from abc import ABC
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    col,
    count,
    desc,
    explode,
    floor,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from stayreel.functions.times import SECONDS_PER_DAY, is_plausible_epoch
from stayreel.operators.intervals import build_activity_spans, merge_spans
from stayreel.operators.ranking import top_k
from stayreel.plans.movies.catalogue import (
    aggregate_genre_ratings,
    most_rated_order,
    explode_genres,
    count_ratings,
)
from stayreel.sources.batch_tables import KeyedTable, PartitionSpec, SnapshotTable
from stayreel.sources.workspace import cached
from stayreel.streaming.jobs import IncrementalJob, StreamJob

# Sessions are partitioned into time buckets by start time. Sessions longer than a day go in a dedicated bucket.
_TIME_BUCKET_SECONDS = 120 * SECONDS_PER_DAY
_LONG_SESSION_BUCKET = -1


class GenreMeans(IncrementalJob):
    """Maintains the rating count and mean rating per genre.

    Each micro-batch is pre-aggregated by movie before the catalogue join. Joining the raw stream would cause skew
    once the catalogue is too large to broadcast, sending every rating of a popular movie to one task.
    """

    def __init__(self, movies: DataFrame, folder: str):
        schema = "genre string, ratings bigint, total double, avg_rating double"
        super().__init__(
            folder, SnapshotTable(movies.sparkSession, f"{folder}/means", schema)
        )
        self.genres = explode_genres(movies)

    def result(self) -> DataFrame:
        """Return the genre means as of the last committed batch."""
        return self.table.read().drop("total")

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = aggregate_genre_ratings(self.genres, batch_df).withColumnRenamed(
            "n", "ratings"
        )
        by_genre = (
            self.table.read()
            .drop("avg_rating")
            .unionByName(batch_totals)
            .groupBy("genre")
        )
        totals = by_genre.agg(
            F.sum("ratings").alias("ratings"), F.sum("total").alias("total")
        )
        self.table.replace(
            totals.withColumn("avg_rating", col("total") / col("ratings")), batch_id
        )


class _Leaderboard(StreamJob, ABC):
    """Maintains the top ``k`` per group by a running count ``n`` held in streaming state.

    Counts only increase, so the only candidates are the previous top ``k`` and the rows whose count just changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: str,
        group_col: str,
        order: list[Column],
        k: int,
    ):
        super().__init__(folder, SnapshotTable(spark, f"{folder}/ranking", columns))
        self.group = group_col
        self.order = order
        self.k = k

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.unionByName(self.table.read().drop("rank"))
        latest_counts = candidates.groupBy(*candidates.drop("n").columns).agg(
            F.max("n").alias("n")
        )
        self.table.replace(
            top_k(latest_counts, [self.group], self.order, self.k), batch_id
        )


class GenreLeaderboard(_Leaderboard):
    """Maintains the ``k`` most-rated movies per genre."""

    def __init__(self, movies: DataFrame, folder: str, k: int = 5):
        schema = "genre string, rank bigint, movie_id bigint, title string, n bigint"
        super().__init__(
            movies.sparkSession, folder, schema, "genre", most_rated_order(), k
        )
        # Use a sort-merge join: the catalogue grows with the ratings, and a broadcast would collect all of it
        # again for every micro-batch.
        self.movies = movies.hint("merge")

    def _changes(self, stream: DataFrame) -> DataFrame:
        return count_ratings(stream)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        # An inner join with an empty catalogue would leave the batch unconsumed and its state uncommitted.
        super()._update(
            explode_genres(batch_df.join(self.movies, "movie_id", "left"), "n"),
            batch_id,
        )


class TrendingMovies(_Leaderboard):
    """Maintains the ``k`` most-rated movies per window of ``weeks`` weeks, sliding weekly from the Unix epoch."""

    def __init__(self, spark: SparkSession, folder: str, weeks: int = 4, k: int = 5):
        schema = "window_start bigint, rank bigint, movie_id bigint, n bigint"
        super().__init__(
            spark, folder, schema, "window_start", [desc("n"), asc("movie_id")], k
        )
        self.weeks = weeks

    def _changes(self, stream: DataFrame) -> DataFrame:
        window = F.window(
            timestamp_seconds("rated_at"), f"{self.weeks} weeks", "1 week"
        )
        counts = (
            stream.filter(is_plausible_epoch("rated_at"))
            .groupBy(window, "movie_id")
            .agg(count("*").alias("n"))
        )
        return counts.select(
            unix_seconds("window.start").alias("window_start"), "movie_id", "n"
        )


class RatingSessions(IncrementalJob):
    """Sessionizes each user's ratings, starting a new session after any gap longer than ``max_gap``.

    A late rating can merge two stored sessions, and Spark's session windows can't update their output without
    rewriting every session. Instead, each batch is merged with the stored sessions for the affected users and time
    buckets, and only changed sessions are upserted. Superseded sessions are soft-deleted by setting ``events`` to 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = timedelta(minutes=30),
    ):
        schema = (
            "user_id bigint, first bigint, last bigint, events bigint, season bigint"
        )
        key_cols = ["user_id", "season", "first", "last"]
        partition_spec = PartitionSpec("season", lambda bucket: bucket)
        super().__init__(
            folder,
            KeyedTable(
                spark, f"{folder}/sessions", schema, key_cols, parts=partition_spec
            ),
        )
        self.max_gap = int(max_gap.total_seconds())

    def result(self) -> DataFrame:
        """Return the sessions as of the last committed batch."""
        sessions = self.table.read().filter("events > 0").drop("season")
        return sessions.toDF("user_id", "first_rated_at", "last_rated_at", "ratings")

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        start, end = col("first"), col("last")
        candidate_buckets = sequence(
            floor((start - self.max_gap - SECONDS_PER_DAY) / _TIME_BUCKET_SECONDS),
            floor((end + self.max_gap) / _TIME_BUCKET_SECONDS),
        )
        bucket = when(end - start > SECONDS_PER_DAY, _LONG_SESSION_BUCKET).otherwise(
            floor(start / _TIME_BUCKET_SECONDS)
        )
        valid_ratings = batch_df.filter(is_plausible_epoch("rated_at"))
        with cached(
            build_activity_spans(valid_ratings, "user_id", "rated_at", self.max_gap)
        ) as spans:
            affected_keys = spans.select(
                "user_id",
                explode(array_append(candidate_buckets, _LONG_SESSION_BUCKET)).alias(
                    "season"
                ),
            )
            with cached(
                self.table.read(only=affected_keys).filter("events > 0").drop("season")
            ) as stored:
                merged = merge_spans(stored.unionByName(spans), "user_id", self.max_gap)
                joined = merged.join(
                    stored.withColumnRenamed("events", "before"),
                    ["user_id", "first", "last"],
                    "full",
                )
                changed = joined.fillna(0, ["events", "before"]).filter(
                    "events != before"
                )
                self.table.upsert(changed.withColumn("season", bucket), batch_id)
