"""Incremental mean ratings per genre, where a user's new rating of a movie replaces the old one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from stayreel.plans.movies.catalogue import filter_finite_ratings, explode_genres
from stayreel.sources.batch_tables import KeyedTable, PartitionSpec, SnapshotTable
from stayreel.streaming.jobs import IncrementalJob

_KEY_COLUMNS = ["user_id", "movie_id"]
_CURRENT_RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rated_at bigint, batch_no int, rating double, replaced double"


class IncrementalGenreMeans(IncrementalJob):
    """Maintain the count and mean of each genre's current ratings.

    Each batch adds its new ratings and retracts the ones they replace, so unchanged ratings are never
    reaggregated. Means are derived from counts per genre and rating value, because counts can be retracted
    exactly, whereas a running sum would accumulate floating-point error.
    """

    def __init__(self, movies: DataFrame, folder: str):
        spark = movies.sparkSession
        schema = "genre string, ratings bigint, avg_rating double"
        super().__init__(folder, SnapshotTable(spark, f"{folder}/means", schema))
        self.current = KeyedTable(
            spark,
            f"{folder}/current_ratings",
            _CURRENT_RATINGS_SCHEMA,
            _KEY_COLUMNS,
            parts=PartitionSpec.hashed("user_id"),
        )
        self.counts = SnapshotTable(
            spark, f"{folder}/counts", "genre string, rating double, n bigint"
        )
        # Use a sort-merge join: the catalogue grows with the ratings, and a broadcast would collect it for every batch.
        self.genres = explode_genres(movies).hint("merge")

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.current.upsert(
            self._newer_than_stored(filter_finite_ratings(batch_df), batch_id), batch_id
        )

        upserted_df = self.current.written_by(batch_id)
        deltas = upserted_df.selectExpr(
            "movie_id", "stack(2, rating, 1, replaced, -1) AS (rating, n)"
        )
        movie_deltas = (
            deltas.dropna().groupBy("movie_id", "rating").agg(F.sum("n").alias("n"))
        )
        genre_deltas = movie_deltas.join(self.genres, "movie_id").select(
            "genre", "rating", "n"
        )
        grouped_counts = (
            self.counts.read(before=batch_id)
            .unionByName(genre_deltas)
            .groupBy("genre", "rating")
        )
        self.counts.replace(
            grouped_counts.agg(F.sum("n").alias("n")).filter("n > 0"), batch_id
        )

        mean = F.sum(col("rating") * col("n")) / F.sum("n")
        counts_by_genre = self.counts.read().groupBy("genre")
        self.table.replace(
            counts_by_genre.agg(F.sum("n").alias("ratings"), mean.alias("avg_rating")),
            batch_id,
        )

    def _newer_than_stored(self, ratings: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's latest rating per key if it is new or supersedes the stored one (``replaced``)."""
        version = struct("rated_at", "batch_no", "rating")
        incoming_df = ratings.groupBy(*_KEY_COLUMNS).agg(F.max(version).alias("new"))
        stored_df = self.current.read(
            before=batch_id, only=ratings.select(*_KEY_COLUMNS)
        ).select(*_KEY_COLUMNS, version.alias("old"))
        joined_df = incoming_df.join(stored_df.hint("merge"), _KEY_COLUMNS, "left")
        updates_df = joined_df.filter(col("old").isNull() | (col("new") > col("old")))
        return updates_df.select(
            *_KEY_COLUMNS, "new.*", col("old.rating").alias("replaced")
        )
