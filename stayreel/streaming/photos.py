"""Streaming photo ingestion and aggregation. No watermark is set, because late photos must always be counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from stayreel.operators.joins import spread_join
from stayreel.plans.ingest.quarantine import find_malformed_lines
from stayreel.plans.travel.locating import (
    get_known_countries,
    located_photos,
    select_with_taken_at,
)
from stayreel.sources import files
from stayreel.sources.batch_tables import KeyedTable, SnapshotTable
from stayreel.sources.formats import PHOTO_FORMAT, parse_photos
from stayreel.sources.text_files import (
    decode_path_segment,
    get_path_segment,
    read_lines,
    stream_lines_recursive,
)
from stayreel.streaming.jobs import StreamJob


class PhotoIngestion:
    """Appends well-formed lines from incoming photo files to ``accepted`` and malformed lines to ``rejected``.

    Both are Spark file sinks, which log their committed files, so a restart produces no duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def follow(self, inbox: str, **trigger) -> list[StreamingQuery]:
        """Start or resume one streaming query per output, reading the files under ``inbox``."""
        queries = []
        for name, df in self._outputs(
            stream_lines_recursive(self.spark, inbox)
        ).items():
            writer = df.writeStream.format("parquet").option(
                "checkpointLocation", f"{self.folder}/progress/{name}"
            )
            queries.append(
                (writer.trigger(**trigger) if trigger else writer).start(
                    f"{self.folder}/{name}"
                )
            )
        return queries

    def stored(self, name: str) -> DataFrame:
        """Read the rows written so far to ``accepted`` or ``rejected``. Each row includes its source ``path``."""
        empty_df = self._outputs(read_lines(self.spark, []))[name]
        if not files.matching(self.spark, self.folder, name):
            return empty_df
        return self.spark.read.schema(empty_df.schema).parquet(f"{self.folder}/{name}")

    def tally(self) -> DataFrame:
        """Count accepted lines, rejected lines, and accepted lines without a valid date per batch directory."""
        accepted = self.stored("accepted").select(
            "path", col("taken_at").isNull().alias("undated")
        )
        lines = accepted.unionByName(
            self.stored("rejected").select("path"), allowMissingColumns=True
        )
        counts = lines.groupBy(get_path_segment("path", 1).alias("folder")).agg(
            count("undated").alias("accepted"),
            count_if(col("undated").isNull()).alias("rejected"),
            count_if("undated").alias("undated"),
        )
        return counts.withColumn("folder", decode_path_segment(col("folder")))

    @staticmethod
    def _outputs(lines: DataFrame) -> dict[str, DataFrame]:
        return {
            "accepted": parse_photos(lines),
            "rejected": find_malformed_lines(lines, PHOTO_FORMAT),
        }


class CurrentCountries(StreamJob):
    """Tracks the country and timestamp of each owner's latest photo, and their distinct country count."""

    def __init__(self, places: DataFrame, folder: str):
        schema = (
            "owner string, country string, last_seen_at timestamp_ntz, countries bigint"
        )
        super().__init__(
            folder,
            KeyedTable(places.sparkSession, f"{folder}/owners", schema, key=["owner"]),
        )
        self.places = places

    def _changes(self, stream: DataFrame) -> DataFrame:
        latest = F.max(struct("taken_at", "country"))
        return (
            located_photos(stream, self.places)
            .groupBy("owner")
            .agg(
                latest["country"].alias("country"),
                latest["taken_at"].alias("last_seen_at"),
                size(collect_set("country")).alias("countries"),
            )
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)


class DailyPhotoCounts(StreamJob):
    """Counts distinct photos per country and day, so a redelivered photo is counted once."""

    def __init__(self, places: DataFrame, folder: str):
        schema = "country string, taken_day date, photos bigint"
        super().__init__(
            folder, SnapshotTable(places.sparkSession, f"{folder}/counts", schema)
        )
        self.places = places

    def _changes(self, stream: DataFrame) -> DataFrame:
        dated_photos = select_with_taken_at(stream, "photo_id", "place_id").filter(
            col("taken_at").isNotNull()
        )
        observations = spread_join(
            dated_photos, get_known_countries(self.places), "place_id"
        ).withColumns(
            {
                "taken_day": col("taken_at").cast("date"),
                "arrived_at": current_timestamp(),
            }
        )
        # All rows in a micro-batch share one timestamp, so a photo is new if its min and max arrival times match.
        # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle.
        is_new = F.min("arrived_at") == F.max("arrived_at")
        return observations.groupBy("country", "taken_day", "photo_id").agg(
            is_new.cast("long").alias("photos")
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        by_country_day = (
            batch_df.drop("photo_id")
            .unionByName(self.table.read())
            .groupBy("country", "taken_day")
        )
        self.table.replace(
            by_country_day.agg(F.sum("photos").alias("photos")), batch_id
        )
