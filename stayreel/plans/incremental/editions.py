"""Visit statistics updated incrementally for each new gazetteer version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from stayreel.operators.joins import filter_by_keys
from stayreel.plans.travel.locating import get_known_countries, located_photos
from stayreel.plans.travel.visits import DAY_COLUMNS, find_visits, visit_stats
from stayreel.sources.batch_tables import AppendTable, KeyedTable, SnapshotTable
from stayreel.sources.formats import parse_places
from stayreel.sources.sinks import write_table
from stayreel.sources.text_files import read_lines
from stayreel.sources.workspace import materialize
from stayreel.streaming.jobs import IncrementalJob

_KEY_COLUMNS = ["owner", "country"]
_METRIC_COLUMNS = ("visits", "seconds", *DAY_COLUMNS)
_STATS_SCHEMA = (
    "owner string, country string, visits bigint, seconds bigint, "
    + ", ".join(f"{name} double" for name in DAY_COLUMNS)
)
_CHANGES_SCHEMA = (
    "owner string, country string, change string, "
    "old_visits bigint, new_visits bigint, old_seconds bigint, new_seconds bigint"
)


class GazetteerVersionVisitStats(IncrementalJob):
    """Maintain visit statistics for a fixed set of ``photos``. Each batch is a full snapshot of the gazetteer.

    Only owners with a photo at a place whose countries changed are recomputed, and only their changed rows are
    written. A country that an owner no longer visits is soft-deleted: it stays in the table with 0 visits.
    """

    def __init__(self, photos: DataFrame, folder: str):
        spark = photos.sparkSession
        super().__init__(
            folder,
            KeyedTable(spark, f"{folder}/statistics", _STATS_SCHEMA, _KEY_COLUMNS),
        )
        self.edition = SnapshotTable(
            spark, f"{folder}/edition", "place_id string, country string"
        )
        self.changes = AppendTable(spark, f"{folder}/changes", _CHANGES_SCHEMA)
        self.photos = photos.select("owner", "place_id", "date_taken")

    def result(self) -> DataFrame:
        """Return the statistics for the latest gazetteer version, including total visit duration in ``seconds``."""
        return self.table.read().filter("visits > 0")

    def apply_edition(self, places: DataFrame) -> DataFrame:
        """Apply the next gazetteer version and return the (owner, country) rows whose visits or seconds changed.

        After an interruption, the same version must be reapplied before any other.
        """
        batch_id = (self.table.latest_batch() or 0) + 1
        self.apply(places, batch_id)
        return self.changes.written_by(batch_id)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.edition.replace(get_known_countries(batch_df), batch_id)
        photos = self.photos
        stored_stats = self.table.read()
        if self.table.latest_batch() is not None:
            combined_versions = self.edition.read(before=batch_id).union(
                self.edition.read()
            )
            changed_places = materialize(
                combined_versions.groupBy("place_id", "country")
                .count()
                .filter("count = 1")
                .select("place_id")
            )
            affected_owners = materialize(
                filter_by_keys(photos, changed_places).select("owner").distinct()
            )
            photos = filter_by_keys(photos, affected_owners)
            stored_stats = self.table.read(only=affected_owners)

        recomputed_stats = visit_stats(
            find_visits(located_photos(photos, batch_df)),
            more=[F.sum("seconds").alias("seconds")],
        )
        metrics = struct(*_METRIC_COLUMNS)
        old_df = stored_stats.select(*_KEY_COLUMNS, metrics.alias("old"))
        new_df = recomputed_stats.select(*_KEY_COLUMNS, metrics.alias("new"))
        diff_df = materialize(
            old_df.join(new_df, _KEY_COLUMNS, "full").filter("NOT old <=> new")
        )
        self.changes.append(_build_change_log(diff_df), batch_id)
        self.table.upsert(
            diff_df.select(*_KEY_COLUMNS, "new.*").fillna(0, "visits"), batch_id
        )


def update_gazetteer(
    spark: SparkSession, photo_data: str, place_path: str, state: str, output: str
) -> DataFrame:
    """Update the stored visit statistics from a gazetteer file and write the change log.

    The first version initializes the state directory. Reapplying the same version produces no changes.
    """
    job = GazetteerVersionVisitStats(spark.read.parquet(photo_data), state)
    return write_table(
        job.apply_edition(parse_places(read_lines(spark, place_path))), output
    )


def _build_change_log(diff_df: DataFrame) -> DataFrame:
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    totals = {
        f"{side}_{name}": col(side)[name]
        for side in ("old", "new")
        for name in ("visits", "seconds")
    }
    change_log = diff_df.withColumns({"change": change_type, **totals}).fillna(
        0, list(totals)
    )
    return change_log.filter("old_visits != new_visits OR old_seconds != new_seconds")
