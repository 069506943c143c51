"""Incremental visits and visit statistics, recomputed when late-arriving photos split existing visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from stayreel.operators.stays import turning_points
from stayreel.plans.travel.locating import located_photos
from stayreel.plans.travel.visits import (
    DAY_COLUMNS,
    find_visits,
    time_slice,
    visit_stats,
)
from stayreel.session import create_isolated_session
from stayreel.sources.batch_tables import AppendTable, KeyedTable, PartitionSpec
from stayreel.streaming.jobs import IncrementalJob

OBSERVATION_SCHEMA = "owner string, taken_at timestamp_ntz, country string"

# Each partition holds 1,024 time slices, or about four months.
_TIME_PARTITIONING = PartitionSpec("slice", lambda slice_id: shiftright(slice_id, 10))

# Late photos create many small files. With the default 4 MB open cost, Spark packs all the large files into one task.
_LOW_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "32k"}


class VisitStateStore:
    """State for recomputing visits: a table of all observations and one of the turning points that delimit visits.

    A batch fully reads only the time slices in which its owners have a new photo. For their other slices it reads only
    the turning points, and it skips other owners entirely. Both tables are append-only: a turning point made redundant
    by a late-arriving photo is still a valid observation, so it doesn't affect the result.
    """

    def __init__(self, places: DataFrame, folder: str):
        spark = create_isolated_session(places.sparkSession, _LOW_OPEN_COST_CONF)
        self.places = places
        self.sightings = AppendTable(
            spark,
            f"{folder}/sightings",
            f"{OBSERVATION_SCHEMA}, slice bigint",
            parts=_TIME_PARTITIONING,
        )
        self.turning_points = AppendTable(
            spark,
            f"{folder}/turning_points",
            OBSERVATION_SCHEMA,
            parts=PartitionSpec.hashed("owner"),
        )

    def add(self, photos: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch idempotently and return all visits for the owners in it."""
        observations = located_photos(photos, self.places).drop("entries").distinct()
        self.sightings.append(observations.withColumn("slice", time_slice()), batch_id)
        appended_df = self.sightings.written_by(batch_id)

        affected_df = self.sightings.read(only=appended_df.select("owner", "slice"))
        self.turning_points.append(
            turning_points(affected_df, ["owner"], "taken_at", "country", time_slice()),
            batch_id,
        )
        return find_visits(self.turning_points.read(only=appended_df.select("owner")))


class CurrentVisitStats(IncrementalJob):
    """Maintain visit statistics per owner and country. Each batch rewrites rows only for the owners it contains."""

    def __init__(self, places: DataFrame, folder: str):
        schema = "owner string, country string, visits bigint, " + ", ".join(
            f"{name} double" for name in DAY_COLUMNS
        )
        super().__init__(
            folder,
            KeyedTable(
                places.sparkSession, f"{folder}/statistics", schema, key=["owner"]
            ),
        )
        self.ledger = VisitStateStore(places, folder)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(visit_stats(self.ledger.add(batch_df, batch_id)), batch_id)
