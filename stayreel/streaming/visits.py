"""Visits from a photo stream, either updated as late photos arrive or emitted once when final."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, percentile_approx, when

from stayreel.functions.times import SECONDS_PER_DAY, epoch_seconds
from stayreel.plans.incremental.visits import OBSERVATION_SCHEMA, VisitStateStore
from stayreel.plans.travel.locating import located_photos
from stayreel.plans.travel.visits import find_visits
from stayreel.sources.batch_tables import (
    AppendTable,
    KeyedTable,
    PartitionSpec,
    SnapshotTable,
)
from stayreel.sources.workspace import cached
from stayreel.streaming.jobs import IncrementalJob

_VISIT_SCHEMA = "country string, started_at timestamp_ntz, ended_at timestamp_ntz"


class IncrementalVisits(IncrementalJob):
    """Maintains each owner's numbered visits, always matching a full recompute over all photos received so far."""

    def __init__(self, places: DataFrame, folder: str):
        schema = f"owner string, visit_no bigint, {_VISIT_SCHEMA}"
        key_cols = ["owner", "visit_no"]
        table = KeyedTable(
            places.sparkSession,
            f"{folder}/visits",
            schema,
            key_cols,
            parts=PartitionSpec.hashed("owner"),
        )
        super().__init__(folder, table)
        self.ledger = VisitStateStore(places, folder)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        visits = self.ledger.add(batch_df, batch_id)
        stored = self.table.read(
            only=self.ledger.sightings.written_by(batch_id).select("owner")
        )
        # A photo can add visits but never remove one, so upserting by visit number replaces every stale row.
        self.table.upsert(visits.join(stored, stored.columns, "left_anti"), batch_id)


class FinalizedVisits(IncrementalJob):
    """Appends each visit once, when no photo that would still be accepted can change it.

    A custom watermark (``horizon``) lags stream time by ``lateness`` and never decreases. Photos older than it are
    quarantined, as are those more than ``max_lead`` ahead of most owners. A visit is final once the owner's next visit
    has started before the watermark. State is limited to one open visit per owner and the photos at or after the
    watermark. Both are stored in tables, so executors hold no state between batches.

    Stream time advances only when ``quorum`` distinct owners have been seen since it last advanced, across any number
    of batches. It then moves to the median of their event days, weighting each owner equally. Spark's built-in
    watermark tracks the maximum event time instead, so one camera with a wrong clock would cause every subsequent
    photo to be dropped as late.
    """

    def __init__(
        self,
        places: DataFrame,
        folder: str,
        lateness: timedelta = timedelta(days=30),
        max_lead: timedelta = timedelta(days=730),
        quorum: int = 15,
    ):
        spark = places.sparkSession
        super().__init__(
            folder, SnapshotTable(spark, f"{folder}/held", OBSERVATION_SCHEMA)
        )
        self.open = KeyedTable(
            spark, f"{folder}/open", OBSERVATION_SCHEMA, key=["owner"]
        )
        self.closed = AppendTable(
            spark, f"{folder}/closed", f"owner string, {_VISIT_SCHEMA}, seconds bigint"
        )
        self.set_aside = AppendTable(
            spark,
            f"{folder}/set_aside",
            f"photo_id string, {OBSERVATION_SCHEMA}, reason string",
        )
        self.clock = SnapshotTable(
            spark, f"{folder}/clock", "earliest bigint, horizon bigint, latest bigint"
        )
        self.votes = SnapshotTable(
            spark, f"{folder}/votes", "owner string, day bigint, last_day bigint"
        )
        self.places = places
        self.lateness = int(lateness.total_seconds())
        self.lead = int(max_lead.total_seconds())
        self.quorum = quorum

    def result(self) -> DataFrame:
        """Return the visits finalized so far."""
        return self.closed.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            located_photos(batch_df, self.places, "photo_id").drop("entries")
        ) as observations:
            min_time, watermark, max_time = (
                lit(bound).cast("long")
                for bound in self._advance_clock(observations, batch_id)
            )
            event_time = epoch_seconds("taken_at")
            reason = when(event_time < min_time, "too_late").when(
                event_time > max_time, "in_future"
            )
            self.set_aside.append(
                observations.withColumn("reason", reason).filter(reason.isNotNull()),
                batch_id,
            )

            buffered = self.table.read().unionByName(
                observations.filter(reason.isNull()).drop("photo_id")
            )
            self._settle(buffered.filter(event_time < watermark), batch_id)
            self.table.replace(buffered.filter(event_time >= watermark), batch_id)

    def _settle(self, observations: DataFrame, batch_id: int) -> None:
        """Extend or close each owner's open visit using the observations that the watermark has just passed."""
        open_visits = self.open.read(before=batch_id, only=observations.select("owner"))
        visits = find_visits(open_visits.unionByName(observations)).select(
            *self.closed.schema.names, "next_country"
        )
        has_ended = col("next_country").isNotNull()
        with cached(visits):
            self.closed.append(visits.filter(has_ended), batch_id)
            self.open.upsert(
                visits.filter(~has_ended).withColumnRenamed("started_at", "taken_at"),
                batch_id,
            )

    def _advance_clock(self, observations: DataFrame, batch_id: int) -> Row:
        """Return the batch's accepted event-time range and new watermark, persisted so retries get the same values."""
        previous = self.clock.read(before=batch_id).first() or Row(
            horizon=None, latest=None
        )
        prev_watermark = lit(previous.horizon).cast("long")
        prev_max_time = lit(previous.latest).cast("long")

        owner_days = observations.select(
            "owner",
            (
                floor(epoch_seconds("taken_at") / SECONDS_PER_DAY) * SECONDS_PER_DAY
            ).alias("day"),
        ).distinct()
        by_owner = (
            owner_days.withColumn("last_day", col("day"))
            .unionByName(self.votes.read(before=batch_id))
            .groupBy("owner")
        )
        votes = by_owner.agg(
            percentile_approx("day", 0.5).alias("day"),
            F.max("last_day").alias("last_day"),
        )
        with cached(votes):
            has_quorum = lit(votes.count() >= self.quorum)
            bounds = votes.filter(has_quorum).agg(
                greatest(
                    prev_watermark, percentile_approx("day", 0.5) - self.lateness
                ).alias("horizon"),
                greatest(
                    prev_max_time, percentile_approx("last_day", 0.75) + self.lead
                ).alias("latest"),
            )
            self.clock.replace(bounds.withColumn("earliest", prev_watermark), batch_id)
            self.votes.replace(votes.filter(~has_quorum), batch_id)
        return self.clock.read().first()
