"""Converts timestamped state events into stays (gaps and islands).

With an entity's events sorted by (time, state), a stay is a run of consecutive events in the same state. It lasts from
its first event until the next stay starts; the final stay ends at the entity's last event.

The data may be heavily skewed towards one entity, so an entity's history is never processed in a single task:

1. The history is split into slices of bounded size, and each slice is collected into a sorted set. Partial aggregation
   deduplicates events before the shuffle. This is the only shuffle of the full dataset.
2. Each run within a slice becomes a segment.
3. Only a slice's first and last segments can be part of a longer stay, so only these are merged across the entity's
   slices. The interior segments are already complete stays and remain distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.types import NumericType, TimestampType
from pyspark.sql.window import WindowSpec

from stayreel.functions.times import epoch_micros
from stayreel.operators.ordering import SLICE_COLUMN, sort_into_slices

_STAY_COLUMNS = (
    "stay_no",
    "state",
    "started_at",
    "last_seen_at",
    "ended_at",
    "weight",
    "previous_state",
    "next_state",
)

# The start index of each segment in a slice's sorted events, followed by the exclusive end index of the last.
_BOUNDARIES_SQL = "filter(sequence(0, size(seen)), i -> NOT get(seen, i).state <=> get(seen, i - 1).state)"

_SEGMENTS_SQL = """
    transform(sequence(1, size(cuts) - 1), n -> struct(
        n AS piece_no,
        seen[cuts[n - 1]].state AS state,
        seen[cuts[n - 1]].at AS started_at,
        seen[cuts[n] - 1].at AS last_seen_at,
        get(seen, cuts[n]).at AS ended_at,
        get(seen, cuts[n - 1] - 1).state AS previous_state,
        get(seen, cuts[n]).state AS next_state,
        {weight} AS weight
    ))
"""
_SEGMENT_WEIGHT_SQL = "aggregate(sequence(cuts[n - 1], cuts[n] - 1), 0L, (total, i) -> total + seen[i].weight)"


def compute_stays(
    events: DataFrame,
    entity: Sequence[str],
    time: str,
    state: str,
    slice_by: Column | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per stay of an entity in a state. Events with a null time or state are skipped.

    The output has the entity columns plus ``stay_no`` (1-based), ``state``, ``started_at``, ``last_seen_at`` (the
    stay's last event), ``ended_at``, ``previous_state`` and ``next_state``. Given an integer ``weight`` per event,
    it also has each stay's total ``weight``. Passing a weight and using ``stay_no`` each add a shuffle.

    ``slice_by`` is a number that is non-decreasing over time, such as the day. Pass it only if the distinct
    (time, state) pairs of an entity's slice are guaranteed to fit in one row. Without it, slices are derived from the
    sorted events, at the cost of a sampling pass and an extra shuffle.
    """
    slices = _collect_sorted_slices(
        events, entity, time, state, slice_by, weight
    ).withColumn("cuts", expr(_BOUNDARIES_SQL))
    segment_array = expr(
        _SEGMENTS_SQL.format(weight="0L" if weight is None else _SEGMENT_WEIGHT_SQL)
    )
    # An entity's first and last segments of each slice share one window partition (null _lane); the rest partition by slice.
    is_interior = col("previous_state").isNotNull() & col("next_state").isNotNull()
    segments = slices.select(*entity, SLICE_COLUMN, inline(segment_array)).withColumn(
        "_lane", when(is_interior, col(SLICE_COLUMN))
    )

    window = Window.partitionBy(*entity, "_lane").orderBy(SLICE_COLUMN, "piece_no")
    stays = _number_stays(_merge_segments(segments, window), entity, window).select(
        *entity, *_STAY_COLUMNS
    )
    return stays.drop("weight") if weight is None else stays


def turning_points(
    events: DataFrame, entity: Sequence[str], time: str, state: str, slice_by: Column
) -> DataFrame:
    """Return the events that determine the stays: the first of each run in a slice, and the slice's last event.

    They produce the same stays as the full input, except for ``last_seen_at``. This still holds when events are added
    to other slices, so only slices that receive new events need to be reread in full.
    """
    turning_points_sql = "filter(seen, (one, i) -> i = size(seen) - 1 OR NOT one.state <=> get(seen, i - 1).state)"
    slices = _collect_sorted_slices(events, entity, time, state, slice_by)
    return slices.select(*entity, inline(expr(turning_points_sql)).alias(time, state))


def compute_state_durations(
    events: DataFrame, entity: str, time: str, state: str
) -> DataFrame:
    """Compute the stay count and duration statistics, in microseconds, per entity and state for any event table.

    The time column may be a timestamp, a date, a string or epoch seconds. Rows with a null entity, a null state or a
    null or unparseable time are skipped.
    """
    time_type = events.select(time).schema[0].dataType
    if isinstance(time_type, TimestampType):
        micros = unix_micros(time)
    elif isinstance(time_type, NumericType):
        micros = unix_micros(timestamp_seconds(time))
    else:
        micros = epoch_micros(col(time).try_cast("timestamp_ntz"))
    normalized = events.select(
        col(entity).alias("entity"), micros.alias("micros"), col(state).alias("state")
    )
    duration = col("ended_at") - col("started_at")
    return (
        compute_stays(
            normalized.filter(col("entity").isNotNull()), ["entity"], "micros", "state"
        )
        .groupBy(col("entity").alias(entity), col("state").alias(state))
        .agg(
            count("*").alias("stays"),
            F.max(duration).alias("max_micros"),
            F.min(duration).alias("min_micros"),
            (F.sum(duration) / count("*")).alias("avg_micros"),
            F.sum(duration).alias("total_micros"),
        )
    )


def _collect_sorted_slices(
    events: DataFrame,
    entity: Sequence[str],
    time: str,
    state: str,
    slice_by: Column | None,
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per entity and slice, with its distinct events as the sorted array ``seen``."""
    valid_events = events.filter(col(time).isNotNull() & col(state).isNotNull())
    event_fields = [col(time).alias("at"), col(state).alias("state")]
    if weight is not None:
        valid_events = valid_events.groupBy(*entity, time, state).agg(
            F.sum(weight).alias("_weight")
        )
        event_fields.append(col("_weight").alias("weight"))
    if slice_by is None:
        sliced = sort_into_slices(valid_events, [*entity, time, state])
    else:
        sliced = valid_events.withColumn(SLICE_COLUMN, slice_by)
    return sliced.groupBy(*entity, SLICE_COLUMN).agg(
        sort_array(collect_set(struct(*event_fields))).alias("seen")
    )


def _merge_segments(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Merge each stay's segments into its first segment, taking the end values from its last."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    linked = segments.withColumns(
        {
            "previous_state": coalesce("previous_state", lag("state").over(window)),
            "next_state": coalesce("next_state", lead("state").over(window)),
            "ended_at": coalesce(
                "ended_at", lead("started_at").over(window), "last_seen_at"
            ),
            "_weight_so_far": F.sum("weight").over(cumulative_window),
        }
    )
    starts_stay, ends_stay = (
        ~col("state").eqNullSafe(col(name)) for name in ("previous_state", "next_state")
    )

    def get_end_value(name: str) -> Column:
        """Read a column from the stay's last segment: the current or next row once middle segments are filtered out."""
        return when(ends_stay, col(name)).otherwise(lead(name).over(window))

    end_values = {
        name: get_end_value(name) for name in ("last_seen_at", "ended_at", "next_state")
    }
    weight = col("weight") + get_end_value("_weight_so_far") - col("_weight_so_far")
    return (
        linked.filter(starts_stay | ends_stay)
        .withColumns({**end_values, "weight": weight})
        .filter(starts_stay)
    )


def _number_stays(
    stays: DataFrame, entity: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Add ``stay_no`` from a running count over null ``_lane`` rows, where a slice's last segment also counts its interior ones."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_count = F.sum(greatest(col("piece_no") - 1, lit(1))).over(cumulative_window)
    with_offsets = stays.withColumn(
        "_offset", when(col("_lane").isNull(), running_count - col("piece_no"))
    )
    return with_offsets.withColumn(
        "stay_no",
        F.max("_offset").over(Window.partitionBy(*entity, SLICE_COLUMN))
        + col("piece_no"),
    )
