"""Time interval operators: sessionization and aggregation by calendar month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lead,
    lit,
    make_date,
    sequence,
    struct,
    unix_date,
    when,
    year,
)

from stayreel.functions.times import SECONDS_PER_DAY, epoch_seconds


def build_activity_spans(
    events: DataFrame, key: str, seconds_col: str, max_gap: int
) -> DataFrame:
    """Aggregate events into spans (``first``, ``last``, ``events``), one per key and ``max_gap``-second time bucket.

    No gap within a bucket is long enough to end a session. A key therefore has at most one span per bucket however
    many events it has, and the events are pre-aggregated before the shuffle.
    """
    by_bucket = events.groupBy(key, floor(col(seconds_col) / max_gap).alias("_tick"))
    spans = by_bucket.agg(
        F.min(seconds_col).alias("first"),
        F.max(seconds_col).alias("last"),
        count("*").alias("events"),
    )
    return spans.drop("_tick")


def merge_spans(spans: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart. The output can be merged again."""
    window = Window.partitionBy(key).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens", when(col("first") - max_previous_end <= max_gap, 0).otherwise(1)
        )
        .withColumn("_session", F.sum("_opens").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("_session")
    )


def _month_index(time_col: str) -> Column:
    day = col(time_col).cast("date")
    return year(day) * 12 + F.month(day) - 1


def _month_start_date(month: Column) -> Column:
    return make_date(floor(month / 12).cast("int"), month % 12 + 1, lit(1))


def _month_start_epoch(month: Column) -> Column:
    return unix_date(_month_start_date(month)).cast("long") * SECONDS_PER_DAY


def monthly_presence(
    intervals: DataFrame, group: str, member: str, start: str, end: str
) -> DataFrame:
    """Return the number of active ``members`` and their total ``seconds`` per group and ``month_start``.

    A member's intervals must not overlap. Regardless of its length, an interval produces at most two rows, for its
    first and last month. The months in between are derived from a running count of open intervals.
    """
    first_month = _month_index(start)
    last_month = _month_index(end)
    start_epoch = epoch_seconds(start)
    end_epoch = epoch_seconds(end)

    def build_segment(
        month: Column, seconds: Column, opened: int, closed: int
    ) -> Column:
        counts = lit(opened).alias("_opened"), lit(closed).alias("_closed")
        return struct(month.alias("_month"), seconds.alias("seconds"), *counts)

    head = build_segment(
        first_month, _month_start_epoch(first_month + 1) - start_epoch, 1, 0
    )
    tail = build_segment(last_month, end_epoch - _month_start_epoch(last_month), 0, 1)
    segments = when(
        first_month == last_month,
        array(build_segment(first_month, end_epoch - start_epoch, 0, 0)),
    ).otherwise(array(head, tail))
    sums = [F.sum(name).alias(name) for name in ("seconds", "_opened", "_closed")]
    boundary_months = (
        intervals.select(group, member, inline(segments))
        .groupBy(group, "_month", member)
        .agg(*sums)
        .groupBy(group, "_month")
        .agg(count_if(col("seconds") > 0).alias("members"), *sums)
    )

    month_window = Window.partitionBy(group).orderBy("_month")
    all_months = boundary_months.withColumns(
        {
            "_open": F.sum(col("_opened") - col("_closed")).over(month_window),
            "_quiet_until": coalesce(lead("_month").over(month_window) - 1, "_month"),
        }
    ).withColumn("_each", explode(sequence("_month", "_quiet_until")))

    def boundary_value_or_zero(name: str) -> Column:
        return when(col("_each") == col("_month"), col(name)).otherwise(0)

    month = col("_each")
    full_month_members = col("_open") - boundary_value_or_zero("_opened")
    return all_months.select(
        group,
        _month_start_date(month).alias("month_start"),
        (boundary_value_or_zero("members") + full_month_members).alias("members"),
        (
            boundary_value_or_zero("seconds")
            + full_month_members
            * (_month_start_epoch(month + 1) - _month_start_epoch(month))
        ).alias("seconds"),
    ).filter("members > 0")
