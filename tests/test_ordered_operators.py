"""Test operators that split each key's ordered rows against plain Python references at several slice widths."""

import random
import statistics
from collections import defaultdict
from datetime import date, datetime
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, desc, floor, lit

from stayreel.operators.as_of import as_of_join
from stayreel.operators.intervals import (
    build_activity_spans,
    merge_spans,
    monthly_presence,
)
from stayreel.operators.ordering import SortedRows, running_sum, collect_sorted_lists
from stayreel.operators.quantiles import exact_median
from stayreel.operators.ranking import collect_ranked_lists, top_k
from stayreel.operators.stays import (
    compute_state_durations,
    compute_stays,
    turning_points,
)
from stayreel.session import temporary_settings
from tests.support import as_tuples, assert_rows_equal, collect_sorted_rows

SLICE_WIDTHS = [None, 1, 7, 10_000]


def time_slice_expr(width):
    return None if width is None else floor(col("time") / width)


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    keys = ["hot"] * 8 + ["a", "b", "c", None]
    states = "xxxxxxyyz"
    rows = [
        (rng.choice(keys), rng.randrange(-150, 150), rng.choice(states))
        for _ in range(900)
    ]
    return [*rows, ("lone", 3, "x")]


@pytest.fixture(scope="module")
def table(spark, events):
    return spark.createDataFrame(events, "key string, time long, value string")


@pytest.fixture(scope="module")
def histories(events):
    events_by_key = defaultdict(list)
    for key, *event in events:
        events_by_key[key].append(tuple(event))
    return {key: sorted(history) for key, history in events_by_key.items()}


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_compute_stays(table, histories, width, as_if_large):
    expected = []
    for key, history in histories.items():
        runs = [
            (state, [time for time, _ in run])
            for state, run in groupby(history, lambda event: event[1])
        ]
        padded = [(None, None), *runs, (None, [history[-1][0]])]
        for stay_no, (
            (prev_state, _),
            (state, times),
            (next_state, next_times),
        ) in enumerate(zip(padded, runs, padded[2:]), 1):
            expected.append(
                (
                    key,
                    stay_no,
                    state,
                    times[0],
                    times[-1],
                    next_times[0],
                    len(times),
                    prev_state,
                    next_state,
                )
            )
    assert_rows_equal(
        compute_stays(
            table, ["key"], "time", "value", time_slice_expr(width), weight=lit(1)
        ),
        expected,
    )
    assert_rows_equal(
        compute_stays(table, ["key"], "time", "value", time_slice_expr(width)),
        [(*row[:6], *row[7:]) for row in expected],
    )


@pytest.mark.parametrize("width", [None, 1_000_000])
def test_compute_stays_with_large_slices(spark, width):
    alternating_df = spark.range(300_000).selectExpr(
        "'only' AS key", "id AS time", "id DIV 3 % 2 AS value"
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        stays_df = compute_stays(
            alternating_df,
            ["key"],
            "time",
            "value",
            time_slice_expr(width),
            weight=lit(1),
        )
        valid_df = stays_df.filter(
            "started_at = 3 * (stay_no - 1) AND ended_at = least(3 * stay_no, 299999) AND weight = 3"
        )
        assert valid_df.count() == 100_000


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_compacting_unchanged_slices_to_turning_points_preserves_stays(
    spark, table, width
):
    late_events_df = spark.createDataFrame(
        [("hot", 40, "new"), ("a", -3, "x")], table.schema
    )
    is_changed = time_slice_expr(width).isin(40 // width, -3 // width)
    compacted_df = turning_points(
        table.filter(~is_changed), ["key"], "time", "value", time_slice_expr(width)
    )
    incremental_df, full_recompute_df = (
        compute_stays(events.union(late_events_df), ["key"], "time", "value").drop(
            "last_seen_at"
        )
        for events in (compacted_df.union(table.filter(is_changed)), table)
    )
    assert_rows_equal(incremental_df, collect_sorted_rows(full_recompute_df))


@pytest.mark.parametrize("time_type, hours", [("timestamp_ntz", 3), ("timestamp", 2)])
def test_state_durations_accept_any_column_names_and_both_timestamp_types(
    spark, time_type, hours
):
    rows = [
        ("pump", "2024-03-10 01:00:00", 1),
        ("pump", "2024-03-10 04:00:00.000005", 0),
        (None, "2024-03-10", 1),
    ]
    events_df = spark.createDataFrame(rows, "state string, at string, entity int")
    events_df = events_df.withColumn("at", col("at").cast(time_type))
    durations_df = compute_state_durations(
        events_df, entity="state", time="at", state="entity"
    )
    expected = [("pump", 1, hours * 3_600_000_000 + 5), ("pump", 0, 0)]
    assert_rows_equal(durations_df.select("state", "entity", "total_micros"), expected)


@pytest.mark.parametrize(
    "times",
    [(0, 86_400, None), (0.5, 86_400.5, None), ("2020-01-01", "2020-01-02", "soon")],
)
def test_state_durations_accept_epoch_seconds_and_strings(spark, times):
    events_df = spark.createDataFrame(
        [("pump", time, "on") for time in times], ["machine", "time", "status"]
    )
    assert_rows_equal(
        compute_state_durations(events_df, "machine", "time", "status").select(
            "total_micros"
        ),
        [(86_400_000_000,)],
    )


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_running_sum(table, histories, width, as_if_large):
    expected = [
        (key, *event, total)
        for key, history in histories.items()
        for event, total in zip(history, accumulate(time for time, _ in history))
    ]
    assert_rows_equal(
        running_sum(
            table,
            ["key"],
            ["time", "value"],
            col("time"),
            "total",
            time_slice_expr(width),
        ),
        expected,
    )


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_as_of_join(spark, table, histories, width, as_if_large):
    left_rows = [
        (key, time)
        for key in ("hot", "hot", "a", "lone", "new")
        for time in range(-160, 200, 9)
    ]
    expected = [
        (
            key,
            time,
            max(
                (event for event in histories.get(key, []) if event[0] <= time),
                default=(0, None),
            )[1],
        )
        for key, time in left_rows
    ]
    left_df = spark.createDataFrame(
        [*left_rows, (None, 5), ("a", None)], "key string, time long"
    )
    joined_df = as_of_join(
        left_df, table, ["key"], "time", "value", time_slice_expr(width)
    )
    assert_rows_equal(joined_df, [*expected, (None, 5, None), ("a", None, None)])


def test_rows_are_sorted_and_numbered_per_key(table, histories):
    keys = sorted(histories, key=lambda key: key or "")
    expected = [
        (key, *event, row_number)
        for key in keys
        for row_number, event in enumerate(histories[key], 1)
    ]
    assert (
        as_tuples(
            SortedRows(table, ["time", "value"], keys=["key"]).numbered("n").toArrow()
        )
        == expected
    )


def test_duplicate_rows_get_consecutive_row_numbers_across_partitions(table, events):
    expected = [
        (value, row_number)
        for row_number, value in enumerate(sorted(value for *_, value in events), 1)
    ]
    assert (
        as_tuples(SortedRows(table.select("value"), ["value"]).numbered("n").toArrow())
        == expected
    )


def test_collect_sorted_lists(table, histories, as_if_large):
    expected = [
        (key, [{"time": t, "value": v} for t, v in history])
        for key, history in histories.items()
    ]
    assert_rows_equal(
        collect_sorted_lists(table, ["key"], ["time", "value"], "history"), expected
    )


def test_top_k_as_lists(table, histories):
    actual_df = collect_ranked_lists(
        top_k(table, ["key"], [desc("time")], 3), ["key"], col("time"), "latest"
    )
    assert_rows_equal(
        actual_df,
        [
            (key, [time for time, _ in history[::-1][:3]])
            for key, history in histories.items()
        ],
    )


@pytest.mark.parametrize("bin_width", [1, 16, 2**18])
def test_exact_median(table, histories, bin_width):
    expected = [
        (key, float(statistics.median(time for time, _ in history)))
        for key, history in histories.items()
    ]
    assert_rows_equal(
        exact_median(table, ["key"], "time", "median", bin_width), expected
    )


def test_gap_equal_to_timeout_keeps_session_open(spark):
    clicks_df = spark.createDataFrame(
        [(1, t) for t in (9, 19, 19, 30, 31, 41, 60)] + [(2, 25)], "user int, time long"
    )
    sessions_df = merge_spans(
        build_activity_spans(clicks_df, "user", "time", 10), "user", 10
    )
    assert_rows_equal(
        sessions_df, [(1, 9, 19, 3), (1, 30, 41, 3), (1, 60, 60, 1), (2, 25, 25, 1)]
    )


def test_monthly_presence_counts_intermediate_months_in_full(spark):
    rows = [
        ("A", "ann", datetime(2019, 12, 31), datetime(2020, 4, 1)),
        ("A", "bo", datetime(2020, 1, 1), datetime(2020, 1, 2)),
        ("A", "bo", datetime(2020, 1, 5), datetime(2020, 1, 7)),
        ("A", "cy", datetime(2020, 7, 5), datetime(2020, 7, 5)),
    ]
    intervals_df = spark.createDataFrame(
        rows, "place string, who string, came timestamp_ntz, went timestamp_ntz"
    )
    monthly_totals = [
        (date(2019, 12, 1), 1, 1),
        (date(2020, 1, 1), 2, 34),
        (date(2020, 2, 1), 1, 29),
        (date(2020, 3, 1), 1, 31),
    ]
    expected = [
        ("A", month, member_count, days * 86_400)
        for month, member_count, days in monthly_totals
    ]
    assert_rows_equal(
        monthly_presence(intervals_df, "place", "who", "came", "went"), expected
    )
