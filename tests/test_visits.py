"""Tests for visit detection on small, hand-checkable photo histories. ``A@4`` denotes a photo taken in A on day 4."""

from datetime import datetime, timedelta

import pytest

from stayreel.plans.travel.locating import forward_fill_countries, located_photos
from stayreel.plans.travel.owners import find_trips
from stayreel.plans.travel.visits import (
    find_visits,
    build_owner_summaries,
    format_report_lines,
    visit_stats,
    remove_blips,
)
from tests.support import assert_rows_equal, collect_sorted_rows

START_TIME = datetime(2010, 3, 13)

REPORT_CASES = {
    "one_photo": ("A@0", "A(1,0.0,0.0,0.0,0.0)"),
    "never_moves": ("A@0 A@2 A@500", "A(1,500.0,500.0,500.0,500.0)"),
    "moves_on_the_last_photo": (
        "A@0 B@3",
        "A(1,3.0,3.0,3.0,3.0), B(1,0.0,0.0,0.0,0.0)",
    ),
    "returns": ("A@0 A@1 B@4 A@6 A@7", "A(2,4.0,1.0,2.5,5.0), B(1,2.0,2.0,2.0,2.0)"),
    "is_delivered_three_times": (
        "A@0 A@1 B@4 A@6 A@7 " * 3,
        "A(2,4.0,1.0,2.5,5.0), B(1,2.0,2.0,2.0,2.0)",
    ),
    "equal_times_go_by_country": (
        "B@0 B@2 A@2 B@5",
        "B(2,3.0,2.0,2.5,5.0), A(1,0.0,0.0,0.0,0.0)",
    ),
    "unknown_place_splits_nothing": ("A@0 ?@1 A@2", "A(1,2.0,2.0,2.0,2.0)"),
    "bad_date_splits_nothing": ("A@0 B@null A@2", "A(1,2.0,2.0,2.0,2.0)"),
    "tie_is_rounded_up": ("A@0 A@0.15", "A(1,0.2,0.2,0.2,0.2)"),
    "rounding_comes_last": (
        "A@0 B@1.06 A@2 B@3.06",
        "A(2,1.1,1.1,1.1,2.1), B(2,0.9,0.0,0.5,0.9)",
    ),
}


def day_to_datetime(day: float) -> datetime:
    return START_TIME + timedelta(seconds=round(day * 86_400))


def create_photos_df(spark, histories: dict[str, str]):
    rows = [
        (
            photo_id,
            owner,
            place_id,
            day if day == "null" else str(day_to_datetime(float(day))),
        )
        for owner, history in histories.items()
        for photo_id in history.split()
        for place_id, day in [photo_id.split("@")]
    ]
    return spark.createDataFrame(
        rows, "photo_id string, owner string, place_id string, date_taken string"
    )


@pytest.fixture(scope="module")
def places(spark):
    return spark.createDataFrame(
        [(name, f"Town, {name}") for name in "ABC"],
        "place_id string, place_name string",
    )


@pytest.fixture(scope="module")
def reports(spark, places):
    photos = create_photos_df(
        spark, {owner: history for owner, (history, _) in REPORT_CASES.items()}
    )
    lines = collect_sorted_rows(
        format_report_lines(visit_stats(find_visits(located_photos(photos, places))))
    )
    return dict(line.split(" ", 1) for (line,) in lines)


@pytest.mark.parametrize("owner", REPORT_CASES)
def test_report_line(reports, owner):
    assert reports[owner] == REPORT_CASES[owner][1]


def test_owner_without_valid_dates_gets_empty_summary(spark, places):
    photos = create_photos_df(spark, {"ann": "A@null", "bo": "B@null A@1", "cy": "?@1"})
    summaries = dict(collect_sorted_rows(build_owner_summaries(photos, places)))
    assert {
        owner: [entry["country"] for entry in entries]
        for owner, entries in summaries.items()
    } == {
        "ann": [],
        "bo": ["A"],
    }


def test_remove_blips_merges_visits_split_by_short_interruption(spark, places):
    photos = create_photos_df(spark, {"ann": "A@0 B@1 A@1.01 B@2 C@2.01 C@9"})
    visits = remove_blips(find_visits(located_photos(photos, places))).select(
        "country", "started_at", "ended_at"
    )
    assert_rows_equal(
        visits,
        [
            ("A", day_to_datetime(0), day_to_datetime(2)),
            ("B", day_to_datetime(2), day_to_datetime(2.01)),
            ("C", day_to_datetime(2.01), day_to_datetime(9)),
        ],
    )


def test_trips_group_consecutive_visits_outside_home_country(spark, places):
    photos = create_photos_df(
        spark, {"ann": "C@0 A@1 B@100 C@110 B@120 A@121 C@200 C@202"}
    )
    visits = find_visits(located_photos(photos, places))
    assert_rows_equal(
        find_trips(visits),
        [
            ("ann", 1, day_to_datetime(0), 86_400, "C", True),
            ("ann", 2, day_to_datetime(100), 21 * 86_400, "B > C > B", True),
            ("ann", 3, day_to_datetime(200), 2 * 86_400, "C", False),
        ],
    )


def test_unmatched_photo_is_forward_filled_with_last_known_country(spark, places):
    photos = create_photos_df(
        spark, {"ann": "?@0 B@1 A@1 ?@1 ?@300 ?@300 C@301", "bo": "?@5"}
    )
    filled_photos = forward_fill_countries(photos, places).select("photo_id", "country")
    assert_rows_equal(
        filled_photos,
        [("?@0", None), ("?@1", "B"), ("?@300", "B"), ("?@300", "B"), ("?@5", None)],
    )
