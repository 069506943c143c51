"""Incremental and stream jobs lose nothing and count nothing twice, wherever they are stopped."""

from contextlib import contextmanager
from datetime import timedelta

import pytest

from stayreel.plans.incremental import sql as incremental_sql
from stayreel.plans.incremental.photos import CurrentPhotos
from stayreel.plans.incremental.ratings import IncrementalGenreMeans
from stayreel.plans.incremental.visits import CurrentVisitStats
from stayreel.plans.travel.locating import located_photos
from stayreel.plans.travel.visits import find_visits
from stayreel.sources import files
from stayreel.sources.dataset import load_table, load_photos_and_places
from stayreel.streaming import sql as streaming_sql
from stayreel.streaming.photos import CurrentCountries, DailyPhotoCounts, PhotoIngestion
from stayreel.streaming.ratings import (
    GenreLeaderboard,
    GenreMeans,
    RatingSessions,
    TrendingMovies,
)
from stayreel.streaming.replay import replay
from stayreel.streaming.visits import FinalizedVisits, IncrementalVisits
from tests.support import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.test_visits import day_to_datetime, create_photos_df


@contextmanager
def stopped_at(folder: str, *, finished: bool = False):
    """Stop the job in the block when it has written this batch folder, before or after marking it finished."""
    touch = files.touch

    def stop(spark, path):
        is_target = f"/{folder}/" in path
        if finished or not is_target:
            touch(spark, path)
        if is_target:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(files, "touch", stop)
        yield


@pytest.mark.parametrize(
    "job, static, table, stops, sql",
    [
        (
            CurrentPhotos,
            None,
            "photos",
            ["photos/batch_2"],
            incremental_sql.CURRENT_PHOTOS,
        ),
        (
            CurrentVisitStats,
            "places",
            "photos",
            ["sightings/batch_2", "turning_points/batch_2", "statistics/batch_2"],
            incremental_sql.CURRENT_VISIT_STATS,
        ),
        (
            IncrementalGenreMeans,
            "movies",
            "ratings",
            ["current_ratings/batch_2", "counts/batch_2", "means/batch_2"],
            incremental_sql.REVISED_GENRE_MEANS,
        ),
    ],
    ids=["photos", "visit_stats", "genre_means"],
)
def test_deliveries_resume_with_the_first_unfinished_one(
    spark, awkward, tmp_path, job, static, table, stops, sql
):
    def restarted():
        return job(
            load_table(spark, awkward, static) if static else spark, str(tmp_path)
        )

    deliveries = load_table(spark, awkward, table)
    for stop in stops:
        with stopped_at(stop):
            restarted().catch_up(deliveries)
        assert restarted().table.latest_batch() == 1
    first_batch = sorted(tmp_path.glob("*/*_1/*"))

    restarted().catch_up(deliveries)
    everything = sorted(tmp_path.rglob("*"))
    restarted().apply(deliveries.filter("batch_no = 5"), 5)
    assert sorted(tmp_path.glob("*/*_1/*")) == first_batch
    assert sorted(tmp_path.rglob("*")) == everything
    assert_matches_sql(restarted().result(), sql, awkward)


@pytest.mark.parametrize(
    "job, static, table, stop, sql",
    [
        (DailyPhotoCounts, "places", "photos", "batch_1", streaming_sql.DAILY_PHOTOS),
        (
            CurrentCountries,
            "places",
            "photos",
            "batch_1",
            streaming_sql.CURRENT_COUNTRIES,
        ),
        (GenreLeaderboard, "movies", "ratings", "batch_1", streaming_sql.GENRE_LEADERS),
        (GenreMeans, "movies", "ratings", "batch_1", streaming_sql.GENRE_MEANS),
        (RatingSessions, None, "ratings", "batch_1", streaming_sql.RATING_SESSIONS),
        (TrendingMovies, None, "ratings", "batch_1", streaming_sql.TRENDING_MOVIES),
        (
            IncrementalVisits,
            "places",
            "photos",
            "visits/batch_1",
            streaming_sql.REVISED_VISITS,
        ),
    ],
    ids=[
        "daily_photos",
        "current_countries",
        "genre_leaders",
        "genre_means",
        "sessions",
        "trending",
        "visits",
    ],
)
def test_a_stream_resumes_on_either_side_of_a_commit(
    spark, awkward, tmp_path, job, static, table, stop, sql
):
    deliveries = load_table(spark, awkward, table)
    inbox = str(tmp_path / "inbox")
    # Latest first, so that nearly every row is late.
    for batch_no in (5, 2, 1):
        deliveries.filter(f"batch_no = {batch_no}").coalesce(1).write.mode(
            "append"
        ).parquet(inbox)

    def resumed():
        running = job(
            load_table(spark, awkward, static) if static else spark,
            str(tmp_path / "job"),
        )
        stream = (
            spark.readStream.schema(deliveries.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(inbox)
        )
        running.follow(stream, availableNow=True).awaitTermination()
        return running

    for finished in (False, True):
        with stopped_at(stop, finished=finished):
            resumed()
    assert_matches_sql(resumed().result(), sql, awkward)


def test_the_intake_picks_up_files_while_it_runs_and_after_a_restart(spark, tmp_path):
    folder = tmp_path / "inbox" / "d01"
    folder.mkdir(parents=True)
    intake = PhotoIngestion(spark, str(tmp_path / "out"))
    for count in (1, 2):
        queries = intake.follow(str(tmp_path / "inbox"))
        # Made-up lines: a good one, an undated one and a broken one.
        (tmp_path / "next.txt").write_text(
            "1\tann\t\t2020-1-1 0:0:0\tp\t1\n2\tann\t\tsoon\tp\t1\nbroken\n"
        )
        (tmp_path / "next.txt").rename(folder / f"{count}.txt")
        for query in queries:
            query.processAllAvailable()
            query.stop()
        assert_rows_equal(intake.tally(), [("d01", 2 * count, count, count)])
    assert_rows_equal(
        intake.stored("rejected").select("line", "reason"),
        [("broken", "field_count")] * 2,
    )


def test_a_late_photo_splits_a_visit_and_leaves_other_owners_alone(spark, tmp_path):
    places = spark.createDataFrame(
        [(name, name) for name in "ABC"], "place_id string, place_name string"
    )
    job = IncrementalVisits(places, str(tmp_path))
    job.apply(
        create_photos_df(
            spark, {"ann": "A@0 B@2 A@4 A@4.01 A@4.03 A@4.04", "bo": "A@0"}
        ),
        1,
    )
    job.apply(create_photos_df(spark, {"ann": "C@4.02"}), 2)
    earlier = [
        (1, "A", day_to_datetime(0), day_to_datetime(2)),
        (2, "B", day_to_datetime(2), day_to_datetime(4)),
    ]
    revised = [
        (3, "A", day_to_datetime(4), day_to_datetime(4.02)),
        (4, "C", day_to_datetime(4.02), day_to_datetime(4.03)),
        (5, "A", day_to_datetime(4.03), day_to_datetime(4.04)),
    ]
    assert_rows_equal(job.table.written_by(2).drop("owner"), revised)

    job.apply(create_photos_df(spark, {"ann": "B@2"}), 3)
    assert_rows_equal(job.table.written_by(3), [])
    assert_rows_equal(
        job.result().drop("owner"),
        [*earlier, *revised, (1, "A", day_to_datetime(0), day_to_datetime(0))],
    )


def test_a_late_rating_rewrites_only_the_sessions_that_it_joins(spark, tmp_path):
    def ratings(*times):
        return spark.createDataFrame(
            [(1, time) for time in times], "user_id bigint, rated_at bigint"
        )

    season = 120 * 86_400
    marathon = range(3 * season - 900, 5 * season, 1_800)
    job = RatingSessions(spark, str(tmp_path))
    job.apply(ratings(5, season - 1_000, season + 2_000, *marathon), 1)
    job.apply(ratings(season + 500, marathon[-1] + 1), 2)
    joined = [
        (1, season - 1_000, season + 2_000, 3),
        (1, marathon[0], marathon[-1] + 1, len(marathon) + 1),
    ]
    assert_rows_equal(
        job.table.written_by(2).filter("events > 0").drop("season"), joined
    )
    assert_rows_equal(job.result(), [(1, 5, 5, 1), *joined])


def test_a_delivery_out_of_order_is_refused_and_not_dropped(spark, awkward, tmp_path):
    job = CurrentPhotos(spark, str(tmp_path))
    deliveries = load_table(spark, awkward, "photos")
    job.catch_up(deliveries.filter("batch_no != 2"))
    with pytest.raises(ValueError, match="delivery 2 is new"):
        job.catch_up(deliveries)
    with stopped_at("photos/batch_6"):
        job.apply(deliveries, 6)
    with pytest.raises(ValueError, match="delivery 6 was interrupted"):
        job.apply(deliveries, 7)


def test_a_batch_of_one_wrong_clock_costs_no_other_owner_a_photo(spark, tmp_path):
    job = FinalizedVisits(
        spark.createDataFrame([("A", "A")], "place_id string, place_name string"),
        str(tmp_path),
    )
    owners = [f"owner{number}" for number in range(20)]
    job.apply(create_photos_df(spark, dict.fromkeys(owners, "A@0")), 1)
    job.apply(create_photos_df(spark, {"wrong_clock": "A@700 A@3300"}), 2)
    job.apply(create_photos_df(spark, dict.fromkeys(owners[:10], "A@1")), 3)
    waiting = job.clock.read().first().horizon
    job.apply(create_photos_df(spark, dict.fromkeys(owners[10:], "A@1")), 4)
    assert job.clock.read().first().horizon == waiting + 86_400
    assert_rows_equal(
        job.set_aside.read().select("photo_id", "reason"), [("A@3300", "in_future")]
    )


def test_a_visit_is_closed_once_no_admitted_photo_can_change_it(spark, tmp_path):
    places = spark.createDataFrame(
        [(name, name) for name in "ABC"], "place_id string, place_name string"
    )
    job = FinalizedVisits(places, str(tmp_path), lateness=timedelta(days=10), quorum=1)

    others = {"bo": "A@20", "wrong_clock": "A@3000", "prophet": "A@99000"}
    job.apply(create_photos_df(spark, {"ann": "A@0 B@20 B@21", **others}), 1)
    assert_rows_equal(job.result(), [])

    late = create_photos_df(spark, {"ann": "C@5 C@15 B@40 B@41 A@42"})
    for stop in ("open/batch_2", "held/batch_2"):
        with stopped_at(stop):
            job.apply(late, 2)
    job.apply(late, 2)
    job.apply(late.limit(0), 3)
    assert_rows_equal(
        job.result().drop("seconds"),
        [
            ("ann", "A", day_to_datetime(0), day_to_datetime(15)),
            ("ann", "C", day_to_datetime(15), day_to_datetime(20)),
        ],
    )
    assert_rows_equal(
        job.set_aside.read().select("photo_id", "reason"),
        [("C@5", "too_late"), ("A@99000", "in_future")],
    )
    assert_rows_equal(
        job.open.read(),
        [("ann", day_to_datetime(20), "B"), ("bo", day_to_datetime(20), "A")],
    )
    held = job.table.read().filter("owner = 'ann'").select("taken_at")
    assert_rows_equal(held, [(day_to_datetime(number),) for number in (40, 41, 42)])


def test_closed_visits_are_those_of_a_batch_run_over_the_admitted_photos(
    spark, sample, tmp_path
):
    photos, places = load_photos_and_places(spark, sample)
    job = FinalizedVisits(places, str(tmp_path))
    closed = replay(job, photos)

    located = located_photos(photos, places, "photo_id").drop("entries")
    visits = find_visits(located.exceptAll(job.set_aside.read().drop("reason")))
    final = visits.filter(
        f"next_country IS NOT NULL AND unix_timestamp(ended_at) < {job.clock.read().first().horizon}"
    )
    assert_rows_equal(closed, collect_sorted_rows(final.select(*closed.columns)))
    assert closed.count() > 1_000
    assert 0 < job.set_aside.read().count() < 0.05 * located.count()
