"""Tests for the CLI commands that update results incrementally, resuming from the previous run's state."""

import os

import pytest

from stayreel.plans.incremental.sql import CURRENT_PHOTOS
from stayreel.sources.dataset import load_table
from stayreel.streaming.sql import GENRE_LEADERS
from stayreel.upkeep import take_in_photos
from tests.support import assert_matches_sql, assert_rows_equal, run, write

CATCH_UP = ("catch-up", "--deliveries")
FOLLOW = ("follow", "--inbox")


def test_catch_up_processes_only_new_batches(spark, awkward, tmp_path):
    job_args = "--result", "current-photos", "--state", tmp_path / "state"
    for batch_filter in ("batch_no < 5", "batch_no = 5"):
        load_table(spark, awkward, "photos").filter(batch_filter).write.mode(
            "append"
        ).parquet(str(tmp_path / "deliveries"))
        run("catch-up", *job_args, "--deliveries", tmp_path / "deliveries")
    run("publish", *job_args, "--output", tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), CURRENT_PHOTOS, awkward
    )


def test_follow_processes_each_file_exactly_once(spark, awkward, tmp_path):
    job_args = (
        "--result",
        "top-movies",
        "--state",
        tmp_path / "state",
        "--lookup",
        f"{awkward}/movies.parquet",
    )
    for batch_filter in ("batch_no = 5", "batch_no < 5", "false"):
        load_table(spark, awkward, "ratings").filter(batch_filter).write.mode(
            "append"
        ).parquet(str(tmp_path / "inbox"))
        run("follow", *job_args, "--inbox", tmp_path / "inbox")
    run("publish", *job_args, "--output", tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), GENRE_LEADERS, awkward
    )


def test_photo_ingestion_prints_record_counts(spark, tmp_path, capsys):
    # Synthetic records: one with an invalid date and two malformed.
    write(tmp_path / "inbox" / "monday" / "0.txt", "1\tann\t\tsoon\tp\t1", "broken", "")
    run("take-in-photos", "--inbox", tmp_path / "inbox", "--state", tmp_path / "state")
    assert "|monday|1|2|1|" in capsys.readouterr().out.replace(" ", "")


def test_new_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")
    write(input_dir / "fresh" / "0.txt", "a made-up line")
    take_in_photos(spark, str(input_dir), state_dir)
    os.utime(write(input_dir / "restored" / "0.txt", "a made-up line"), (0, 10**9))
    assert_rows_equal(
        take_in_photos(spark, str(input_dir), state_dir),
        [("fresh", 0, 1, 0), ("restored", 0, 1, 0)],
    )


@pytest.mark.parametrize(
    "result, complaint",
    [("visit-stats", "places table"), ("top-movies", "only follow")],
)
def test_invalid_arguments_raise_descriptive_error(spark, tmp_path, result, complaint):
    with pytest.raises(ValueError, match=complaint):
        run(
            "catch-up",
            "--result",
            result,
            "--state",
            tmp_path,
            "--deliveries",
            tmp_path,
        )


@pytest.mark.parametrize("first, second", [(CATCH_UP, FOLLOW), (FOLLOW, CATCH_UP)])
def test_batch_and_streaming_runs_cannot_share_state_dir(
    spark, awkward, tmp_path, first, second
):
    load_table(spark, awkward, "ratings").write.parquet(str(tmp_path / "in"))
    job_args = (
        tmp_path / "in",
        "--result",
        "rating-sessions",
        "--state",
        tmp_path / "state",
    )
    run(*first, *job_args)
    with pytest.raises(ValueError, match="stream"):
        run(*second, *job_args)


def test_missing_state_dir_raises_instead_of_publishing_empty_result(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(
            "publish",
            "--result",
            "rating-sessions",
            "--state",
            tmp_path / "typo",
            "--output",
            tmp_path / "out",
        )
