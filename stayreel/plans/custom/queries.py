"""Entry points that run the user-defined function and script jobs on a dataset directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stayreel.operators.user_code import (
    aggregate_by_key,
    flat_map_rows,
    map_sorted_groups,
    map_rows,
)
from stayreel.plans.custom.file_jobs import (
    compute_durations_with_script,
    write_scripted_visits,
)
from stayreel.plans.custom.functions import (
    RATING_SUMMARY,
    cut_albums,
    list_tags,
    split_title,
)
from stayreel.plans.movies.catalogue import filter_finite_ratings
from stayreel.plans.travel.locating import filter_dated_photos
from stayreel.sources.archive import restore_text_files
from stayreel.sources.dataset import load_table, load_photos_and_places
from stayreel.sources.workspace import new_scratch_path


def custom_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every title into name and year with a Python function, flagging titles that fail to parse."""
    movies = load_table(spark, data_dir, "movies").select("movie_id", "title")
    return map_rows(
        movies, split_title, "name string, release_year int", keep=["movie_id"]
    ).drop("error")


def custom_row_expander(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each photo's tags into one row per tag with a Python function."""
    photos = load_table(spark, data_dir, "photos").select("photo_id", "tags")
    return flat_map_rows(photos, list_tags, "tag_no int, tag string", keep=["photo_id"])


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and mode of each movie's ratings with a mergeable Python aggregate."""
    ratings = filter_finite_ratings(load_table(spark, data_dir, "ratings")).select(
        "movie_id", "rating"
    )
    return aggregate_by_key(ratings, ["movie_id"], RATING_SUMMARY)


def custom_history_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each owner's photos into one-day albums with a Python function that reads them in time order."""
    # Pre-aggregate by timestamp so even high-volume owners have at most one row per second.
    photos = filter_dated_photos(load_table(spark, data_dir, "photos"))
    photo_counts = photos.groupBy("owner", "taken_at").agg(count("*").alias("photos"))
    output_ddl = "album_no bigint, opened_at timestamp_ntz, closed_at timestamp_ntz, photos bigint"
    return map_sorted_groups(
        photo_counts, ["owner"], ["taken_at"], cut_albums, output_ddl
    )


def script_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit durations in days by piping each owner's sorted photos through a standalone script."""
    with _example_script_uri("visit_lengths.py") as script:
        return compute_durations_with_script(
            *load_photos_and_places(spark, data_dir), script
        )


def script_visit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visit statistics report from text files, using a script that ends each visit at its last photo."""
    input_paths = restore_text_files(
        spark, data_dir, "photo_lines"
    ), restore_text_files(spark, data_dir, "place_lines")
    with _example_script_uri("run_lengths.py") as script:
        return write_scripted_visits(
            spark, *input_paths, script, new_scratch_path(spark, "scripted_visits")
        )


@contextmanager
def _example_script_uri(name: str) -> Iterator[str]:
    with resources.as_file(resources.files(__package__) / name) as script_path:
        yield f"file://{script_path.resolve()}"
