"""Query entry points that run the travel jobs on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from stayreel.operators.stays import compute_state_durations
from stayreel.plans.travel import (
    catalog_jobs,
    companions,
    countries,
    exports,
    file_jobs,
    locating,
    owners,
    visits,
)
from stayreel.plans.travel.timeline_text import (
    count_timeline_lines,
    write_timeline_text,
)
from stayreel.sources import files
from stayreel.sources.archive import restore_text_files
from stayreel.sources.catalog import create_unique_database
from stayreel.sources.dataset import load_table, load_photos_and_places, register_table
from stayreel.sources.workspace import new_scratch_path


def _load_located_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return locating.located_photos(*load_photos_and_places(spark, data_dir))


def _load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.find_visits(_load_located_photos(spark, data_dir))


def country_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit counts and durations per owner and country from the photo and place text files."""
    input_paths = restore_text_files(
        spark, data_dir, "photo_lines"
    ), restore_text_files(spark, data_dir, "place_lines")
    records = file_jobs.write_country_visits(
        spark, *input_paths, new_scratch_path(spark, "country_visits")
    )
    return records.select("owner", inline("countries"))


def country_visits_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit statistics separately for each input photo folder."""
    folders = files.matching(
        spark,
        restore_text_files(spark, data_dir, "photo_lines", by=["folder"]),
        "folder=*",
    )
    place_path = restore_text_files(spark, data_dir, "place_lines")
    output = new_scratch_path(spark, "country_visits_per_folder")
    records = file_jobs.write_country_visits_per_folder(
        spark, folders, place_path, output
    )
    return records.select("folder", "owner", inline("countries"))


def user_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each owner's numbered timeline of unvalidated dates and countries from the text files."""
    input_paths = restore_text_files(
        spark, data_dir, "photo_lines"
    ), restore_text_files(spark, data_dir, "place_lines")
    return file_jobs.write_timelines(
        spark, *input_paths, new_scratch_path(spark, "timelines")
    )


def export_timeline_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six stages of the timeline job as text, then read them back and count the lines."""
    output = new_scratch_path(spark, "timeline_text")
    write_timeline_text(
        spark,
        restore_text_files(spark, data_dir, "photo_lines"),
        restore_text_files(spark, data_dir, "place_lines"),
        output,
    )
    return count_timeline_lines(spark, output)


def visit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one text line of visit statistics per owner using catalog tables and views."""
    photo_folder = restore_text_files(spark, data_dir, "photo_lines")
    places = load_table(spark, data_dir, "places")
    return catalog_jobs.publish_visit_report(
        create_unique_database(spark, "visit_report"), photo_folder, places
    )


def visited_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first-visit views and return the first five (owner, country) pairs."""
    database = create_unique_database(spark, "first_visits")
    tables = register_table(database, data_dir, "photos"), register_table(
        database, data_dir, "places"
    )
    return catalog_jobs.preview_first_visits(
        catalog_jobs.publish_first_visits(database, *tables)
    )


def place_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the place-to-country lookup as a tab-delimited table."""
    return catalog_jobs.publish_place_lookup(
        create_unique_database(spark, "place_lookup"),
        load_table(spark, data_dir, "places"),
    )


def photos_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all located photos globally sorted by time, with row numbers."""
    return exports.export_by_date(
        _load_located_photos(spark, data_dir), new_scratch_path(spark, "photos_by_date")
    )


def photos_clustered_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export located photos clustered by owner, and index each owner's first and last photo."""
    return exports.export_by_owner(
        _load_located_photos(spark, data_dir),
        new_scratch_path(spark, "photos_by_owner"),
    )


def first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest photo timestamp and the photo count per owner and country."""
    return visits.get_first_photo_per_country(*load_photos_and_places(spark, data_dir))


def visit_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per visit with its sequence number, start, end, duration and photo count."""
    columns = (
        "owner",
        "visit_no",
        "country",
        "started_at",
        "ended_at",
        "seconds",
        "photos",
    )
    return visits.find_visits(
        _load_located_photos(spark, data_dir), count_photos=True
    ).select(*columns)


def visit_summary_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record of visit statistics per owner, with countries ordered by first visit."""
    return visits.build_owner_summaries(*load_photos_and_places(spark, data_dir))


def visit_stats_without_blips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit statistics, excluding spurious visits of under an hour caused by incorrect geotags."""
    return visits.visit_stats(visits.remove_blips(_load_visits(spark, data_dir))).drop(
        "first_visit_at"
    )


def country_stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visitors, returning visitors and stay durations per country."""
    return countries.summarize_stays(_load_visits(spark, data_dir))


def stay_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves of visit duration per country, accounting for right-censored visits."""
    return countries.estimate_survival_curves(_load_visits(spark, data_dir))


def country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves per origin and destination country."""
    return countries.compute_country_flows(_load_visits(spark, data_dir))


def top_visitors_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five owners per country by total stay duration."""
    return countries.rank_top_visitors(_load_visits(spark, data_dir))


def country_monthly_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of owners present and the time spent per country and calendar month."""
    return countries.compute_monthly_presence(_load_visits(spark, data_dir))


def approx_country_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per country, by year and overall."""
    return countries.estimate_distinct_visitors(_load_located_photos(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of stay duration per country."""
    return countries.estimate_stay_quantiles(_load_visits(spark, data_dir))


def frequent_country_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of visited countries, with a minimum support of five owners and 1% of all owners."""
    return countries.find_frequent_country_sets(_load_located_photos(spark, data_dir))


def owner_travel_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's inferred home country and time spent abroad."""
    return owners.build_travel_profiles(_load_visits(spark, data_dir))


def trips_abroad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's trips abroad, with their routes."""
    return owners.find_trips(_load_visits(spark, data_dir))


def impossible_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausibly fast moves, which indicate incorrect geotags or timestamps."""
    return owners.find_impossible_moves(*load_photos_and_places(spark, data_dir))


def locate_unplaced_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the country of photos without a usable place from their owner's last known country."""
    return locating.forward_fill_countries(*load_photos_and_places(spark, data_dir))


def travel_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of owners who were at the same place on at least three days."""
    return companions.find_companion_pairs(load_table(spark, data_dir, "photos"))


def companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners into connected components of the travel companion graph."""
    return companions.group_companions(load_table(spark, data_dir, "photos"))


def event_state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit statistics for an event log: stay counts and durations per user and state."""
    return compute_state_durations(
        load_table(spark, data_dir, "events"),
        entity="user_id",
        time="ts",
        state="event_type",
    )
