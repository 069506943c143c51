"""Command-line interface: ``python -m stayreel <command>``. Each command wraps a single library call."""

from __future__ import annotations

import argparse
import functools
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stayreel import upkeep
from stayreel.plans.custom import queries as custom
from stayreel.plans.custom.file_jobs import write_scripted_visits
from stayreel.plans.incremental import queries as incremental
from stayreel.plans.incremental.editions import update_gazetteer
from stayreel.plans.ingest import loading, quarantine
from stayreel.plans.ingest import queries as ingest
from stayreel.plans.learning import queries as learning
from stayreel.plans.movies import file_jobs as movie_files
from stayreel.plans.movies import queries as movies
from stayreel.plans.places import queries as places
from stayreel.plans.travel import catalog_jobs
from stayreel.plans.travel import file_jobs as travel_files
from stayreel.plans.travel import queries as travel
from stayreel.plans.travel.locating import COUNTRY_SOURCES
from stayreel.plans.travel.timeline_text import write_timeline_text
from stayreel.session import build_session
from stayreel.sources.catalog import Database
from stayreel.sources.sinks import write_table
from stayreel.sources.text_files import Paths
from stayreel.streaming import queries as streaming


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that can run on a dataset directory, keyed by name."""
    return {
        name: query
        for module in (
            travel,
            places,
            movies,
            ingest,
            custom,
            incremental,
            streaming,
            learning,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    """Run a query on a dataset directory and write the result as Parquet or print the first rows."""
    result = get_named_queries()[name](spark, data_dir)
    if output:
        write_table(result, output)
    else:
        result.show(truncate=80)


def _visit_report(
    spark: SparkSession,
    database: str,
    location: str,
    photo_folder: str,
    place_table: str,
) -> None:
    """Populate the catalog table "results" with one row of visit statistics per owner."""
    catalog_jobs.publish_visit_report(
        Database(spark, database, location), photo_folder, spark.table(place_table)
    )


def _first_visits(
    spark: SparkSession,
    database: str,
    location: str,
    photo_table: str,
    place_table: str,
) -> None:
    """Publish the catalog view "first_visits" and print its first (owner, country) pairs."""
    view = catalog_jobs.publish_first_visits(
        Database(spark, database, location), photo_table, place_table
    )
    catalog_jobs.preview_first_visits(view).show(truncate=False)


def _quarantine(
    spark: SparkSession,
    photo_paths: Paths,
    place_path: str,
    movie_paths: Paths,
    rating_paths: Paths,
    output: str,
) -> None:
    """Quarantine the lines that the file jobs drop from the four inputs, each with its rejection reason."""
    paths = dict(
        photo_lines=photo_paths,
        place_lines=place_path,
        movie_lines=movie_paths,
        rating_lines=rating_paths,
    )
    quarantine.quarantine_malformed(spark, paths, output)


def _publish(
    spark: SparkSession, result: str, state: str, lookup_table: str | None, output: str
) -> None:
    """Export an incrementally maintained result as a plain Parquet table. Safe to run while its job is active."""
    job = upkeep.create_job(spark, result, state, lookup_table)
    if job.table.latest_batch() is None:
        raise FileNotFoundError(f"{state} holds no finished batch of {result}")
    write_table(job.result(), output)


def _with_printed_output(job: Callable[..., DataFrame]) -> Callable[..., None]:
    """Wrap a job so that it prints the first rows of its result."""
    return functools.wraps(job)(
        lambda spark, **options: job(spark, **options).show(truncate=80)
    )


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).partition("\n")[0].replace("``", "")


# Maps each command function parameter to its CLI flag and argparse settings.
_OPTIONS = {
    "photo_paths": (
        "--photos",
        dict(nargs="+", required=True, help="photo files, folders or patterns"),
    ),
    "photo_folders": (
        "--photos",
        dict(nargs="+", required=True, help="photo folders, each an input of its own"),
    ),
    "photo_folder": ("--photos", dict(required=True, help="a folder of photo files")),
    "photo_root": (
        "--photos",
        dict(required=True, help="a folder with photo files at any depth"),
    ),
    "photo_data": ("--photos", dict(required=True, help="a Parquet table of photos")),
    "script": (
        "--script",
        dict(
            required=True,
            help="reads owner, country and epoch seconds, and prints days instead",
        ),
    ),
    "cut_seconds": (
        "--cut-every",
        dict(type=int, help="seconds at whose multiples the script's input may be cut"),
    ),
    "place_path": ("--places", dict(required=True, help="the gazetteer file")),
    "movie_paths": (
        "--movies",
        dict(nargs="+", required=True, help="movie files or folders"),
    ),
    "rating_paths": (
        "--ratings",
        dict(nargs="+", required=True, help="rating files or folders"),
    ),
    "paths": (
        "--input",
        dict(nargs="+", required=True, help="text files, folders or patterns"),
    ),
    "kind": ("--kind", dict(required=True, choices=loading.PARSERS)),
    "output": (
        "--output",
        dict(
            required=True,
            help="the folder to write; an earlier output there is replaced",
        ),
    ),
    "country_source": ("--country-from", dict(choices=COUNTRY_SOURCES, default="name")),
    "quoted_titles": (
        "--quoted-titles",
        dict(action="store_true", help="keep quoted titles that hold commas"),
    ),
    "header": (
        "--header",
        dict(action="store_true", help="the files start with a line of column names"),
    ),
    "nested": (
        "--nested",
        dict(action="store_true", help="one line per genre instead of one per movie"),
    ),
    "k": ("--top", dict(type=int, default=5, help="how many movies per genre")),
    "database": (
        "--database",
        dict(required=True, help="the catalog database to publish in"),
    ),
    "location": (
        "--location",
        dict(required=True, help="the folder for that database's tables"),
    ),
    "photo_table": (
        "--photo-table",
        dict(required=True, help="the qualified name of the photo table"),
    ),
    "place_table": (
        "--place-table",
        dict(required=True, help="the qualified name of the place table"),
    ),
    "result": ("--result", dict(required=True, choices=upkeep.JOB_SPECS)),
    "deliveries": (
        "--deliveries",
        dict(required=True, help="a Parquet table of photos or ratings with batch_no"),
    ),
    "inbox": ("--inbox", dict(required=True, help="the folder in which files land")),
    "state": (
        "--state",
        dict(required=True, help="the job's own folder; give the same one to resume"),
    ),
    "lookup_table": (
        "--lookup",
        dict(help="the Parquet table of places or movies, where the result needs one"),
    ),
    "every": (
        "--every",
        dict(help='keep running and look for new files this often, such as "1 minute"'),
    ),
}

_COMMANDS = {
    "country-visits": travel_files.write_country_visits,
    "country-visits-per-folder": travel_files.write_country_visits_per_folder,
    "timelines": travel_files.write_timelines,
    "timelines-as-text": write_timeline_text,
    "scripted-visits": write_scripted_visits,
    "update-gazetteer": update_gazetteer,
    "visit-report": _visit_report,
    "first-visits": _first_visits,
    "genre-means": movie_files.write_genre_means,
    "top-movies": movie_files.write_top_movies,
    "load": loading.load_table,
    "extract-photos": loading.write_photo_extract,
    "compact-photos": loading.compact_photos,
    "quarantine": _quarantine,
    "take-in-photos": _with_printed_output(upkeep.take_in_photos),
    "catch-up": _with_printed_output(upkeep.catch_up),
    "follow": _with_printed_output(upkeep.follow),
    "publish": _publish,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayreel",
        description="Spark jobs for geotagged photos and movie ratings.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, job in _COMMANDS.items():
        command = commands.add_parser(
            name, help=_get_job_summary(job), description=_get_job_summary(job)
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters)[1:]:
            flag, kwargs = _OPTIONS[parameter]
            command.add_argument(flag, dest=parameter, **kwargs)

    query = commands.add_parser(
        "query",
        help=_get_job_summary(_run_query),
        description=_get_job_summary(_run_query),
    )
    query.set_defaults(job=_run_query)
    query.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help='a name that "list" prints',
    )
    query.add_argument(
        "--data", dest="data_dir", required=True, help="the dataset folder"
    )
    query.add_argument(
        "--output", help="the folder to write; an earlier output there is replaced"
    )
    commands.add_parser(
        "list", help="Print the names and purposes of the queries."
    ).set_defaults(job=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    if job:
        job(build_session(), **options)
    else:
        for name, query in get_named_queries().items():
            print(f"{name:30}{_get_job_summary(query)}")
