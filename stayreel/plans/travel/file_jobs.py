"""Travel jobs that read text files and write folders. Each returns a lazy view of what it stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayreel.operators.joins import spread_join
from stayreel.operators.ordering import SortedRows, sort_balanced
from stayreel.plans.travel.locating import located_photos, place_lookup
from stayreel.plans.travel.visits import find_visits, nest_stats, visit_stats
from stayreel.sources.formats import parse_photos, parse_places
from stayreel.sources.sinks import (
    overwrite_json_partitions,
    write_lines,
    write_json_records,
    write_table,
)
from stayreel.sources.text_files import (
    Paths,
    decode_path_segment,
    get_decoded_basename,
    get_path_segment,
    read_lines,
)


def write_country_visits(
    spark: SparkSession,
    photo_paths: Paths,
    place_path: str,
    output: str,
    country_source: str = "name",
) -> DataFrame:
    """Write one record per owner: how often and how long they stayed in each country, in first-visit order.

    Malformed lines and photos without an owner, a real date or a known country are dropped.
    """
    photos = parse_photos(read_lines(spark, photo_paths))
    places = parse_places(read_lines(spark, place_path))
    visits = find_visits(located_photos(photos, places, source=country_source))
    return write_json_records(nest_stats(visit_stats(visits)), output)


def write_country_visits_per_folder(
    spark: SparkSession,
    photo_folders: Sequence[str],
    place_path: str,
    output: str,
    country_source: str = "name",
) -> DataFrame:
    """Treat every photo folder as an input of its own, with its records in ``<output>/folder=<name>``.

    All folders are handled in one pass. The results of folders that aren't named stay as they are.
    """
    names = [
        get_decoded_basename(folder)
        for folder in {folder.rstrip("/") for folder in photo_folders}
    ]
    if len(set(names)) < len(names):
        raise ValueError(
            "photo folders need different names, as their results are stored under them"
        )

    photos = parse_photos(read_lines(spark, photo_folders))
    places = parse_places(read_lines(spark, place_path))
    located = located_photos(
        photos.withColumn("folder", get_path_segment("path", 1)),
        places,
        "folder",
        source=country_source,
    )
    keys = ["folder", "owner"]
    records = nest_stats(visit_stats(find_visits(located, keys), keys), keys)
    return overwrite_json_partitions(
        records.withColumn("folder", decode_path_segment(col("folder"))),
        output,
        "folder",
        names,
    )


def write_timelines(
    spark: SparkSession,
    photo_paths: Paths,
    place_path: str,
    output: str,
    country_source: str = "name",
) -> DataFrame:
    """Write every owner's numbered timeline of dates and countries, and each stage on the way, for inspection.

    Dates are kept and ordered as unchecked text, so that bad ones show. The text is parsed only once, as later
    stages read the saved ones. A timeline is a run of successive rows: as one list it might not fit in a row.
    """
    lines = write_lines(
        read_lines(spark, photo_paths).select("line"), f"{output}/photo_lines"
    )
    lookup = place_lookup(parse_places(read_lines(spark, place_path)), country_source)
    lookup = write_table(lookup, f"{output}/place_lookup")
    photos = write_table(
        parse_photos(lines).select("place_id", "owner", "date_taken"),
        f"{output}/photos",
    )

    joined = spread_join(photos, lookup, "place_id").select(
        "date_taken", "owner", "country"
    )
    by_date = write_table(
        sort_balanced(joined, ["date_taken", "owner", "country"]),
        f"{output}/photos_by_date",
    )
    by_owner = SortedRows(
        by_date.select("owner", "date_taken", "country"),
        ["date_taken", "country"],
        keys=["owner"],
    )
    write_table(by_owner.rows(), f"{output}/photos_by_owner")
    return write_table(
        by_owner.numbered("seq").select("owner", "seq", "date_taken", "country"),
        f"{output}/timelines",
    )
