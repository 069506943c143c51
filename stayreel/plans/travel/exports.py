"""Export located photos in the sort orders that downstream consumers need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from stayreel.operators.ordering import SortedRows, sort_balanced
from stayreel.plans.travel.locating import expand_by_gazetteer_entries
from stayreel.sources.sinks import write_table


def export_by_date(located_photos: DataFrame, output: str) -> DataFrame:
    """Write photos globally sorted by time, owner and country (in file name order), with row number ``seq``."""
    sort_cols = ["taken_at", "owner", "country"]
    return write_table(
        SortedRows(expand_by_gazetteer_entries(located_photos), sort_cols)
        .numbered("seq")
        .select("seq", *sort_cols),
        output,
    )


def export_by_owner(located_photos: DataFrame, output: str) -> DataFrame:
    """Write ``photos`` sorted by owner, time and country, and an ``index`` of each owner's first and last photo.

    Each owner's rows are contiguous but may span consecutive files. Returns the index.
    """
    exported = write_table(
        sort_balanced(
            expand_by_gazetteer_entries(located_photos),
            ["owner", "taken_at", "country"],
        ),
        f"{output}/photos",
    )
    first_photo = F.min(struct("taken_at", "country"))
    last_photo = F.max(struct("taken_at", "country"))
    index = exported.groupBy("owner").agg(
        count("*").alias("photos"),
        first_photo["taken_at"].alias("first_at"),
        first_photo["country"].alias("first_country"),
        last_photo["taken_at"].alias("last_at"),
        last_photo["country"].alias("last_country"),
    )
    return write_table(index, f"{output}/index")
