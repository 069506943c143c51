"""Reports on the most photographed places and the most frequent tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    nullif,
    posexplode,
)

from stayreel.functions.geography import url_path_prefixes
from stayreel.functions.text import distinct_words, is_non_empty
from stayreel.operators.joins import spread_join
from stayreel.operators.ranking import collect_ranked_lists, top_k
from stayreel.operators.sketches import find_frequent_values
from stayreel.plans.travel.locating import get_known_countries
from stayreel.sources.workspace import materialize


def rank_top_places(
    photos: DataFrame, places: DataFrame, k: int = 5, max_tags: int = 5
) -> DataFrame:
    """Rank the top ``k`` places per country, and each place's top tags, by distinct owner count.

    Counting owners rather than photos prevents one high-volume account from dominating either ranking. Tags are
    exploded only for the top places.
    """
    owned_photos = photos.filter(is_non_empty("owner")).select(
        "place_id", "owner", "tags"
    )
    owner_count = count_distinct("owner").alias("owners")
    candidates = (
        owned_photos.groupBy("place_id")
        .agg(owner_count)
        .join(get_known_countries(places).drop("entries"), "place_id")
    )
    top_places = materialize(
        top_k(candidates, ["country"], [desc("owners"), "place_id"], k)
    )

    top_place_photos = spread_join(owned_photos, top_places, "place_id", "left_semi")
    tag_counts = (
        top_place_photos.withColumn("tag", explode(distinct_words("tags")))
        .groupBy("place_id", "tag")
        .agg(owner_count)
    )
    top_tags = top_k(tag_counts, ["place_id"], [desc("owners"), "tag"], max_tags)
    with_tags = top_places.join(
        collect_ranked_lists(top_tags, ["place_id"], col("tag"), "top_tags"),
        "place_id",
        "left",
    )
    return with_tags.select(
        "country",
        "rank",
        "place_id",
        "owners",
        coalesce("top_tags", array()).alias("top_tags"),
    )


def rollup_place_hierarchy(
    photos: DataFrame, places: DataFrame, depth: int = 3
) -> DataFrame:
    """Count photos and distinct owners at each level of the place URL hierarchy: world, country, region and town."""
    photo_counts = photos.groupBy(
        "place_id", nullif("owner", lit("")).alias("owner")
    ).agg(count("*").alias("photos"))
    paths = places.select(
        "place_id",
        posexplode(url_path_prefixes("place_url", depth)).alias("depth", "path"),
    )
    by_path = spread_join(photo_counts, paths, "place_id").groupBy("path", "depth")
    return by_path.agg(
        F.sum("photos").alias("photos"), count_distinct("owner").alias("owners")
    )


def find_frequent_tags(photos: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Estimate counts for tags with at least ``min_share`` of all occurrences. Tags are deduplicated per photo."""
    return find_frequent_values(
        photos.select(explode(distinct_words("tags")).alias("tag")),
        "tag",
        min_share,
        "uses",
    )
