"""Data quality audits that count the invalid records in each batch, by reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    translate,
    trim,
    when,
)

from stayreel.functions.geography import country_from_name, country_from_url
from stayreel.functions.text import is_non_empty
from stayreel.functions.times import is_plausible_epoch, parse_time
from stayreel.operators.joins import spread_join
from stayreel.plans.travel.locating import place_lookup
from stayreel.sources.formats import PHOTO_FORMAT

_VALID_RATINGS = [half_steps / 2 for half_steps in range(1, 11)]


def count_photo_lines_per_file(lines: DataFrame) -> DataFrame:
    """Count the lines read and the complete photo records for each file ``path``."""
    complete_count = count_if(PHOTO_FORMAT.is_complete())
    return lines.groupBy("path").agg(
        count("*").alias("lines_read"), complete_count.alias("photos_read")
    )


def audit_dropped_photos(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Count each batch's photos by outcome: usable by the visit jobs, or the first check they fail."""
    place_coverage = (
        place_lookup(places)
        .groupBy("place_id")
        .agg(bool_or(is_non_empty("country")).alias("has_country"))
    )
    outcome = (
        when(~is_non_empty("owner"), "no_owner")
        .when(col("has_country").isNull(), "unknown_place")
        .when(~col("has_country"), "no_country")
        .when(parse_time("date_taken").isNull(), "bad_date")
        .otherwise("usable")
    )
    joined = spread_join(
        photos.select("batch_no", "owner", "place_id", "date_taken"),
        place_coverage,
        "place_id",
        "left",
    )
    counts = joined.groupBy("batch_no", outcome.alias("outcome")).agg(
        count("*").alias("photos")
    )
    return counts.withColumn(
        "share", col("photos") / F.sum("photos").over(Window.partitionBy("batch_no"))
    )


def audit_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count each batch's duplicate ratings and those with an unknown movie, invalid value or invalid timestamp."""
    valid_rating_count = count_if(col("rating").isin(_VALID_RATINGS))
    valid_time_count = count_if(is_plausible_epoch("rated_at"))
    movie_counts = ratings.groupBy("batch_no", "movie_id").agg(
        count("*").alias("ratings"),
        valid_rating_count.alias("on_scale"),
        valid_time_count.alias("dated"),
    )
    joined = movie_counts.join(
        movies.select("movie_id", lit(True).alias("listed")), "movie_id", "left"
    )
    error_counts = joined.groupBy("batch_no").agg(
        F.sum("ratings").alias("ratings"),
        F.sum(when(col("listed"), 0).otherwise(col("ratings"))).alias("unknown_movie"),
        F.sum(col("ratings") - col("on_scale")).alias("bad_rating"),
        F.sum(col("ratings") - col("dated")).alias("bad_time"),
    )

    first_batches = ratings.groupBy("user_id", "movie_id").agg(
        F.min("batch_no").alias("batch_no")
    )
    new_pairs = first_batches.groupBy("batch_no").agg(count("*").alias("new_pairs"))
    duplicate_count = col("ratings") - coalesce("new_pairs", lit(0))
    return (
        error_counts.join(new_pairs, "batch_no", "left")
        .withColumn("repeats", duplicate_count)
        .drop("new_pairs")
    )


def audit_country_spellings(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Count places and photos for each pair of countries parsed from the place name and the place URL.

    Jobs take the country from one source or the other, so their results differ where ``agree`` is false.
    """
    spellings = places.select(
        "place_id",
        country_from_name("place_name", raw=True).alias("name_country"),
        country_from_url("place_url", raw=True).alias("url_country"),
    ).fillna("", ["name_country", "url_country"])
    name_country = trim("name_country")
    countries_match = (name_country != "") & (
        name_country == translate("url_country", "+", " ")
    )
    return (
        spread_join(spellings, photos.groupBy("place_id").count(), "place_id", "left")
        .groupBy("name_country", "url_country", countries_match.alias("agree"))
        .agg(
            count("*").alias("places"), coalesce(F.sum("count"), lit(0)).alias("photos")
        )
    )
