"""Canonicalization of inconsistently spelled country names in the gazetteer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    max_by,
    nullif,
    regexp_replace,
    sequence,
    size,
    split,
    translate,
    trim,
    try_url_decode,
)

from stayreel.functions.geography import country_from_name, country_from_url
from stayreel.operators.joins import spread_join
from stayreel.operators.ranking import top_k
from stayreel.sources.workspace import materialize


def canonicalize_countries(places: DataFrame) -> DataFrame:
    """Return distinct (``place_id``, ``country``) pairs with one canonical spelling per country.

    Place names may vary in case and whitespace. URLs are spelled consistently but occasionally refer to the wrong
    country. The country is therefore taken from the name: the longest comma-delimited suffix that matches any URL's
    country (e.g. "Moldova, Republic of"), falling back to the last segment. The spelling comes from a URL that matches
    after normalization, or else from the most frequent URL country for that name. Rows without a name use their own
    URL.
    """
    full_name = translate("place_name", "\N{NO-BREAK SPACE}", " ")
    name_country = nullif(country_from_name(full_name), lit(""))
    url_country = nullif(
        trim(try_url_decode(country_from_url("place_url", raw=True))), lit("")
    )
    parsed = places.select(
        "place_id",
        _normalize_name(full_name).alias("full_name"),
        name_country.alias("name"),
        url_country.alias("url"),
    )

    suffix_length = explode(sequence(lit(1), size(split("full_name", ","))))
    suffixes = parsed.withColumn("n", suffix_length).selectExpr(
        "full_name", "n", "substring_index(full_name, ',', -n) AS tail"
    )
    matched_suffixes = spread_join(
        suffixes,
        parsed.select(_normalize_name(col("url")).alias("tail")).distinct(),
        "tail",
        "left_semi",
    )
    longest_suffixes = matched_suffixes.groupBy("full_name").agg(
        max_by("tail", "n").alias("tail")
    )
    normalized = spread_join(parsed, longest_suffixes, "full_name", "left").withColumn(
        "folded", coalesce("tail", lower("name"))
    )
    normalized = materialize(normalized)

    candidates = normalized.groupBy(
        "folded", coalesce("url", "name").alias("spelling")
    ).agg(count("url").alias("urls"))
    url_matches_name = (col("urls") > 0) & (
        _normalize_name(col("spelling")) == col("folded")
    )
    canonical_spellings = top_k(
        candidates, ["folded"], [url_matches_name.desc(), desc("urls"), "spelling"], 1
    ).select("folded", "spelling")
    canonicalized = spread_join(normalized, canonical_spellings, "folded", "left")
    return (
        canonicalized.select("place_id", coalesce("spelling", "url").alias("country"))
        .dropna()
        .distinct()
    )


def _normalize_name(name: Column) -> Column:
    return lower(trim(regexp_replace(name, " *, *", ",")))
