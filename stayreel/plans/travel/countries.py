"""Country-level visit metrics."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    percentile_approx,
    product,
    size,
    sort_array,
    year,
)

from stayreel.functions.times import SECONDS_PER_DAY
from stayreel.operators.intervals import monthly_presence
from stayreel.operators.quantiles import exact_median
from stayreel.operators.ranking import top_k
from stayreel.operators.sketches import approx_distinct_with_subtotals
from stayreel.plans.travel.visits import compute_visit_totals
from stayreel.session import get_shuffle_partitions
from stayreel.sources.workspace import materialize


def summarize_stays(visits: DataFrame) -> DataFrame:
    """Count visits, visitors and returning visitors per country, with the mean and exact median stay in days."""
    visits = materialize(visits.select("owner", "country", "seconds"))
    country_stats = (
        compute_visit_totals(visits)
        .groupBy("country")
        .agg(
            F.sum("visits").alias("visits"),
            count("*").alias("visitors"),
            count_if(col("visits") > 1).alias("returning_visitors"),
            (
                F.sum(col("total_seconds").cast("double"))
                / F.sum("visits")
                / SECONDS_PER_DAY
            ).alias("avg_days"),
        )
    )
    medians = exact_median(visits, ["country"], "seconds", "median")
    return country_stats.join(
        medians.select(
            "country", (col("median") / SECONDS_PER_DAY).alias("median_days")
        ),
        "country",
    )


def estimate_stay_quantiles(
    visits: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Return each country's visit count and approximate duration percentiles (rank error at most ``1 / accuracy``)."""
    estimates = percentile_approx("seconds", [p / 100 for p in percentiles], accuracy)
    percentile_cols = [
        estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    ]
    return visits.groupBy("country").agg(count("*").alias("visits"), *percentile_cols)


def estimate_survival_curves(visits: DataFrame) -> DataFrame:
    """Estimate the share of visits lasting longer than ``days`` for each country (Kaplan-Meier).

    An owner's last visit is right-censored: it ends at their last photo rather than their departure, so a simple mean
    underestimates stays. Such a visit counts toward ``at_risk`` while observed, but never toward ``departures``.
    Each row covers the 24 hours ending at ``days``; only intervals in which a visit ends have a row.
    """
    by_duration = visits.groupBy(
        "country", ceil(col("seconds") / SECONDS_PER_DAY).alias("days")
    )
    counts = by_duration.agg(
        count("*").alias("visits"), count("next_country").alias("departures")
    )
    country_window = Window.partitionBy("country")
    risk_table = counts.withColumn(
        "at_risk", F.sum("visits").over(country_window.orderBy(desc("days")))
    )
    survival_probability = product(1 - col("departures") / col("at_risk")).over(
        country_window.orderBy("days")
    )
    return risk_table.select(
        "country",
        "days",
        "at_risk",
        "departures",
        survival_probability.alias("still_there"),
    )


def compute_country_flows(visits: DataFrame) -> DataFrame:
    """Count moves and distinct owners per origin-destination pair, with its share of the origin's outbound moves."""
    moves = visits.filter(col("next_country").isNotNull())
    by_route = moves.groupBy(
        col("country").alias("from_country"), col("next_country").alias("to_country")
    )
    counts = by_route.agg(
        count("*").alias("moves"), count_distinct("owner").alias("owners")
    )
    return counts.withColumn(
        "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_country"))
    )


def rank_top_visitors(visits: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` owners per country by total stay duration."""
    ranked = top_k(
        compute_visit_totals(visits), ["country"], [desc("total_seconds"), "owner"], k
    )
    return ranked.select("country", "rank", "owner", "visits", "total_seconds")


def compute_monthly_presence(visits: DataFrame) -> DataFrame:
    """Compute the number of owners present and the seconds spent per country and calendar month."""
    presence = monthly_presence(visits, "country", "owner", "started_at", "ended_at")
    return presence.withColumnRenamed("members", "owners")


def estimate_distinct_visitors(located_photos: DataFrame) -> DataFrame:
    """Estimate the distinct owner count per country and year. Year 0 holds the rollup across all years."""
    with_year = located_photos.withColumn("taken_year", year("taken_at"))
    return approx_distinct_with_subtotals(
        with_year, "country", "taken_year", "owner", "visitors"
    ).fillna(0, "taken_year")


def find_frequent_country_sets(
    located_photos: DataFrame, min_owners: int = 5, min_percent: float = 1
) -> DataFrame:
    """Find frequent itemsets of two or more countries visited by the same owners, using parallel FP-growth."""
    baskets = materialize(
        located_photos.groupBy("owner")
        .agg(collect_set("country").alias("items"))
        .select("items")
    )
    owner_count = baskets.count()
    min_support_count = max(min_owners, owner_count * min_percent / 100)
    if min_support_count > owner_count:
        return located_photos.sparkSession.createDataFrame(
            [], "countries array<string>, owners bigint, share double"
        )

    # FPGrowth rounds fractional minSupport up to a count; subtract 0.5 so floating-point error can't raise the threshold.
    fp_growth = FPGrowth(
        minSupport=(min_support_count - 0.5) / owner_count,
        numPartitions=get_shuffle_partitions(located_photos.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        (size("items") > 1) & (col("freq") >= min_support_count)
    )
    return itemsets.select(
        sort_array("items").alias("countries"),
        col("freq").alias("owners"),
        (col("freq") / owner_count).alias("share"),
    )
