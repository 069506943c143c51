"""Predict the country of a photo or place from its tags, and an owner's next country from their visits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    md5,
    struct,
    to_json,
    unhex,
)

from stayreel.functions.text import distinct_words, is_non_empty
from stayreel.operators.joins import spread_join
from stayreel.operators.ranking import top_k
from stayreel.plans.travel.locating import get_known_countries
from stayreel.sources.workspace import materialize

# Weight of the global transition probabilities, relative to one of the owner's own visits.
_GLOBAL_PRIOR_WEIGHT = 2


def _explode_tags() -> Column:
    return explode(distinct_words("tags")).alias("tag")


def label_photos_with_country(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Add a ``country`` label, keeping only photos whose place maps to exactly one country."""
    by_place = get_known_countries(places).groupBy("place_id")
    place_countries = by_place.agg(
        F.min("country").alias("country"), F.max("country").alias("last")
    )
    return spread_join(
        photos,
        place_countries.filter(col("country") == col("last")).drop("last"),
        "place_id",
    )


@dataclass(frozen=True)
class TagModel:
    """Country classifier with weighted ``votes`` per tag and a ``fallback`` for photos with no known tag."""

    votes: DataFrame
    fallback: str | None

    @classmethod
    def fit(cls, labelled_photos: DataFrame, min_share: float = 0.1) -> TagModel:
        """Fit the model on photos with ``owner``, ``tags`` and ``country`` columns.

        A tag votes for each country with at least ``min_share`` of its users, weighted by the squared share, so one
        location-specific tag outweighs many generic ones. Counting distinct owners avoids bias towards prolific ones.
        """
        owner_tags = labelled_photos.select(
            "owner", "country", _explode_tags()
        ).distinct()
        user_counts = materialize(
            owner_tags.groupBy("tag", "country").agg(count("*").alias("users"))
        )
        share = col("users") / (F.sum("users").over(Window.partitionBy("tag")) + 1)
        predictive_tags = user_counts.withColumn("share", share).filter(
            col("share") >= min_share
        )
        vote = struct(
            "country", (col("share") ** 2).cast("decimal(8, 7)").alias("weight")
        )
        votes = predictive_tags.groupBy("tag").agg(collect_list(vote).alias("votes"))
        most_frequent = (
            user_counts.groupBy("country")
            .agg(F.sum("users").alias("n"))
            .orderBy(desc("n"), "country")
            .first()
        )
        return cls(materialize(votes), most_frequent.country if most_frequent else None)

    def predict(self, photos: DataFrame) -> DataFrame:
        """Return a ``predicted_country`` for each distinct ``photo_id`` and ``tags`` pair."""
        distinct_photos = photos.select("photo_id", "tags").distinct()
        # Use a short digest as the shuffle key, since the tags string may be long.
        distinct_photos = materialize(
            distinct_photos.withColumn(
                "digest", unhex(md5(to_json(array("photo_id", "tags"))))
            )
        )
        top_countries = self.winners(
            distinct_photos.select("digest", _explode_tags()), "digest"
        )
        predicted_country = coalesce("country", lit(self.fallback)).alias(
            "predicted_country"
        )
        return distinct_photos.join(top_countries, "digest", "left").select(
            "photo_id", "tags", predicted_country
        )

    def winners(self, tags: DataFrame, key: str) -> DataFrame:
        """Return the top-scoring ``country`` and its ``score`` for each key with at least one known ``tag``."""
        exploded_votes = spread_join(tags, self.votes, "tag").select(
            key, inline("votes")
        )
        scores = exploded_votes.groupBy(key, "country").agg(
            F.sum("weight").alias("score")
        )
        return top_k(scores, [key], [desc("score"), "country"], 1).drop("rank")


def predict_missing_countries(
    photos: DataFrame, places: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Predict a country for each photographed place that has none in the gazetteer, using all its photos' tags.

    A tag used in a single country contributes nearly 1 to the ``score``, and a prediction scoring at least ``min_score``
    is flagged as ``confident``. Places with no predictive tag fall back to the most frequent country with a score of 0.
    """
    model = TagModel.fit(label_photos_with_country(photos, places))
    place_tags = photos.filter(is_non_empty("place_id")).select("place_id", "tags")
    unmatched = materialize(
        spread_join(place_tags, get_known_countries(places), "place_id", "left_anti")
    )
    top_countries = model.winners(
        unmatched.select("place_id", _explode_tags()).distinct(), "place_id"
    )
    predictions = (
        unmatched.select("place_id").distinct().join(top_countries, "place_id", "left")
    )
    predicted_country = coalesce("country", lit(model.fallback)).alias(
        "predicted_country"
    )
    score = coalesce(col("score").cast("double"), lit(0.0))
    return predictions.select(
        "place_id",
        predicted_country,
        score.alias("score"),
        (score >= min_score).alias("confident"),
    )


def predict_next_countries(visits: DataFrame, travellers: DataFrame) -> DataFrame:
    """Predict the next country for each ``owner`` in ``travellers``, excluding their ``current_country``.

    Most people revisit countries, so the base score is the owner's visit count. Global transition probabilities from
    the current country add a small prior, which decides the result for owners with a short history.
    """
    transitions = visits.groupBy(
        col("previous_country").alias("current_country"), "country"
    ).count()
    probability = col("count") / (
        F.sum("count").over(Window.partitionBy("current_country")) + 2
    )
    priors = materialize(
        transitions.select(
            "current_country",
            "country",
            (_GLOBAL_PRIOR_WEIGHT * probability).alias("pull"),
        )
    )

    # An unvisited country can only rank first if it has the highest prior.
    top_destinations = top_k(
        priors, ["current_country"], [desc("pull"), "country"], 1
    ).select("current_country", "country")
    global_candidates = spread_join(
        travellers, top_destinations, "current_country"
    ).withColumn("count", lit(0))
    visited_candidates = travellers.join(
        visits.groupBy("owner", "country").count(), "owner"
    ).filter("country != current_country")
    candidates = spread_join(
        visited_candidates.unionByName(global_candidates),
        priors,
        ["current_country", "country"],
        "left",
    ).fillna(0, "pull")
    top_candidates = top_k(
        candidates, ["owner"], [desc(col("count") + col("pull")), "country"], 1
    )
    return top_candidates.select(
        "owner", "current_country", col("country").alias("predicted_country")
    )


def backtest_next_countries(visits: DataFrame, min_visits: int = 3) -> DataFrame:
    """Hold out the last visit of each owner with at least ``min_visits`` visits, and predict it from all other visits."""
    is_holdout = col("next_country").isNull() & (col("visit_no") >= min_visits)
    flagged_visits = materialize(
        visits.select(
            "owner", "country", "previous_country", is_holdout.alias("hidden")
        )
    )
    travellers = flagged_visits.filter("hidden").select(
        "owner", col("previous_country").alias("current_country")
    )
    return predict_next_countries(flagged_visits.filter(~col("hidden")), travellers)
