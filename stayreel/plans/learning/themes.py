"""Fit a topic model on photo tags and compute each country's topic distribution."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    lower,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from stayreel.functions.text import distinct_words, is_non_empty
from stayreel.operators.joins import spread_join
from stayreel.operators.ranking import collect_ranked_lists, top_k
from stayreel.operators.topics import TopicModel
from stayreel.plans.travel.locating import get_known_countries
from stayreel.session import choose_num_partitions
from stayreel.sources.workspace import materialize

_OUTPUT_SCHEMA = (
    "country string, topic int, share double, visitors bigint, top_tags array<string>"
)

# Each iteration samples as many documents as the corpus contains, regardless of its size.
_LDA_ITERATIONS = 25

# Minimum weight multiplier, which applies to a tag used in only one country.
_MIN_SPREAD = 0.02

# Tags are first hashed into this many buckets, which bounds the document length.
_NUM_HASH_CODES = 2**20


def compute_country_topics(
    photos: DataFrame,
    places: DataFrame,
    topics: int = 12,
    width: int = 2**15,
    seed: int = 1,
) -> DataFrame:
    """For each country and ``topic``, return the mean ``share`` across ``visitors`` and the topic's ten ``top_tags``.

    Topics are fitted with online latent Dirichlet allocation (LDA). A document is the set of tags that one owner used
    in one country, so visitors are weighted equally and a country's shares sum to 1. No tags or documents are dropped:
    tags are hashed into ``width`` features, which keeps the model size independent of the vocabulary, and tag names
    are recovered with a join.
    """
    owned_photos = photos.filter(is_non_empty("owner")).select(
        "owner", "place_id", lower("tags").alias("tags")
    )
    located_photos = spread_join(owned_photos, get_known_countries(places), "place_id")
    owner_tags = materialize(
        located_photos.select(
            "owner", "country", explode(distinct_words("tags")).alias("tag")
        ).distinct()
    )
    if owner_tags.isEmpty():
        return photos.sparkSession.createDataFrame([], _OUTPUT_SCHEMA)

    hash_code = pmod(xxhash64("tag"), _NUM_HASH_CODES)
    # Reproduce the feature index that HashingTF assigns to a numeric term.
    tag_weights = materialize(
        _compute_tag_weights(owner_tags).withColumn(
            "feature", pmod(F.hash(hash_code), width)
        )
    )
    by_document = owner_tags.repartition(
        choose_num_partitions(owner_tags), "owner", "country"
    ).groupBy("owner", "country")
    hashing_tf = HashingTF(numFeatures=width, inputCol="codes", outputCol="counts")
    scaler = ElementwiseProduct(
        scalingVec=_compute_feature_weights(tag_weights, width),
        inputCol="counts",
        outputCol="features",
    )
    term_counts = hashing_tf.transform(
        by_document.agg(collect_set(hash_code).alias("codes"))
    )
    documents = materialize(scaler.transform(term_counts).select("country", "features"))
    model = TopicModel.fit(documents, topics, _LDA_ITERATIONS, seed)

    topic_share = posexplode("mix").alias("topic", "share")
    by_country_topic = (
        model.mixes(documents, "country")
        .select("country", topic_share)
        .groupBy("country", "topic")
    )
    shares = by_country_topic.agg(
        avg("share").alias("share"), count("*").alias("visitors")
    )
    shares_with_tags = shares.join(
        broadcast(_get_top_tags(model, tag_weights)), "topic"
    )
    return shares_with_tags.select("country", "topic", "share", "visitors", "top_tags")


def _compute_tag_weights(owner_tags: DataFrame) -> DataFrame:
    """Compute each tag's ``uses`` count and total ``weight``, down-weighting place names and personal tags.

    Place names occur mostly in one country, and personal tags have at most one owner per country.
    """
    country_counts = owner_tags.groupBy("tag", "country").agg(count("*").alias("n"))
    total_count, max_count = F.sum("n"), F.max("n")
    spread = _MIN_SPREAD + (1 - max_count / total_count) ** 2 * (1 - 1 / max_count)
    return country_counts.groupBy("tag").agg(
        total_count.alias("uses"), (total_count * spread).alias("weight")
    )


def _compute_feature_weights(tag_weights: DataFrame, width: int) -> np.ndarray:
    """Compute each feature's weight per occurrence, normalized to a mean of 1 so that only relative weights matter."""
    totals = (
        tag_weights.groupBy("feature").agg(F.sum("weight"), F.sum("uses")).toArrow()
    )
    feature_indices, weights, counts = (column.to_numpy() for column in totals.columns)
    return np.bincount(
        feature_indices, weights / counts * counts.sum() / weights.sum(), width
    )


def _get_top_tags(model: TopicModel, tag_weights: DataFrame) -> DataFrame:
    """Return one row per topic with its top tags, ranked by a combination of likelihood and exclusivity.

    Each hashed feature is labelled with its highest-weighted tag.
    """
    feature_names = tag_weights.groupBy("feature").agg(
        F.max(struct("weight", "tag"))["tag"].alias("tag")
    )
    terms = model.likelihoods(tag_weights.sparkSession).join(feature_names, "feature")
    exclusivity = col("likelihood") / F.sum("likelihood").over(
        Window.partitionBy("feature")
    )
    scored = terms.withColumn("relevance", col("likelihood") * exclusivity**3)
    return collect_ranked_lists(
        top_k(scored, ["topic"], [desc("relevance"), "tag"], 10),
        ["topic"],
        col("tag"),
        "top_tags",
    )
