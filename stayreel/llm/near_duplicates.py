"""Cluster near-duplicate documents with a Jaccard self-join on word shingles.

Exact duplicates are collapsed first. The chosen-path join then groups the distinct texts into candidate neighbourhoods,
within which similarities are computed exactly. Links (similar pairs) are counted in place, never materialized as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    md5,
    octet_length,
    struct,
    unhex,
    xxhash64,
)

from stayreel.llm.batches import apply_text_udf
from stayreel.llm.chosen_path import ChosenPathConfig, find_candidate_edges
from stayreel.llm.documents import document_key, sanitize_text
from stayreel.llm.neighbourhoods import count_links
from stayreel.llm.shingles import compute_minhashes
from stayreel.operators.graphs import connected_components
from stayreel.operators.joins import filter_by_keys, sparse_join, spread_join
from stayreel.sources.workspace import materialize


def similarity_classes(
    docs: DataFrame,
    width: int = 5,
    search: ChosenPathConfig = ChosenPathConfig(),
    texts_per_tile: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each row of ``docs``.

    Two rows are linked if their sets of lowercased ``width``-word shingles have a Jaccard similarity of at least
    ``search.threshold``. A class is a connected component of linked rows, identified by its minimum non-null
    ``doc_id``. There are no false positives, and each link is found with a probability of at least ``search.recall``.

    A text shorter than ``width`` words is a single shingle, so it links only to texts with the same words. Null, empty
    and blank texts form one class. Duplicate rows are treated like any other exact duplicates. Large neighbourhoods are
    split into tiles of about ``texts_per_tile`` texts and each tile pair is compared separately, which bounds task
    memory without changing the result.
    """
    classes = _assign_similarity_classes(docs, width, search, texts_per_tile)
    return classes.select("document.doc_id", "class_id", "class_size", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    search: ChosenPathConfig = ChosenPathConfig(),
    texts_per_tile: int = 256,
) -> DataFrame:
    """Keep the first document of each class from :func:`similarity_classes`, unchanged and without duplicate rows."""
    classes = _assign_similarity_classes(docs, width, search, texts_per_tile).filter(
        "class_size > 1"
    )
    key_counts = classes.groupBy(
        "document", (col("document") == col("first")).alias("is_first")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT is_first OR count > 1").drop("count")
    )

    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("document"))
    deduplicated = sparse_join(
        keyed_docs, duplicate_keys, ["document"], "left_anti"
    ).select("row")
    repeated_first_keys = duplicate_keys.filter("is_first").select("document")
    if not repeated_first_keys.isEmpty():
        deduplicated = deduplicated.union(
            filter_by_keys(keyed_docs, repeated_first_keys)
            .dropDuplicates(["document"])
            .select("row")
        )
    return deduplicated.select("row.*")


def _assign_similarity_classes(
    docs: DataFrame, width: int, search: ChosenPathConfig, texts_per_tile: int
) -> DataFrame:
    """Return each row's ``document`` key and ``n_links``, with its ``class_id``, ``class_size`` and ``first`` key."""
    texts = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    sketch = apply_text_udf(
        lambda batch: compute_minhashes(batch, width), "binary", col("text")
    )
    fingerprint_cols = {
        "digest": unhex(md5("text")),
        "bytes": octet_length("text"),
        "sketch": sketch,
    }
    fingerprints = materialize(texts.withColumns(fingerprint_cols).drop("text"))

    grouped_texts = fingerprints.groupBy("digest", "bytes", "sketch").agg(
        F.min("document").alias("document"),
        F.min("document.doc_id").alias("least_id"),
        count("*").alias("copies"),
    )
    distinct_texts = materialize(grouped_texts.withColumn("node", xxhash64("digest")))
    candidates = distinct_texts.drop("sketch").join(
        connected_components(find_candidate_edges(distinct_texts, search)), "node"
    )
    members = sparse_join(texts, materialize(candidates), ["document"]).dropDuplicates(
        ["document"]
    )
    classes = _compute_classes_by_digest(
        distinct_texts,
        materialize(count_links(members, width, search.threshold, texts_per_tile)),
    )

    joined = spread_join(
        fingerprints.select("document", "digest"),
        materialize(classes),
        "digest",
        "left",
    )
    with_class_id = joined.withColumn(
        "class_id", coalesce("class_id", "document.doc_id")
    )
    return with_class_id.fillna({"n_links": 0, "class_size": 1})


def _compute_classes_by_digest(
    distinct_texts: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the link count and class of each ``digest`` that has an exact duplicate or a link."""
    components = connected_components(
        links.select("digest", "root").toDF("a", "b")
    ).toDF("digest", "group")
    combined = distinct_texts.select("digest", "document", "least_id", "copies")
    for df in (links.drop("root"), components):
        combined = combined.unionByName(df, allowMissingColumns=True)
    per_text = combined.groupBy("digest").agg(
        *[F.min(name).alias(name) for name in ("document", "least_id", "copies")],
        coalesce(F.min("group"), "digest").alias("group"),
        (F.sum(coalesce("links", "copies")) - 1).alias("n_links"),
    )
    linked_texts = materialize(per_text.filter("n_links > 0"))
    classes = linked_texts.groupBy("group").agg(
        F.min("least_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min("document").alias("first"),
    )
    return spread_join(
        linked_texts.select("digest", "group", "n_links"), materialize(classes), "group"
    ).drop("group")
