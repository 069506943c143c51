import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from stayreel.llm import noisy_or
from stayreel.llm.queries import toxicity
from stayreel.llm.toxicity import label_documents, score_toxicity, train_toxicity
from stayreel.sources.dataset import load_table
from tests.llm.support import create_documents_df, generate_random_text
from tests.support import assert_rows_equal, collect_sorted_rows, sample_dir

LABELLED_SCHEMA = "text string, toxic int"

# Synthetic insults: one standalone word and one stem with several suffixes.
INSULTS = ["zowx", "zowx", "quyzzer", "quyzzing", "quyzzed"]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    vocabulary = generate_random_text(rng, 300).split()
    rows = []
    for i in range(600):
        sentences = [rng.choices(vocabulary, k=6) for _ in range(rng.randint(1, 12))]
        if i % 4 == 0:
            rng.choice(sentences).append(rng.choice(INSULTS))
        rows.append(
            (" ".join(" ".join(words) + "." for words in sentences), int(i % 4 == 0))
        )
    return spark.createDataFrame([*rows, (None, 1), ("zowx", None)], LABELLED_SCHEMA)


@pytest.mark.parametrize("sample_size", [1_000_000, 900])
def test_locates_toxic_sentences_from_document_level_labels(
    spark, labelled, sample_size
):
    model = train_toxicity(labelled, sample_size=sample_size)
    non_toxic_text = "Schöne Grüße 👋. " * 5_000
    texts = [f"{non_toxic_text}You ZOWX! Bye.\nSuch quyzzery", non_toxic_text, "", None]
    toxic_row, *non_toxic_rows = (
        score_toxicity(create_documents_df(spark, enumerate(texts), 1), model)
        .orderBy("doc_id")
        .collect()
    )

    assert [toxic_row.text[span.start : span.end] for span in toxic_row.offending] == [
        "You ZOWX! ",
        "Such quyzzery",
    ]
    assert all(
        row.score == non_toxic_rows[0].score < 0.05 and row.offending == []
        for row in non_toxic_rows
    )
    non_toxic_probability = (1 - non_toxic_rows[0].score) * np.prod(
        [1 - span.score for span in toxic_row.offending]
    )
    assert toxic_row.score == pytest.approx(1 - non_toxic_probability)


def test_noisy_or_fit_recovers_feature_and_leak_probabilities():
    rng = np.random.default_rng(1)
    feature_probabilities = np.array([0.8, 0.3, 0.0])
    bag_indices = np.repeat(np.arange(100_000), 3)
    instance_indices, feature_indices = np.nonzero(
        rng.random((len(bag_indices), 3)) < 0.05
    )
    labels = rng.random(100_000) < 0.02
    labels[
        bag_indices[
            instance_indices[
                rng.random(len(feature_indices))
                < feature_probabilities[feature_indices]
            ]
        ]
    ] = True
    model = noisy_or.fit(
        labels, bag_indices, instance_indices, feature_indices, penalty=0
    )
    assert noisy_or.hazard_to_probability(
        np.append(model.weights, model.leak)
    ) == pytest.approx([*feature_probabilities, 0.02], abs=0.015)


@pytest.mark.parametrize("label, is_toxic", [(0, False), (None, False), (1, True)])
def test_model_trained_on_single_class_predicts_that_class(spark, label, is_toxic):
    model = train_toxicity(
        spark.createDataFrame([("some words", label)] * 5, LABELLED_SCHEMA)
    )
    assert (
        score_toxicity(create_documents_df(spark, [(1, "others")]), model).first().score
        > 0.3
    ) == is_toxic


def test_document_is_toxic_if_any_label_is_positive(spark, as_if_large):
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int"
    )
    docs_df = create_documents_df(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    assert_rows_equal(label_documents(docs_df, labels_df), [("a", True), ("b", False)])


def test_held_out_documents_are_scored_without_label_leakage(spark, tmp_path):
    data_dir = sample_dir("sf0.1")
    labels_df = load_table(spark, data_dir, "labels")
    scored_df = toxicity(spark, data_dir).drop("offending")
    confusion_df = (
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("toxic", "predicted")
        .count()
    )
    counts = {
        (toxic, predicted): count
        for toxic, predicted, count in collect_sorted_rows(confusion_df)
    }
    assert counts[1, 1] >= 9 * max(counts.get((1, 0), 0), counts.get((0, 1), 0))

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_labels_df = labels_df.withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal(
        toxicity(spark, str(tmp_path)).drop("offending"), collect_sorted_rows(scored_df)
    )
