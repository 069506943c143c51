import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from stayreel.operators import topics
from stayreel.sources.workspace import checkpoint
from tests.support import collect_sorted_rows


def test_blockwise_topic_model_matches_spark_ml_lda(spark, monkeypatch):
    monkeypatch.setattr(topics, "_PIECES_PER_BLOCK", 8)
    rng = np.random.default_rng(3)
    rows = [
        (
            doc_id,
            Vectors.sparse(
                200,
                sorted(rng.choice(200, num_terms, False)),
                rng.uniform(0.1, 3, num_terms),
            ),
        )
        for doc_id, num_terms in enumerate([1, 2, 15, 16, 17, 32, 150] * 6)
    ]
    documents = checkpoint(
        spark.createDataFrame(rows, ["number", "features"]).coalesce(2)
    )
    reference_model = LDA(
        k=3, maxIter=4, subsamplingRate=1.0, learningOffset=1.0, seed=7
    ).fit(documents)
    expected_distributions = [
        row.topicDistribution.toArray()
        for row in reference_model.transform(documents).sort("number").collect()
    ]

    model = topics.TopicModel.fit(documents, topics=3, updates=4, seed=7)
    assert model.strengths == pytest.approx(
        reference_model.topicsMatrix().toArray(), rel=1e-7
    )
    assert model.prior == pytest.approx(
        reference_model.estimatedDocConcentration().toArray(), rel=1e-7
    )
    distributions = [
        distribution
        for _, distribution in collect_sorted_rows(model.mixes(documents, "number"))
    ]
    assert np.array(distributions) == pytest.approx(
        np.array(expected_distributions), abs=1e-7
    )
