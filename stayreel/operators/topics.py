"""Online latent Dirichlet allocation (Hoffman, Blei and Bach, 2010) for documents with weighted terms.

Each update is a Spark job: tasks infer their documents' topic mixtures, and an aggregation sums the sufficient
statistics per feature and topic. Only that sum, which is the size of the model, is collected to the driver.

Spark ML's ``LDA`` processes one document at a time, whereas a task here vectorizes over thousands. The algorithm and
random numbers are the same, so a given seed reproduces Spark ML's topics and mixtures, up to rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    posexplode,
    unwrap_udt,
)

# The learning rate of update t is (offset + t) ** -decay.
_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51

# A document's mixture has converged when its mean absolute change in an iteration is at most this value.
_CONVERGENCE_TOLERANCE = 1e-3

# The seed that a fitted Spark ML model uses to initialize every topic mixture.
_FITTED_SEED = 1_421_925_485

# Variable-length documents are split into fixed-size chunks to share one array. Tasks process one block at a time.
_TERMS_PER_CHUNK = 16
_PIECES_PER_BLOCK = 2**14


class TopicModel(NamedTuple):
    """An LDA model: the feature-by-topic weight matrix (``strengths``) and the document-topic Dirichlet ``prior``."""

    strengths: np.ndarray
    prior: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, topics: int, updates: int, seed: int
    ) -> TopicModel:
        """Fit a model to materialized documents whose ``features`` are non-empty sparse vectors.

        Each update samples the documents with replacement, using a sampling fraction of 1.
        """
        spark = documents.sparkSession
        num_partitions = documents.rdd.getNumPartitions()
        initial_model = LDA(k=topics, maxIter=0, seed=seed).fit(documents)
        model = cls(initial_model.topicsMatrix().toArray(), np.full(topics, 1 / topics))
        rng = spark._jvm.java.util.Random(seed)
        # Skip the first random number, which Spark ML used to initialize the topics.
        rng.nextLong()

        corpus = documents.select(
            monotonically_increasing_id().alias("id"), *_term_columns()
        )
        iteration = 0
        for _ in range(updates):
            sample_df = corpus.sample(True, 1.0, rng.nextLong())
            stats = model._evidence(
                sample_df,
                _init_topic_mixtures(spark, rng.nextLong(), num_partitions, topics),
            )
            term_stats = stats[:-2]
            log_theta_sum = stats[-2]
            num_docs = stats[-1, 0]
            if num_docs:
                iteration += 1
                learning_rate = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
                topic_weights = (
                    1 - learning_rate
                ) * model.strengths + learning_rate * (term_stats + 1 / topics)
                model = cls(
                    topic_weights,
                    _update_prior(model.prior, log_theta_sum / num_docs, learning_rate),
                )
        return model

    def mixes(self, documents: DataFrame, *keep: str) -> DataFrame:
        """Return each document's ``keep`` columns and ``mix``, an array of its topic proportions."""
        spark, prior = documents.sparkSession, self.prior
        likelihoods_bc, (start,) = self._shared_likelihoods(
            spark
        ), _init_topic_mixtures(spark, _FITTED_SEED, 1, len(prior))

        def infer_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                gamma = np.empty((len(batch), len(prior)))
                for doc_idx, chunks in _iter_blocks(batch, likelihoods_bc.value):
                    gamma[doc_idx] = _infer_topic_mixtures(chunks, prior, start)
                theta = pa.FixedSizeListArray.from_arrays(
                    (gamma / gamma.sum(1, keepdims=True)).ravel(), len(prior)
                )
                columns = [
                    *batch.select(keep).columns,
                    theta.cast(pa.list_(pa.float64())),
                ]
                yield pa.record_batch(columns, names=[*keep, "mix"])

        template_df = documents.select(
            *keep, lit(None).cast("array<double>").alias("mix")
        )
        return documents.select(*keep, *_term_columns()).mapInArrow(
            infer_partition, template_df.schema
        )

    def likelihoods(self, spark: SparkSession) -> DataFrame:
        """Return the ``likelihood`` of every ``feature`` in every ``topic``."""
        probs = list((self.strengths / self.strengths.sum(0)).T)
        topics = spark.createDataFrame(
            pa.table(
                {"topic": np.arange(len(probs), dtype="int32"), "likelihoods": probs}
            )
        )
        return topics.select(
            "topic", posexplode("likelihoods").alias("feature", "likelihood")
        )

    def _shared_likelihoods(self, spark: SparkSession):
        return spark.sparkContext.broadcast(
            np.exp(_dirichlet_expectation(self.strengths.T)).T.copy()
        )

    def _evidence(self, sample_df: DataFrame, initial_gammas: np.ndarray) -> np.ndarray:
        """Compute the feature-by-topic sufficient statistics (the E-step).

        Two extra rows hold the summed expected log topic proportions and the document count.
        """
        (vocab_size, topics), prior = self.strengths.shape, self.prior
        likelihoods_bc = self._shared_likelihoods(sample_df.sparkSession)
        topic_cols = [f"topic_{n}" for n in range(topics)]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((topics, vocab_size + 2))
            start = initial_gammas[
                TaskContext.get().partitionId() % len(initial_gammas)
            ]
            for batch in batches:
                _, unique_idx, sample_counts = np.unique(
                    batch["id"].to_numpy(), return_index=True, return_counts=True
                )
                for doc_idx, chunks in _iter_blocks(
                    batch.take(unique_idx), likelihoods_bc.value
                ):
                    log_theta = _dirichlet_expectation(
                        _infer_topic_mixtures(chunks, prior, start)
                    )
                    doc_weights = sample_counts[doc_idx, None]
                    scaled_weights = chunks.surprises(np.exp(log_theta))
                    for topic, weighted_theta in enumerate(
                        (doc_weights * np.exp(log_theta))
                        .repeat(chunks.counts, axis=0)
                        .T
                    ):
                        np.add.at(
                            sums[topic],
                            chunks.terms.ravel(),
                            (scaled_weights * weighted_theta[:, None]).ravel(),
                        )
                    sums[:, -2] += (doc_weights * log_theta).sum(0)
                sums[:, -1] += len(batch)
            sums[:, :vocab_size] *= likelihoods_bc.value.T
            nonzero_idx = np.flatnonzero(sums.any(0))
            yield pa.record_batch(
                [nonzero_idx, *sums.take(nonzero_idx, axis=1)],
                names=["row", *topic_cols],
            )

        partial_sums = sample_df.mapInArrow(
            aggregate_partition,
            ", ".join(["row bigint", *[f"{name} double" for name in topic_cols]]),
        )
        nonzero_idx, *totals = (
            column.to_numpy()
            for column in partial_sums.groupBy("row").sum(*topic_cols).toArrow().columns
        )
        likelihoods_bc.destroy()
        stats = np.zeros((vocab_size + 2, topics))
        stats[nonzero_idx] = np.column_stack(totals)
        return stats


def _term_columns() -> list[Column]:
    vector = unwrap_udt("features")
    return [vector["indices"].alias("terms"), vector["values"].alias("weights")]


def _init_topic_mixtures(
    spark: SparkSession, seed: int, tasks: int, topics: int
) -> np.ndarray:
    """Sample one near-uniform initial mixture per task, using the same random generator as Spark ML."""
    commons_random = spark._jvm.org.apache.commons.math3.random
    distributions = spark._jvm.breeze.stats.distributions
    rng = commons_random.MersenneTwister()
    gamma_dist = distributions.Gamma(100.0, 0.01, distributions.RandBasis(rng))
    mixtures = []
    for task in range(tasks):
        seed_words = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
        seed_words[0], seed_words[1] = (
            np.array([seed + task], ">i8").view(">i4").tolist()
        )
        rng.setSeed(seed_words)
        mixtures.append([gamma_dist.draw() for _ in range(topics)])
    return np.array(mixtures)


class _DocumentChunks(NamedTuple):
    """Documents split into ``counts`` fixed-size chunks each. A document's last chunk is padded with zero weights."""

    counts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    likelihoods: np.ndarray

    def of(self, doc_mask: np.ndarray) -> _DocumentChunks:
        """Return the chunks of the documents selected by a boolean mask."""
        chunk_idx = np.flatnonzero(doc_mask.repeat(self.counts))
        return _DocumentChunks(
            self.counts[doc_mask],
            *(array.take(chunk_idx, axis=0) for array in self[1:]),
        )

    def surprises(self, theta: np.ndarray) -> np.ndarray:
        """Divide each term's weight by its likelihood under its document's topic proportions ``theta``."""
        return self.weights / (
            (self.likelihoods @ theta.repeat(self.counts, axis=0)[:, :, None])[:, :, 0]
            + 1e-100
        )

    def dealt(self, theta: np.ndarray) -> np.ndarray:
        """Return each document's expected term weight per topic, given the topic proportions ``theta``."""
        chunk_sums = (self.surprises(theta)[:, None] @ self.likelihoods)[:, 0]
        return theta * np.add.reduceat(chunk_sums, self.counts.cumsum() - self.counts)


def _iter_blocks(
    batch: pa.RecordBatch, likelihoods: np.ndarray
) -> Iterator[tuple[np.ndarray, _DocumentChunks]]:
    """Yield the row indices and chunks of a batch's documents, a bounded number of documents at a time."""
    terms, weights = (batch[name].flatten().to_numpy() for name in ("terms", "weights"))
    lengths = batch["terms"].value_lengths().to_numpy()
    ends = lengths.cumsum()
    chunk_counts = -(-lengths // _TERMS_PER_CHUNK)
    chunk_offsets = chunk_counts.cumsum() - chunk_counts
    for block in np.unique(chunk_offsets // _PIECES_PER_BLOCK):
        doc_idx = np.flatnonzero(chunk_offsets // _PIECES_PER_BLOCK == block)
        chunk_to_doc = doc_idx.repeat(chunk_counts[doc_idx])
        idx_in_doc = (
            chunk_offsets[doc_idx[0]]
            + np.arange(len(chunk_to_doc))
            - chunk_offsets[chunk_to_doc]
        )
        positions = np.add.outer(
            (ends - lengths)[chunk_to_doc] + idx_in_doc * _TERMS_PER_CHUNK,
            np.arange(_TERMS_PER_CHUNK),
        )
        is_term = positions < ends[chunk_to_doc, None]
        chunk_terms = terms[positions * is_term]
        chunk_weights = weights[positions * is_term] * is_term
        yield doc_idx, _DocumentChunks(
            chunk_counts[doc_idx],
            chunk_terms,
            chunk_weights,
            likelihoods.take(chunk_terms, axis=0),
        )


def _infer_topic_mixtures(
    chunks: _DocumentChunks, prior: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Infer each document's unnormalized topic mixture (gamma) by iterating the variational update to convergence."""
    doc_idx, is_active = np.arange(len(chunks.counts)), np.ones(
        len(chunks.counts), bool
    )
    prev_gamma, gamma = start, prior + chunks.dealt(
        np.tile(np.exp(_dirichlet_expectation(start)), (len(doc_idx), 1))
    )
    # Every iteration distributes the same total weight, so each document's sum of gamma is constant from here on.
    final_gamma, digamma_totals = np.empty_like(gamma), _digamma(
        gamma.sum(1, keepdims=True)
    )
    while len(doc_idx):
        exceeds_tolerance = np.einsum(
            "ij->i", abs(gamma - prev_gamma)
        ) > _CONVERGENCE_TOLERANCE * len(prior)
        converged_idx = np.flatnonzero(is_active & ~exceeds_tolerance)
        final_gamma[doc_idx[converged_idx]], is_active[converged_idx] = (
            gamma[converged_idx],
            False,
        )
        # Dropping documents copies the block, so wait until at least 20% of them have converged.
        if np.count_nonzero(is_active) <= 0.8 * len(doc_idx):
            chunks = chunks.of(is_active)
            doc_idx, gamma, digamma_totals, is_active = [
                array[is_active]
                for array in (doc_idx, gamma, digamma_totals, is_active)
            ]
        prev_gamma, gamma = gamma, prior + chunks.dealt(
            np.exp(_digamma(gamma) - digamma_totals)
        )
    return final_gamma


def _update_prior(
    prior: np.ndarray, mean_log_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Apply a damped Newton step to the Dirichlet prior, unless any component would become non-positive."""
    gradient = mean_log_theta - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    new_prior = prior - learning_rate * (gradient - correction) / hessian_diag
    return new_prior if (new_prior > 0).all() else prior


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return E[log(theta)] for theta ~ Dirichlet(alpha), for each row of ``alpha``."""
    return _digamma(alpha) - _digamma(alpha.sum(-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma with the asymptotic series at x + 6, minus six recurrence terms evaluated in pairs."""
    shifted, pair_product = x + 6, x * (x + 5)
    inv_sq = 1 / (shifted * shifted)
    result = np.zeros_like(x)
    for coefficient in (691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12):
        result += coefficient
        result *= inv_sq
    result += np.log(shifted) - 0.5 / shifted
    result -= (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    # Match Spark ML, which evaluates its series at 49 or above and is lower by this amount (visible in the sixth digit).
    spark_inv_sq = 1 / (x + np.maximum(0, np.ceil(49 - x))) ** 2
    return result - spark_inv_sq * spark_inv_sq * (1 / 60 - spark_inv_sq / 126)


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Approximate trigamma with the asymptotic series at x + 50, plus the recurrence terms."""
    shifted = x + 50
    return (
        sum((x + k) ** -2 for k in range(50))
        + 1 / shifted
        + shifted**-2 / 2
        + shifted**-3 / 6
        - shifted**-5 / 30
    )
