"""Iterative solver for linear fixed-point equations over the edges of a graph."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from stayreel.operators.joins import HotKeys
from stayreel.session import get_shuffle_partitions, create_isolated_session
from stayreel.sources.workspace import checkpoint, materialize

# Every task of every hop reports metrics to the driver, so use small tasks only to keep all cores busy.
_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 1_000_000

# The state is checkpointed after this many hops, which bounds the recomputation after an executor is lost.
_HOPS_PER_CYCLE = 12


def solve_fixed_point(
    hops: Sequence[DataFrame],
    constants: DataFrame,
    tolerance: float = 1e-9,
    max_cycles: int = 200,
) -> DataFrame:
    """Solve for the ``value`` of each ``node`` that equals its ``constant`` plus its weighted incoming values.

    An edge (``source``, ``target``, ``weight``) propagates the source's value times the weight to the target.
    Values propagate through each edge table in ``hops`` in turn, for example from movies to users and back.
    Repeated propagation must shrink the values, and ``constants`` must contain every node exactly once.

    Each cycle propagates the current residual several times, then applies the linear combination of those
    corrections that minimizes the residual (restarted GMRES). When convergence is slow, this takes far fewer
    passes than plain iteration. Only a few dozen sums per cycle are collected to the driver. The solver stops
    when the residual norm is at most ``tolerance`` times the largest absolute constant.
    """
    spark = constants.sparkSession
    # A fixed partition count keeps the values co-partitioned with the cached edges.
    solver_session = create_isolated_session(
        spark, {"spark.sql.adaptive.enabled": "false"}
    )
    initial_state = constants.select(
        "node", lit(0.0).alias("value"), col("constant").alias("error_0")
    )
    state = materialize(initial_state, solver_session)
    num_nodes, max_constant = state.agg(count("*"), F.max(F.abs("error_0"))).first()
    if not max_constant:
        return initial_state.select("node", "value")

    edge_tables = [materialize(links, solver_session) for links in hops]
    max_rows = max(num_nodes, *(links.count() for links in edge_tables))
    num_partitions = _tasks_per_hop(spark, max_rows)
    solver_session.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
    num_passes = max(2, _HOPS_PER_CYCLE // len(hops))
    partitioned_hops = [
        _PartitionedEdges(links, num_partitions) for links in edge_tables
    ]
    try:
        for _ in range(max_cycles):
            state, residual_norm = _apply_optimal_correction(
                _add_propagated_errors(state, partitioned_hops, num_passes), num_passes
            )
            if residual_norm <= tolerance * max_constant:
                return materialize(
                    state.select(
                        "node", (col("value") + col("error_0")).alias("value")
                    ),
                    spark,
                )
    finally:
        for hop in partitioned_hops:
            hop.links.unpersist()
    raise ArithmeticError(f"the values did not settle in {max_cycles} cycles")


def _tasks_per_hop(spark: SparkSession, num_rows: int) -> int:
    """Choose a task count from the core count and task size limits, capped at the session's shuffle partitions."""
    num_cores = spark.sparkContext.defaultParallelism
    target_tasks = min(
        num_rows // _MIN_ROWS_PER_TASK,
        num_cores * math.ceil(num_rows / (num_cores * _MAX_ROWS_PER_TASK)),
    )
    # With a single partition, Spark would reshuffle the cached edges for every join.
    return max(2, min(get_shuffle_partitions(spark), target_tasks))


class _PartitionedEdges:
    """Edges partitioned once by source and cached, with high-degree sources salted across several partitions."""

    def __init__(self, links: DataFrame, num_partitions: int):
        links = links.withColumnRenamed("source", "node")
        self.hubs = HotKeys(links, ["node"])
        self.links = (
            self.hubs.scatter(links)
            .repartition(num_partitions, *self.hubs.join_columns)
            .persist()
        )

    def pass_on(self, amounts: DataFrame) -> DataFrame:
        """Propagate ``amounts`` along the edges and return the weighted ``amount`` that each ``node`` receives."""
        joined = self.links.join(
            self.hubs.replicate(amounts).hint("shuffle_hash"), self.hubs.join_columns
        )
        return (
            joined.groupBy("target")
            .agg(expr("sum(weight * amount)"))
            .toDF("node", "amount")
        )


def _add_propagated_errors(
    state: DataFrame, hops: Sequence[_PartitionedEdges], num_passes: int
) -> DataFrame:
    """Add columns ``error_1``, ``error_2`` and so on, each obtained by propagating the previous one."""
    propagated = state.select("node", col("error_0").alias("amount"))
    for pass_number in range(1, num_passes + 1):
        for hop in hops:
            propagated = hop.pass_on(propagated)
        # This only truncates the plan. The whole cycle runs as one job, triggered by the checkpoint below.
        propagated = checkpoint(propagated, eager=False)
        state = state.unionByName(
            propagated.toDF("node", f"error_{pass_number}"), allowMissingColumns=True
        )
    # Each task of the union reports the metrics of all passes, so coalesce to make the passes share tasks.
    state = state.coalesce(get_shuffle_partitions(state.sparkSession))
    return checkpoint(
        state.groupBy("node").sum(*state.columns[1:]).toDF(*state.columns).fillna(0.0)
    )


def _apply_optimal_correction(
    state: DataFrame, num_passes: int
) -> tuple[DataFrame, float]:
    """Apply the least-squares combination of a cycle's corrections; return the new state and its residual norm."""
    # Adding corrections[i] to the values subtracts residual_deltas[i] from the residual.
    corrections = [f"error_{i}" for i in range(num_passes)]
    residual_deltas = [f"(error_{i} - error_{i + 1})" for i in range(num_passes)]
    vectors = [*residual_deltas, "error_0"]
    row_indices, col_indices = np.triu_indices(len(vectors))
    dot_products = state.selectExpr(
        *[f"sum({vectors[i]} * {vectors[j]})" for i, j in zip(row_indices, col_indices)]
    )
    gram = np.empty((len(vectors), len(vectors)))
    gram[row_indices, col_indices] = gram[col_indices, row_indices] = (
        dot_products.first()
    )

    norms = np.sqrt(gram.diagonal()[:-1])
    norms[norms == 0] = 1.0
    scaled_gram = gram[:-1, :-1] / np.outer(norms, norms)
    coefficients = (
        np.linalg.lstsq(scaled_gram, gram[:-1, -1] / norms, rcond=1e-13)[0] / norms
    )

    def build_weighted_sum(terms: list[str]) -> str:
        return " + ".join(
            f"{weight:.17e}D * {term}" for weight, term in zip(coefficients, terms)
        )

    update_exprs = (
        f"value + {build_weighted_sum(corrections)} AS value",
        f"error_0 - ({build_weighted_sum(residual_deltas)}) AS error_0",
    )
    state = state.selectExpr("node", *update_exprs)
    # The new residual norm follows from the same dot products, up to floating-point cancellation error.
    weights = np.append(-coefficients, 1.0)
    rounding_error = np.finfo(float).eps * (abs(weights) @ abs(gram) @ abs(weights))
    return state, math.sqrt(abs(weights @ gram @ weights) + rounding_error)
