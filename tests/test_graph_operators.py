"""Test graph operators and the jobs that use them against NumPy and brute-force reference implementations."""

import math
import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from stayreel.operators.fixed_point import solve_fixed_point
from stayreel.operators.graphs import connected_components, page_rank
from stayreel.operators.proximity import cluster_by_proximity
from stayreel.plans.movies.offsets import compute_bias_adjusted_scores
from stayreel.plans.movies.queries import debiased_movie_scores
from stayreel.plans.movies.sql import FINITE_RATINGS
from stayreel.plans.places.queries import place_rank
from stayreel.plans.places.sql import PLACE_TRAILS
from stayreel.session import temporary_settings
from tests.support import (
    assert_rows_equal,
    get_query_plan,
    collect_sorted_rows,
    fetch_sql_rows,
    capture_write_plans,
)


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def dense_page_rank(nodes: list, edges: list[tuple]) -> dict:
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes.index(target), nodes.index(source)] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


@pytest.mark.parametrize("edges_per_block", [1, 7, 1_000])
def test_connected_components_with_chain_star_and_self_loop(spark, edges_per_block):
    edges = [
        *pairwise(range(120)),
        *[(500, leaf) for leaf in range(300, 380)],
        (900, 900),
        (7, 6),
        (7, 6),
    ]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        actual_df = connected_components(
            spark.createDataFrame([*edges, (None, 1)], "a long, b long"),
            edges_per_block,
        )
    assert_rows_equal(
        actual_df,
        [(node, min(component)) for component in components for node in component],
    )


def test_medium_graph_is_contracted_before_coalescing_to_one_task(
    spark, as_if_large, monkeypatch
):
    edges_df = spark.range(30_000).selectExpr("id AS a", "id + 3 AS b")
    row_counts, coalesce = [], type(edges_df).coalesce
    monkeypatch.setattr(
        type(edges_df),
        "coalesce",
        lambda df, n: row_counts.append(df.count()) or coalesce(df, n),
    )
    assert_rows_equal(
        connected_components(edges_df), [(node, node % 3) for node in range(30_003)]
    )
    assert 0 < max(row_counts) <= 10_000


def test_page_rank_with_hub_dangling_and_isolated_nodes(spark, as_if_large):
    rng = random.Random(5)
    edges = [(0, leaf) for leaf in range(1, 40)] + [
        (rng.randrange(25), rng.randrange(6)) for _ in range(80)
    ]
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in edges], "source long, target long, weight long"
    )
    scores = dict(
        collect_sorted_rows(page_rank(spark.range(41).toDF("node"), edges_df))
    )
    assert scores == pytest.approx(dense_page_rank(list(range(41)), edges), rel=1e-8)


def test_non_convergence_raises_and_restores_spark_config(spark):
    self_loop_df = spark.createDataFrame(
        [(1, 1, 1.0)], "source int, target int, weight double"
    )
    with pytest.raises(ArithmeticError):
        solve_fixed_point(
            [self_loop_df],
            spark.createDataFrame([(1, 1.0)], "node int, constant double"),
            max_cycles=1,
        )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_place_rank(spark, awkward):
    routes = [route for (route,) in fetch_sql_rows(PLACE_TRAILS, awkward)]
    edges = [(a, b) for route in routes for a, b in pairwise(route) if a != b]
    expected = dense_page_rank(
        sorted({place for route in routes for place in route}), edges
    )
    assert dict(collect_sorted_rows(place_rank(spark, awkward))) == pytest.approx(
        expected, rel=1e-8
    )


def test_debiased_scores_match_ridge_regression(spark, dataset):
    users, movies, ratings = zip(*fetch_sql_rows(FINITE_RATINGS, dataset))
    movie_ids, movie_index, counts = np.unique(
        movies, return_inverse=True, return_counts=True
    )
    user_index = np.unique(users, return_inverse=True)[1] + len(movie_ids)
    design = np.zeros((len(ratings), user_index.max() + 1))
    design[np.arange(len(ratings)), movie_index] = design[
        np.arange(len(ratings)), user_index
    ] = 1
    global_mean = np.mean(ratings)
    biases = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (ratings - global_mean),
    )

    actual = collect_sorted_rows(debiased_movie_scores(spark, dataset))
    assert [row[:2] for row in actual] == list(zip(movie_ids, counts))
    assert [row[2] for row in actual] == pytest.approx(
        global_mean + biases[: len(movie_ids)], abs=1e-8
    )


def test_debiased_scores_broadcast_neither_users_nor_movies(spark, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    scores_df = compute_bias_adjusted_scores(
        spark.range(6).selectExpr(
            "id % 3 AS user_id", "id % 2 AS movie_id", "id % 2 * 2D AS rating"
        )
    )
    assert_rows_equal(scores_df, [(0, 3, 1 - 3 / 13), (1, 3, 1 + 3 / 13)])
    assert plans and not any(
        "Broadcast" in plan for plan in [*plans.values(), get_query_plan(scores_df)]
    )


def test_fixed_point_iterations_keep_tasks_per_stage_bounded(spark):
    nodes_df = spark.range(10, numPartitions=1)
    tracker = spark.sparkContext.statusTracker()
    edges_df = nodes_df.selectExpr(
        "id AS source", "(id + 1) % 10 AS target", "0.5D AS weight"
    )
    prior_job_ids = set(tracker.getJobIdsForGroup())
    solution_df = solve_fixed_point(
        [edges_df], nodes_df.selectExpr("id AS node", "1D AS constant")
    )
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - prior_job_ids
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= 8
    assert_rows_equal(solution_df, [(node, 2.0) for node in range(10)])


def great_circle_distance_km(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    cosine = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
        lat_b
    ) * math.cos(lon_a - lon_b)
    return 6371 * math.acos(max(-1.0, min(1.0, cosine)))


@pytest.mark.parametrize("most_comparisons", [1, 4_096])
def test_proximity_clusters_across_antimeridian_and_pole(spark, most_comparisons):
    rng = random.Random(6)
    centres = [(rng.uniform(-1.5, 1.5), rng.uniform(178.5, 181.5)) for _ in range(30)]
    points = [
        (lat + rng.gauss(0, 0.03), (lon + rng.gauss(0, 0.03) + 180) % 360 - 180)
        for lat, lon in centres
        for _ in range(8)
    ]
    points += [(90.0, 0.0), (90.0, 77.0), (89.7, -120.0), (89.0, 60.0), points[0]]
    edges = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if great_circle_distance_km(points[a], points[b]) <= 50
    ]

    indexed_points = [(n, *point) for n, point in enumerate(points)]
    points_df = spark.createDataFrame(
        indexed_points, "n int, latitude double, longitude double"
    )
    labels = {
        row.n: row.cluster
        for row in cluster_by_proximity(points_df, 50, most_comparisons).collect()
    }
    actual = {
        frozenset(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }
    assert actual == reference_connected_components(range(len(points)), edges)
