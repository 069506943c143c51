"""Test that operators that prune candidate pairs match a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence

from stayreel.operators import cooccurrence
from stayreel.operators.cooccurrence import TuningConfig, frequent_pairs
from stayreel.operators.pairs import generate_tiled_pairs
from stayreel.operators.recurring_crowds import recurring_pairs
from stayreel.operators.similar_sets import find_similar_set_edges, find_similar_sets
from stayreel.operators.top_partners import find_top_partners
from stayreel.plans.travel.companions import build_companion_edges
from tests.support import assert_rows_equal, collect_sorted_rows


def create_memberships_df(spark, sets: dict[int, set[int]]):
    rows = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    return spark.createDataFrame(
        [*rows, *rows[:9], (None, 1), (1, None)], "name long, element long"
    )


def overlap_and_jaccard(left: set, right: set) -> tuple[int, float]:
    return len(left & right), len(left & right) / len(left | right)


@pytest.fixture
def work(monkeypatch):
    """Record the number of list ``entries`` scanned and ``pairs`` materialized by each pair search."""
    original_count = cooccurrence._count
    metrics = {"entries": [], "pairs": []}

    def count_with_metrics(inputs, entries, tuning):
        pairs_df = original_count(inputs, entries, tuning)
        metrics["entries"].append(entries)
        metrics["pairs"].append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(cooccurrence, "_count", count_with_metrics)
    return metrics


@pytest.mark.parametrize("list_length", [1, 4, 100])
def test_tiling_generates_each_pair_exactly_once(spark, list_length):
    sizes = {"large": 30, "small": 3, "lone": 1}
    members_df = spark.createDataFrame(
        [(g, m) for g, size in sizes.items() for m in range(size)], "g string, m int"
    )
    expected = [
        (group, *pair)
        for group, size in sizes.items()
        for pair in combinations(range(size), 2)
    ]
    assert_rows_equal(
        generate_tiled_pairs(members_df, ["g"], "m", list_length), expected
    )


@pytest.mark.parametrize(
    "operator, at_least, tuning",
    [
        (frequent_pairs, 3, TuningConfig()),
        (frequent_pairs, 1, TuningConfig(list_length=1, lookup_cost=0)),
        (
            frequent_pairs,
            2,
            TuningConfig(list_length=2, lookup_cost=0, entries_per_bucket=1),
        ),
        (frequent_pairs, 3, TuningConfig(list_length=2, lookup_cost=0)),
        (
            frequent_pairs,
            3,
            TuningConfig(list_length=8, lookup_cost=0.4, entries_per_bucket=70),
        ),
        (recurring_pairs, 2, TuningConfig(list_length=2, lookup_cost=0)),
        (recurring_pairs, 3, TuningConfig(list_length=8, lookup_cost=1)),
    ],
)
def test_frequent_pairs(spark, operator, at_least, tuning):
    rng = random.Random(2)
    days = rng.choices(range(14), weights=range(14, 0, -1), k=330)
    rows = [(rng.randrange(40), day, rng.choice("xxxyz")) for day in days]
    visits = defaultdict(set)
    for member, day, place in rows:
        visits[member].add((day, place))
    shared_days = {
        (a, b): {day for day, _ in visits[a] & visits[b]}
        for a, b in combinations(sorted(visits), 2)
    }
    expected = [
        (*pair, len(days), min(days), max(days))
        for pair, days in shared_days.items()
        if len(days) >= at_least
    ]

    presence_df = spark.createDataFrame(
        [*rows, (1, None, "x"), (None, 1, "x")], "who int, day int, place string"
    )
    assert_rows_equal(
        operator(presence_df, "who", "day", at_least, ["place"], tuning), expected
    )


def test_members_below_min_support_are_pruned_before_pairing(spark):
    """Pairing all 200,000 members on both days would generate 40 billion rows."""
    large_groups_df = spark.range(200_000).select(
        col("id").alias("who"), explode(lit([1, 2])).alias("day")
    )
    small_group_df = spark.createDataFrame(
        [(5, 9), (6, 9), (-1, 9)], large_groups_df.schema
    )
    assert_rows_equal(
        frequent_pairs(large_groups_df.union(small_group_df), "who", "day", 3),
        [(5, 6, 3, 1, 9)],
    )


@pytest.mark.parametrize("hub_size", [4, 25, 52, 1_000])
def test_find_top_partners(spark, hub_size):
    rng = random.Random(3)
    probabilities = [1.0, 0.95, 0.8, 0.8, 0.7, 0.6] + [0.06] * 40
    sets = {
        set_id: {e for e, p in enumerate(probabilities) if rng.random() < p}
        for set_id in range(60)
    }
    partners = defaultdict(list)
    for a, b in permutations(sets, 2):
        overlap, similarity = overlap_and_jaccard(sets[a], sets[b])
        if overlap >= 4:
            partners[a].append((-similarity, b, overlap))
    expected = [
        (a, b, overlap, -neg_similarity, rank)
        for a, candidates in partners.items()
        for rank, (neg_similarity, b, overlap) in enumerate(sorted(candidates)[:2], 1)
    ]
    assert_rows_equal(
        find_top_partners(
            create_memberships_df(spark, sets), "name", "element", 2, 4, hub_size
        ),
        expected,
    )


def test_elements_shared_by_all_sets_do_not_cause_pair_explosion(spark):
    """All 1.25 billion pairs of these sets qualify; ties are broken by lowest ID."""
    memberships_df = spark.range(50_000).select(
        col("id").alias("name"), explode(lit([1, 2, 3])).alias("element")
    )
    top_partners_df = find_top_partners(
        memberships_df, "name", "element", k=1, min_shared=3
    )
    assert_rows_equal(
        top_partners_df.groupBy("b", "shared", "similarity").count(),
        [(0, 3, 1.0, 49_999), (1, 3, 1.0, 1)],
    )


@pytest.mark.parametrize("crowd", [1, 1_000])
def test_find_similar_sets(spark, crowd):
    rng = random.Random(4)
    base_sets = [
        set(range(4)) | set(rng.sample(range(4, 200), rng.randrange(2, 20)))
        for _ in range(25)
    ]
    sets = {
        set_id: base_sets[set_id % 25] ^ set(rng.sample(range(200), rng.randrange(5)))
        for set_id in range(150)
    }
    eligible_ids = [set_id for set_id, elements in sets.items() if len(elements) >= 8]
    scored_pairs = [
        (a, b, *overlap_and_jaccard(sets[a], sets[b]))
        for a, b in combinations(eligible_ids, 2)
    ]
    expected = {pair for pair in scored_pairs if pair[3] >= 0.7}

    actual = collect_sorted_rows(
        find_similar_sets(
            create_memberships_df(spark, sets),
            "name",
            "element",
            0.7,
            min_size=8,
            crowd=crowd,
        )
    )
    assert len(set(actual)) == len(actual)
    assert set(actual) <= expected
    assert len(actual) >= 0.99 * len(expected) > 100


def test_sets_just_below_similarity_threshold_are_pruned_before_pairing(spark):
    """Nearly all pairs share 8 of their 12 elements, so MinHash alone would generate 200 million candidate pairs."""
    elements = expr(
        "explode(concat(sequence(-8L, -1L), array(2 * id, if(id = 7, 1, 2 * id + 1))))"
    ).alias("element")
    actual_df = find_similar_sets(
        spark.range(20_000).select("id", elements), "id", "element", 0.7
    )
    assert_rows_equal(actual_df, [(0, 7, 9, 9 / 11)])


def test_recurring_pairs_cost_scales_with_output_size(spark, work):
    """Groups have 900+ members on each of five days. Routes are quadratics mod 31, so only identical ones co-occur three times."""
    route_expr = (
        "(id % 31 * day * day + id div 31 % 31 * day + id div 961) % 31 AS place"
    )
    presence_df = (
        spark.range(31**3 + 1)
        .withColumn("day", explode(sequence(lit(1), lit(5))))
        .selectExpr("*", route_expr)
    )
    assert_rows_equal(
        recurring_pairs(presence_df, "id", "day", 3, ["place"]), [(0, 31**3, 5, 1, 5)]
    )
    assert sum(work["entries"]) < 1_000


def test_unrelated_hubs_do_not_increase_materialized_pairs(spark, work):
    rng = random.Random(5)
    sets = {set_id: set(rng.sample(range(60), 12)) for set_id in range(40)}
    sets_with_hubs = sets | {set_id: {-1, -2, -3, -4} for set_id in range(100, 200)}
    for input_sets in (sets, sets_with_hubs):
        find_top_partners(
            create_memberships_df(spark, input_sets),
            "name",
            "element",
            k=2,
            min_shared=5,
            hub_size=50,
        )
    assert work["pairs"][0] == work["pairs"][1] > 0


def test_identical_sets_produce_one_edge_per_duplicate(spark):
    memberships_df = spark.range(100_000).withColumn(
        "element", explode(sequence(lit(1), lit(10)))
    )
    assert_rows_equal(
        find_similar_set_edges(memberships_df, "id", "element", 0.7)
        .groupBy("a")
        .count(),
        [(0, 99_999)],
    )


def test_identical_itineraries_produce_one_edge_per_companion(spark):
    dates_expr = "explode(array('2020-1-1 0:0:0', '2020-1-2 0:0:0', '2020-1-3 0:0:0')) AS date_taken"
    photos_df = spark.range(100_000).selectExpr(
        "string(id) AS owner", "'ship' AS place_id", dates_expr
    )
    assert_rows_equal(
        build_companion_edges(photos_df).groupBy("a").count(), [("0", 99_999)]
    )
