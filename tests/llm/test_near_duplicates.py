import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, concat_ws, explode, lit

from stayreel.llm import neighbourhoods
from stayreel.llm.chosen_path import ChosenPathConfig, find_candidate_edges
from stayreel.llm.near_duplicates import drop_near_duplicates, similarity_classes
from stayreel.llm.queries import jaccard_join
from stayreel.llm.shingles import compute_minhashes, compute_overlap_matrix
from stayreel.sources.dataset import load_table
from tests.llm.support import (
    create_documents_df,
    build_edge_case_rows,
    generate_random_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[pos : pos + 5]) for pos in range(max(1, len(words) - 4))}


def brute_force_similarity_classes(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    degrees = [0] * len(rows)
    components = [{node} for node in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if 9 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b])
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    class_ids = [
        min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        for component in components
    ]
    return [
        (row[0], class_id, len(component), degree)
        for row, class_id, component, degree in zip(
            rows, class_ids, components, degrees
        )
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_random_text(rng, 1)
    return " ".join(words)


def generate_near_duplicate_texts() -> list[str]:
    """Generate near-duplicates around the threshold, a revision chain with dissimilar ends, and texts sharing a passage."""
    rng = random.Random(5)
    base = generate_random_text(rng, 120)
    passage = generate_random_text(rng, 40)
    chain = [generate_random_text(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    near_duplicates = [
        apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(70)
    ]
    shared_passage_texts = [
        f"{passage} {generate_random_text(rng, 25)}" for _ in range(70)
    ]
    # These two share 8 of 10 distinct shingles (Jaccard similarity 0.8).
    at_threshold = ["a b c d e f g h i j k l m", "A b c d e f g h i j k  l n"]
    return [*near_duplicates, *chain, *shared_passage_texts, *at_threshold]


@pytest.mark.parametrize(
    "search, texts_per_tile",
    [(ChosenPathConfig(), 800), (ChosenPathConfig(bucket_limit=12), 20)],
)
def test_similarity_classes_and_edge_counts_match_brute_force(
    spark, search, texts_per_tile
):
    rows = [*enumerate(generate_near_duplicate_texts(), 1_000), *build_edge_case_rows()]
    result = similarity_classes(
        create_documents_df(spark, rows), search=search, texts_per_tile=texts_per_tile
    )
    assert_rows_equal(result, brute_force_similarity_classes(rows))


def test_tile_routing_counts_each_edge_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "_FEW_TILES", 1)
    rows = [*enumerate(generate_near_duplicate_texts(), 1_000), *build_edge_case_rows()]
    assert_rows_equal(
        similarity_classes(create_documents_df(spark, rows), texts_per_tile=1),
        brute_force_similarity_classes(rows),
    )


def test_jaccard_join_matches_brute_force_on_sample(spark, sample):
    rows = collect_sorted_rows(
        load_table(spark, sample, "documents").select("doc_id", "text")
    )
    assert_rows_equal(jaccard_join(spark, sample), brute_force_similarity_classes(rows))


def test_overlap_matrix_is_exact():
    texts = [*generate_near_duplicate_texts(), "a a a a a a a a", ""]
    shingle_sets = list(map(shingles, texts))
    assert compute_overlap_matrix(pa.array(texts), 5).tolist() == [
        [len(left & right) for right in shingle_sets] for left in shingle_sets
    ]


def create_minhash_df(spark, texts: list[str]):
    return spark.createDataFrame(
        list(enumerate(compute_minhashes(pa.array(texts), 5))),
        "node bigint, sketch binary",
    )


@pytest.mark.parametrize("recall", [0.8, 0.999])
def test_meets_target_recall_for_pairs_at_threshold(spark, recall):
    rng = random.Random(7)
    # Each pair shares 80 of 100 distinct shingles (Jaccard similarity 0.8).
    pairs = [
        (text, f"{text} {generate_random_text(rng, 20)}")
        for text in (generate_random_text(rng, 84) for _ in range(2_000))
    ]
    edges = find_candidate_edges(
        create_minhash_df(spark, [text for pair in pairs for text in pair]),
        ChosenPathConfig(recall=recall),
    )
    assert edges.filter("a div 2 = b div 2").distinct().count() >= recall * len(pairs)


def test_deeper_runs_contribute_less_recall():
    config = ChosenPathConfig()
    required_runs = config.runs_missing([])
    assert (
        config.runs_missing([4] * required_runs)
        == 0
        < config.runs_missing([20] * required_runs)
    )


def test_candidate_count_is_linear_for_dense_cluster(spark):
    rng = random.Random(9)
    base = generate_random_text(rng, 200)
    edges = find_candidate_edges(
        create_minhash_df(
            spark, [apply_random_edits(rng, base, 1) for _ in range(5_000)]
        ),
        ChosenPathConfig(),
    )
    assert edges.select(explode(array("a", "b"))).distinct().count() == 5_000
    assert edges.count() < 100 * 5_000


def test_deduplication_keeps_only_first_document_per_class(spark, as_if_large):
    text = generate_random_text(random.Random(1), 100)
    duplicates = [(doc_id, text) for doc_id in range(10, 60)]
    rows = [
        *duplicates,
        (3, f"{text} more"),
        (3, f"{text} more"),
        (3, "other"),
        (None, ""),
        (8, None),
    ]
    assert_rows_equal(
        drop_near_duplicates(create_documents_df(spark, rows)),
        [(3, f"{text} more"), (3, "other"), (None, "")],
    )


def test_links_dense_cluster_core_without_pairwise_comparison(spark):
    """Comparing all 800 million pairs of these near-duplicates would be prohibitively slow."""
    template = generate_random_text(random.Random(11), 60)
    cluster_docs = (
        spark.range(40_000)
        .select("id", concat_ws(" ", lit(template), "id"))
        .toDF("doc_id", "text")
    )
    # This text shares 57 of 71 shingles with the first near-duplicate, and 56 of 72 with the others.
    outlier_doc = create_documents_df(
        spark, [(-1, f"{template} 0 {generate_random_text(random.Random(12), 14)}")]
    )
    counts = (
        similarity_classes(cluster_docs.union(outlier_doc))
        .groupBy("class_id", "class_size", "n_links")
        .count()
    )
    assert_rows_equal(
        counts,
        [(-1, 40_001, 1, 1), (-1, 40_001, 39_999, 39_999), (-1, 40_001, 40_000, 1)],
    )


def test_long_revision_chain_compares_only_neighbours(spark, monkeypatch):
    """Each text is a 100-shingle sliding window with stride 5, so it links to two on either side. The chain spans 79 tiles."""
    original_compare = neighbourhoods._compare
    row_counts = []

    def compare_spy(tiled, *args):
        row_counts.append(tiled.count())
        return original_compare(tiled, *args)

    monkeypatch.setattr(neighbourhoods, "_compare", compare_spy)
    chain = spark.range(20_000).selectExpr(
        "id AS doc_id", "array_join(sequence(5 * id, 5 * id + 103), ' ') AS text"
    )
    counts = (
        similarity_classes(chain).groupBy("class_id", "class_size", "n_links").count()
    )
    assert_rows_equal(
        counts, [(0, 20_000, 2, 2), (0, 20_000, 3, 2), (0, 20_000, 4, 19_996)]
    )
    assert sum(row_counts) < 10 * 20_000
