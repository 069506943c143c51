"""Test that multi-step jobs recover from executor loss by recomputing shuffle files and cached blocks."""

import pytest

from stayreel.plans.movies.queries import debiased_movie_scores
from stayreel.plans.travel.queries import companion_groups, photos_by_date
from stayreel.streaming.queries import stream_closed_visits
from tests.support import (
    assert_rows_equal,
    simulate_executor_loss_after_writes,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "query, uses_cache",
    [
        (photos_by_date, False),
        (companion_groups, False),
        (debiased_movie_scores, True),
        (stream_closed_visits, True),
    ],
)
def test_executor_loss_after_each_write_does_not_affect_results(
    spark, awkward, monkeypatch, query, uses_cache
):
    expected = collect_sorted_rows(query(spark, awkward))
    lost_block_counts = simulate_executor_loss_after_writes(spark, monkeypatch)
    assert_rows_equal(query(spark, awkward), expected)
    assert sum(lost_block_counts) > 0 if uses_cache else lost_block_counts
