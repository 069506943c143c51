"""Multi-stage operators keep only recomputable state on the executors."""

import pytest

from stayreel.llm.queries import jaccard_join, line_dedup, sharding, token_output
from tests.support import (
    assert_rows_equal,
    simulate_executor_loss_after_writes,
    collect_sorted_rows,
    sample_dir,
)


@pytest.mark.parametrize("query", [jaccard_join, line_dedup, sharding, token_output])
def test_recovers_from_shuffle_file_loss_after_every_write(spark, monkeypatch, query):
    expected = collect_sorted_rows(query(spark, sample_dir("sf0.001")))
    lost_block_counts = simulate_executor_loss_after_writes(spark, monkeypatch)
    assert_rows_equal(query(spark, sample_dir("sf0.001")), expected)
    assert lost_block_counts
