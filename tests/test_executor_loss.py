"""Tests that no step depends on executor-local state."""

import pytest

from termtrail.cli import REPORTS
from tests.support import assert_rows, simulate_executor_loss, rows


@pytest.mark.parametrize(
    "name", ["inverted_index", "ranked_vocabulary", "click_graph_distance"]
)
def test_executor_loss_after_each_checkpoint_does_not_change_results(
    spark, awkward_dir, monkeypatch, name
):
    baseline_df = REPORTS[name](spark, awkward_dir)
    expected = rows(baseline_df)
    original_checkpoint = type(baseline_df).checkpoint
    checkpointed_dfs = []

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        checkpointed_dfs.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(type(baseline_df), "checkpoint", checkpoint_with_executor_loss)
    assert_rows(REPORTS[name](spark, awkward_dir), expected)
    assert checkpointed_dfs
