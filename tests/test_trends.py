"""Tests that rolling window aggregation runs in tasks of bounded size."""

from termtrail.operators import joins, trends
from tests.support import assert_rows, at, day, collect_shuffle_metrics


def test_rolling_window_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(trends, "WINDOW_ROWS_PER_TASK", 500)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 50)
    clicks = [
        ("hot", f"q{n}", at(day_offset)) for n in range(500) for day_offset in (0, 6, 7)
    ]
    clicks += [("hot", "q7", at(0)), ("cold", "", at(3))]
    result_df = trends.rolling_best_query(
        spark.createDataFrame(clicks, ["host", "query", "clicked_at"])
    )
    assert (
        max(shuffle.partitions for shuffle in collect_shuffle_metrics(result_df))
        >= 7 * 1500 / 500
    )
    expected = [
        ("hot", day(0), "q7", 2, 501),
        ("hot", day(6), "q7", 3, 1001),
        ("hot", day(7), "q0", 2, 1000),
        ("cold", day(3), "", 1, 1),
    ]
    assert_rows(result_df, expected)
