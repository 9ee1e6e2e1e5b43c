"""Emit a single alert when a query reaches a click threshold on a host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtrail.operators.clicks import filter_complete_clicks
from termtrail.operators.ranking import top_k
from termtrail.storage.scratch import checkpoint
from termtrail.storage.store import Store, Table
from termtrail.streaming.feeds import write_to_store

ALERTS = Table(
    "alerts", "host string, query string, first_at timestamp, reached_at timestamp"
)


def raise_min_clicks_alerts(
    clicks: DataFrame,
    store_path: str,
    interval: str | None = None,
    min_clicks: int = 10,
) -> StreamingQuery:
    """Append to ``ALERTS`` from a ``CLICK_FEED_SCHEMA`` stream ordered by ``received_at``.

    ``first_at`` and ``reached_at`` are the arrival times of the first and ``min_clicks``-th click
    for a (host, query) key. Running totals are kept in Spark's state store, so each micro-batch
    processes only its own keys. A batch contains both the updated totals and the new clicks, which
    together identify the click that reached the threshold.
    """
    key_columns = ["host", "query"]

    def append_alerts(store: Store, batch_df: DataFrame) -> None:
        batch_df = checkpoint(batch_df)
        previous_total = F.max("total") - F.count("received_at")
        threshold_crossings = (
            batch_df.groupBy(*key_columns)
            .agg(
                (min_clicks - previous_total).alias("rank"),
                F.max("total").alias("total"),
                F.min("first_at").alias("first_at"),
            )
            .filter((F.col("total") >= min_clicks) & (F.col("rank") >= 1))
        )
        new_clicks = batch_df.filter(F.col("total").isNull()).select(
            *key_columns, "received_at"
        )
        earliest_clicks = top_k(new_clicks, key_columns, ["received_at"], min_clicks)
        alerts = earliest_clicks.join(threshold_crossings, [*key_columns, "rank"])
        store.append(ALERTS, alerts.withColumnRenamed("received_at", "reached_at"))

    click_events = filter_complete_clicks(clicks).select(*key_columns, "received_at")
    totals = click_events.groupBy(*key_columns).agg(
        F.count("*").alias("total"), F.min("received_at").alias("first_at")
    )
    totals_and_clicks = totals.unionByName(click_events, allowMissingColumns=True)
    return write_to_store(totals_and_clicks, store_path, append_alerts, interval)
