"""Hourly click totals and most-clicked query per host."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtrail.functions.aggregates import argmax
from termtrail.functions.times import HOUR, is_on_time, utc_day, utc_hour
from termtrail.operators.clicks import filter_complete_clicks, count_clicks
from termtrail.storage.scratch import checkpoint_with_metrics
from termtrail.storage.store import NO_COMPACTION, Store, Table
from termtrail.streaming.feeds import CLICK_FEED_SCHEMA, write_to_store

HOURS = Table(
    "hours",
    "host string, hour_start timestamp, host_clicks long, query string, clicks long, day date",
    key=("host", "hour_start"),
    partition_by="day",
)
# Partial hourly click counts from each micro-batch.
BATCH_COUNTS = Table(
    "batch_counts",
    "host string, hour_start timestamp, query string, clicks long, day date",
    partition_by="day",
)
QUARANTINED_CLICKS = Table("set_aside", CLICK_FEED_SCHEMA, max_parts=NO_COMPACTION)


def _aggregate_changed_hours(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the click total and most-clicked query for each (host, hour) present in ``new_df``.

    Changed hours are filtered after aggregation. A join on them would send a hot host to one task.
    """
    flagged_df = new_df.withColumn("changed", F.lit(True))
    aggregates = (
        F.sum("clicks").alias("clicks"),
        F.bool_or("changed").alias("changed"),
    )
    return (
        existing_df.unionByName(flagged_df, allowMissingColumns=True)
        .groupBy("day", "host", "hour_start", "query")
        .agg(*aggregates)
        .groupBy("day", "host", "hour_start")
        .agg(*aggregates, argmax("query").alias("best"))
        .filter("changed")
        .withColumnRenamed("clicks", "host_clicks")
        .select("day", "host", "hour_start", "host_clicks", "best.query", "best.clicks")
    )


def publish_hourly_best_queries(
    clicks: DataFrame,
    store_path: str,
    interval: str | None = None,
    max_delay: timedelta = HOUR,
) -> StreamingQuery:
    """Update ``HOURS`` from a ``CLICK_FEED_SCHEMA`` stream.

    Clicks that are late or have no timestamp go to ``QUARANTINED_CLICKS``. An hour is published on
    its first click and updated as more arrive. Each micro-batch reads and writes only the affected
    day partitions, so its cost does not grow with the table's history.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        on_time = is_on_time("clicked_at", max_delay)
        store.append(QUARANTINED_CLICKS, batch_df.filter(~on_time))

        counts = count_clicks(
            batch_df.filter(on_time), utc_hour("clicked_at").alias("hour_start")
        )
        new_df, (days, min_hour_epoch) = checkpoint_with_metrics(
            counts.withColumn("day", utc_day("hour_start")),
            F.collect_set(F.col("day").cast("string")),
            F.min(F.unix_seconds("hour_start")),
        )
        is_recent = F.col("hour_start") >= F.timestamp_seconds(F.lit(min_hour_epoch))
        store.upsert(
            HOURS,
            _aggregate_changed_hours(
                store.read(BATCH_COUNTS, days).filter(is_recent), new_df
            ),
        )
        store.append(BATCH_COUNTS, new_df)

    return write_to_store(
        filter_complete_clicks(clicks), store_path, process_batch, interval
    )


def read_hours(store: Store) -> DataFrame:
    """Return all published hourly aggregates, including hours still in progress."""
    return store.read(HOURS).drop("day")
