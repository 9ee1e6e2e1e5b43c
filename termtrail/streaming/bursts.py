"""Detect click bursts by sessionizing each query's clicks with an inactivity gap.

Spark's session windows would send all clicks for a hot query to one task, and would not emit a
session until it closes. This job pre-aggregates clicks into partial sessions to avoid that skew,
and also exposes sessions that are still open.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtrail.functions.times import (
    HOUR,
    is_on_time,
    period_number,
    shift_timestamp,
    utc_day,
)
from termtrail.operators.clicks import filter_complete_clicks
from termtrail.storage.scratch import checkpoint_with_metrics
from termtrail.storage.store import Store, Table
from termtrail.streaming.feeds import write_to_store

# Sessions are partitioned by end date, since only recent ones can still be extended. When a
# session's end date or start time changes, its old row is deleted with a zero-click tombstone.
SESSIONS = Table(
    "stretches",
    "query string, started_at timestamp, ended_at timestamp, clicks long, day date",
    key=("query", "started_at", "day"),
    live="clicks > 0",
    partition_by="day",
)


def _aggregate_sessions(sessions: DataFrame, group_column: str) -> DataFrame:
    merged_sessions = sessions.groupBy("query", group_column).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("clicks").alias("clicks"),
    )
    return merged_sessions.drop(group_column)


def sessionize_clicks(clicks: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate clicks into one partial session per query and time bucket.

    Buckets are ``max_gap`` long, so no gap within a bucket can exceed ``max_gap``.
    """
    click_ts = F.col("clicked_at")
    events = clicks.withColumns(
        {"started_at": click_ts, "ended_at": click_ts, "clicks": F.lit(1)}
    )
    return _aggregate_sessions(
        events.withColumn("slot", period_number(click_ts, max_gap)), "slot"
    )


def merge_sessions(sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each query's sessions that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy("query").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("started_at") > shift_timestamp(previous_end, max_gap)
    flagged = sessions.withColumn("after_pause", is_new_session)
    return _aggregate_sessions(
        flagged.withColumn("burst", F.count_if("after_pause").over(window)), "burst"
    )


def detect_query_bursts(
    clicks: DataFrame,
    store_path: str,
    interval: str | None = None,
    max_gap: timedelta = timedelta(minutes=30),
    max_delay: timedelta = HOUR,
) -> StreamingQuery:
    """Update each query's ``SESSIONS`` from on-time clicks in a ``CLICK_FEED_SCHEMA`` stream."""

    def upsert_sessions(store: Store, batch_df: DataFrame) -> None:
        cutoff = utc_day(shift_timestamp(F.min("started_at"), -max_gap))
        new_df, (min_day,) = checkpoint_with_metrics(
            sessionize_clicks(batch_df, max_gap), cutoff
        )
        if min_day is None:
            return
        recent_days = [
            day for day in store.partitions(SESSIONS) if day >= min_day.isoformat()
        ]
        existing_df = store.read(
            SESSIONS, recent_days, matching=new_df.select("query")
        ).drop("day")
        changes_df = (
            merge_sessions(existing_df.unionByName(new_df), max_gap)
            .unionByName(existing_df.withColumn("clicks", F.lit(0)))
            .groupBy("query", "started_at", utc_day("ended_at").alias("day"))
            .agg(F.max("ended_at").alias("ended_at"), F.max("clicks").alias("clicks"))
        )
        store.upsert(SESSIONS, changes_df)

    valid_df = filter_complete_clicks(clicks).filter(
        is_on_time("clicked_at", max_delay)
    )
    return write_to_store(
        valid_df.select("query", "clicked_at"), store_path, upsert_sessions, interval
    )


def read_bursts(store: Store, min_clicks: int = 5) -> DataFrame:
    """Return sessions with at least ``min_clicks`` clicks, including those still open."""
    return store.read(SESSIONS).filter(F.col("clicks") >= min_clicks).drop("day")
