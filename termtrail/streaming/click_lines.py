"""Jobs that consume raw click lines (``LINE_FEED_SCHEMA``) from an at-least-once queue."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtrail.functions.times import utc_day
from termtrail.operators.clicks import (
    best_query_per_host,
    count_clicks,
    parse_clicks,
    with_host,
)
from termtrail.storage.scratch import checkpoint
from termtrail.storage.store import NO_COMPACTION, Store, Table
from termtrail.streaming.feeds import write_to_store

CLICKS = Table(
    "clicks",
    "line_id long, day date, query string, url string, host string",
    partition_by="day",
    max_parts=NO_COMPACTION,
)
QUARANTINE = Table(
    "quarantine",
    "line_id long, line string, received_at timestamp",
    max_parts=NO_COMPACTION,
)
BEST_QUERIES = Table(
    "best_queries", "host string, query string, clicks long", key=("host",)
)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["line_id"].to_numpy(), return_index=True)[1])


def deduplicate_line_stream(lines: DataFrame, horizon: str | None = None) -> DataFrame:
    """Deduplicate a stream by ``line_id``.

    By default all IDs are kept in state, which is exact for any arrival order. A ``horizon`` such
    as ``"14 days"`` sets a watermark on ``received_at``: older IDs are evicted from state and older
    messages are dropped.
    """
    # Streaming deduplication has no map-side step, so a heavily duplicated message would skew one
    # task. Deduplicate within each Arrow batch before the shuffle.
    pre_deduped = lines.mapInArrow(_deduplicate_batches, lines.schema)
    if horizon is None:
        return pre_deduped.dropDuplicates(["line_id"])
    return pre_deduped.withWatermark("received_at", horizon).dropDuplicates(
        ["line_id", "received_at"]
    )


def load_click_lines(
    lines: DataFrame,
    store_path: str,
    interval: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Deduplicate messages and append them to ``CLICKS``, or to ``QUARANTINE`` if malformed.

    A click's ``day`` is the UTC date of ``clicked_at``, or of ``received_at`` if that is null.
    """

    def append_batch(store: Store, batch_df: DataFrame) -> None:
        parsed = parse_clicks(checkpoint(batch_df), "line", on_malformed="mark")
        day = utc_day(F.coalesce("clicked_at", "received_at"))
        clicks = with_host(parsed.filter("valid")).withColumn("day", day)
        store.append(CLICKS, clicks.hint("rebalance", "day"))
        store.append(QUARANTINE, parsed.filter(~F.col("valid")))

    return write_to_store(
        deduplicate_line_stream(lines, horizon), store_path, append_batch, interval
    )


def track_best_queries(
    lines: DataFrame,
    store_path: str,
    interval: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Maintain each host's most-clicked query in ``BEST_QUERIES``."""
    clicks = parse_clicks(
        lines.select("line_id", "received_at", "line"), "line", "drop"
    )
    totals = count_clicks(
        deduplicate_line_stream(with_host(clicks).drop("url"), horizon)
    )

    def upsert_best_queries(store: Store, batch_df: DataFrame) -> None:
        # Counts only increase, so the top query is either the stored one or one just updated.
        candidates = checkpoint(best_query_per_host(batch_df)).withColumn(
            "is_new", F.lit(True)
        )
        existing = store.read(BEST_QUERIES, matching=candidates.select("host"))
        best = best_query_per_host(
            candidates.unionByName(existing, allowMissingColumns=True)
        )
        store.upsert(BEST_QUERIES, best.filter("is_new"))

    return write_to_store(totals, store_path, upsert_best_queries, interval)
