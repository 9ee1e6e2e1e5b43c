"""Compute each host's best query from click logs, as a full or daily incremental job."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtrail.functions.aggregates import argmax
from termtrail.functions.times import DAY, utc_day
from termtrail.operators.clicks import (
    Mode,
    best_query_per_host,
    filter_complete_clicks,
    count_clicks,
    filter_min_clicks,
    click_rank_order,
    parse_clicks,
)
from termtrail.operators.joins import broadcast_if_small
from termtrail.operators.ranking import first_per_group
from termtrail.sinks.tsv import write_tsv
from termtrail.sources.click_logs import read_click_log, read_log_lines
from termtrail.sources.files import list_files
from termtrail.storage.scratch import checkpoint
from termtrail.storage.store import Store, Table

OUTPUT_SCHEMA = "host string, query string, clicks long"

PROCESSED_FILES = Table("counted_files", "path string, day date")
COUNTS = Table("counts", OUTPUT_SCHEMA, key=("host", "query"))
BEST_QUERIES = Table("leaders", f"{OUTPUT_SCHEMA}, leader_since date", key=("host",))


def run_best_query(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_clicks: int = 1,
    mode: Mode = "exact",
    num_files: int | None = None,
    drop_malformed: bool = False,
) -> None:
    """Write each host's best query as a ``host<TAB>query<TAB>count`` line.

    Queries with fewer than ``min_clicks`` clicks are omitted. A malformed line fails the run unless
    ``drop_malformed`` is set. The output directory must not exist yet. See ``best_query_per_host``
    for ``mode``.
    """
    clicks = read_click_log(spark, input_path, "drop" if drop_malformed else "fail")
    best_queries = best_query_per_host(
        count_clicks(filter_complete_clicks(clicks)), mode
    )
    write_tsv(
        filter_min_clicks(best_queries, min_clicks), output_path, ["host"], num_files
    )


def update_best_queries(
    spark: SparkSession, input_path: str, store_path: str, through: date | None = None
) -> None:
    """Incrementally update ``COUNTS`` and ``BEST_QUERIES`` from unprocessed log files.

    Best queries are determined at the end of each UTC day, so only files that landed on or before
    the completed day ``through`` (default: yesterday) are processed. A multi-day backfill gives the
    same result as daily runs. All tables are updated in one commit, so the job is idempotent.
    """
    store = Store(spark, store_path)
    processed_files = store.read(PROCESSED_FILES)
    pending_files = (
        list_files(spark, input_path)
        .select("path", utc_day("landed_at").alias("day"))
        .filter(F.col("day") <= (through or datetime.now(UTC).date() - DAY))
        .join(processed_files, "path", "left_anti")
    )
    new_files = checkpoint(pending_files)
    # Collecting is safe: Spark already keeps the paths of scanned files on the driver.
    paths = new_files.select("path").toArrow()["path"].to_pylist()
    if not paths:
        return

    lines = read_log_lines(spark, input_path, paths).join(
        broadcast_if_small(new_files), "path"
    )
    # Late-arriving files cannot change a past day's best query, so assign them to the latest
    # processed day.
    day = F.greatest("day", processed_files.select(F.max("day")).scalar())
    clicks = filter_complete_clicks(
        parse_clicks(lines.withColumn("day", day), on_malformed="drop")
    )
    _merge_daily_counts(store, checkpoint(count_clicks(clicks, "day")))
    store.append(PROCESSED_FILES, new_files)
    store.commit()


def _merge_daily_counts(store: Store, daily_counts: DataFrame) -> None:
    # Stored counts have a null day, so they sort first. Each window partition is bounded by the
    # number of days in the run.
    running_total = F.sum("clicks").over(
        Window.partitionBy("host", "query").orderBy("day")
    )
    stored_counts = store.read(COUNTS, matching=daily_counts.select("host", "query"))
    cumulative = checkpoint(
        daily_counts.unionByName(stored_counts, allowMissingColumns=True)
        .withColumn("clicks", running_total)
        .filter(F.col("day").isNotNull())
    )
    daily_best = first_per_group(cumulative, ["host", "day"], click_rank_order("query"))
    stored_best = store.read(BEST_QUERIES, matching=daily_counts.select("host"))
    candidates = daily_best.unionByName(
        stored_best.withColumnRenamed("leader_since", "day")
    )
    store.upsert(BEST_QUERIES, _get_current_best_queries(candidates))
    store.upsert(
        COUNTS, cumulative.groupBy("host", "query").agg(F.max("clicks").alias("clicks"))
    )


def _get_current_best_queries(candidates: DataFrame) -> DataFrame:
    """Return each host's current best query and the day it last became the best.

    ``candidates`` holds cumulative ``(host, query, clicks)`` as of each ``day``. Counts never
    decrease, so the best query at the end of a day is the top candidate up to that day.
    """
    host_window = Window.partitionBy("host").orderBy("day")
    best_query_changed = ~F.col("leader").eqNullSafe(F.lag("leader").over(host_window))
    return (
        candidates.withColumn("leader", argmax("query").over(host_window)["query"])
        .withColumn("takeover", F.when(best_query_changed, F.col("day")))
        .groupBy("host")
        .agg(argmax("query").alias("best"), F.max("takeover").alias("leader_since"))
        .select("host", "best.query", "best.clicks", "leader_since")
    )
