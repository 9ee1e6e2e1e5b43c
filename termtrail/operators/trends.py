"""Daily trends in query traffic.

``clicks`` is the output of ``filter_complete_clicks``. Every window here runs over daily totals, so
each window partition holds at most one row per calendar day, even for a hot host or query.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrail.functions.aggregates import argmax
from termtrail.functions.times import is_on_time, utc_day
from termtrail.operators.clicks import count_clicks, click_rank_order
from termtrail.operators.joins import SaltedJoin
from termtrail.operators.ranking import first_per_group
from termtrail.session import task_count
from termtrail.storage.scratch import checkpoint, checkpoint_with_metrics

# Lateness thresholds in minutes, from one minute to three days.
DELAY_STEPS = (1, 10, 60, 360, 1440, 4320)
# Target daily-count rows per task, counting each row once for every window that it falls into.
WINDOW_ROWS_PER_TASK = 500_000


def filter_dated_clicks(clicks: DataFrame) -> DataFrame:
    """Keep clicks with a non-null timestamp and add their UTC ``day``."""
    return clicks.filter(F.col("clicked_at").isNotNull()).withColumn(
        "day", utc_day("clicked_at")
    )


def best_query_history(clicks: DataFrame) -> DataFrame:
    """Return one row per run of consecutive days on which a host had the same top query."""
    daily = count_clicks(filter_dated_clicks(clicks), "day")
    top_queries = first_per_group(daily, ["host", "day"], click_rank_order("query"))
    # Gaps and islands: the day minus the row number is constant within a run.
    row_number = F.row_number().over(Window.partitionBy("host", "query").orderBy("day"))
    return (
        top_queries.withColumn("run", F.unix_date("day") - row_number)
        .groupBy("host", "query", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("clicks").alias("clicks"),
        )
        .select("host", "first_day", "last_day", "query", "clicks")
    )


def rolling_best_query(clicks: DataFrame, days: int = 7) -> DataFrame:
    """Return each host's top query over the trailing ``days`` days, for each day it had clicks."""
    daily, (row_count,) = checkpoint_with_metrics(
        count_clicks(filter_dated_clicks(clicks), "day"), F.count("*")
    )
    salted_join = SaltedJoin(daily.groupBy("host").count(), "host", rows="count")
    # Co-locating the days of each (host, query) lets them explode and aggregate without a shuffle.
    # Set the partition count explicitly, as Spark would size it from the rows before the explode.
    num_partitions = task_count(
        clicks.sparkSession, row_count * days, WINDOW_ROWS_PER_TASK
    )
    rolling_counts = (
        salted_join.deal(daily, by="query")
        .repartition(num_partitions, *salted_join.columns)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(*salted_join.columns, "query", F.date_add("day", "age").alias("day"))
        .agg(F.sum("clicks").alias("clicks"), F.min("age").alias("age"))
    )
    return (
        rolling_counts.groupBy("host", "day")
        .agg(
            argmax("query").alias("best"),
            F.sum("clicks").alias("host_clicks"),
            F.min("age").alias("days_since_click"),
        )
        .filter(F.col("days_since_click") == 0)
        .select("host", "day", "best.query", "best.clicks", "host_clicks")
    )


def trending_queries(
    clicks: DataFrame, min_clicks: int = 5, days: int = 7
) -> DataFrame:
    """Find the days on which a query had more clicks than in the previous ``days`` days combined.

    ``host`` is the query's most-clicked host that day. The log's first ``days`` days have too
    little history for a baseline and are excluded.
    """
    daily = checkpoint(
        count_clicks(filter_dated_clicks(clicks), "day")
        .groupBy("query", "day")
        .agg(F.sum("clicks").alias("clicks"), argmax("host")["host"].alias("host"))
    )
    first_reported_day = daily.select(F.date_add(F.min("day"), days)).scalar()
    prior_window = (
        Window.partitionBy("query").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    )
    return (
        daily.withColumn(
            "prior_clicks", F.zeroifnull(F.sum("clicks").over(prior_window))
        )
        .filter(F.col("day") >= first_reported_day)
        .filter(
            (F.col("clicks") >= min_clicks) & (F.col("clicks") > F.col("prior_clicks"))
        )
        .select("query", "day", "clicks", "prior_clicks", "host")
    )


def count_late_arrivals(
    clicks: DataFrame, minutes: Sequence[int] = DELAY_STEPS
) -> DataFrame:
    """Count late-arriving clicks per day for each ``max_delay_minutes`` threshold."""
    late_counts = (
        F.struct(
            F.lit(max_delay).alias("max_delay_minutes"),
            F.count_if(~is_on_time("clicked_at", timedelta(minutes=max_delay))).alias(
                "late_clicks"
            ),
        )
        for max_delay in minutes
    )
    by_day = filter_dated_clicks(clicks).groupBy("day")
    totals = by_day.agg(
        F.count("*").alias("clicks"), F.array(*late_counts).alias("late")
    )
    return totals.select("day", "clicks", F.inline("late")).select(
        "day",
        "max_delay_minutes",
        "late_clicks",
        (F.col("late_clicks") / F.col("clicks")).alias("late_share"),
    )
