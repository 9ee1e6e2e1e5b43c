"""Load click log files into a table partitioned by day, quarantining malformed lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.functions.times import utc_day
from termtrail.operators.clicks import parse_clicks, with_host
from termtrail.sources.click_logs import locate_malformed_lines, read_log_lines
from termtrail.sources.files import list_files
from termtrail.storage.scratch import cached, checkpoint_with_metrics
from termtrail.storage.store import Store, Table

FILES = Table("files", "path string, day date")
CLICKS = Table(
    "clicks",
    "path string, query string, url string, host string, day date",
    partition_by="day",
)
QUARANTINE = Table(
    "quarantine", "path string, line_no long, line string, day date", partition_by="day"
)


def load_click_logs(
    spark: SparkSession, input_path: str, store_path: str, days: Sequence[date] = ()
) -> None:
    """Load the files that landed on the given UTC ``days`` (default: all days that have files).

    Those days are overwritten atomically across all three tables. Other days are unchanged.
    """
    store = Store(spark, store_path)
    day = utc_day("landed_at")
    file_listing = list_files(spark, input_path).select("path", day.alias("day"))
    files, (days_with_files,) = checkpoint_with_metrics(
        file_listing, F.collect_set("day")
    )
    days = list(days or days_with_files)
    partitions = [loaded_day.isoformat() for loaded_day in days]

    with cached(read_log_lines(spark, input_path).filter(day.isin(days))) as lines:
        clicks = with_host(parse_clicks(lines, on_malformed="drop"))
        store.replace(CLICKS, clicks.withColumn("day", day), partitions)
        store.replace(
            QUARANTINE, locate_malformed_lines(lines).withColumn("day", day), partitions
        )

    is_target_day = F.col("day").isin(days)
    inventory = (
        store.read(FILES)
        .filter(~is_target_day)
        .unionByName(files.filter(is_target_day))
    )
    store.replace(FILES, inventory)
    store.commit()


def load_report(store: Store) -> DataFrame:
    """Count loaded lines, rejected lines and distinct hosts per file, including empty files."""
    loaded_stats = (
        store.read(CLICKS)
        .groupBy("path", "day")
        .agg(F.count("*").alias("loaded"), F.count_distinct("host").alias("hosts"))
    )
    rejected_stats = (
        store.read(QUARANTINE)
        .groupBy("path", "day")
        .agg(F.count("*").alias("rejected"), F.min("line_no").alias("first_rejected"))
    )
    return (
        store.read(FILES)
        .join(loaded_stats, ["path", "day"], "left")
        .join(rejected_stats, ["path", "day"], "left")
        .fillna(0, ["loaded", "rejected", "hosts"])
        .select("path", "day", "loaded", "rejected", "first_rejected", "hosts")
    )
