"""SparkSession setup for the CLI and configuration helpers for operators."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession


def build_session(app_name: str = "termtrail", **settings: str) -> SparkSession:
    """Get or create a session. Set master, memory and shuffle partitions via ``spark-submit``."""
    conf = SparkConf().setAppName(app_name)
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.ui.enabled", "false")
    conf.set("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    return SparkSession.builder.config(
        conf=conf.setAll(list(settings.items()))
    ).getOrCreate()


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, based on default parallelism."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return a multiple of the core count that gives each task at most ``max_per_task`` units."""
    cores = core_count(spark)
    return cores * max(1, math.ceil(total_size / (max_per_task * cores)))


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count before adaptive query execution coalesces partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
