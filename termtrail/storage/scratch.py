"""Materialize intermediate results on shared storage so that they survive executor loss."""

import itertools
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from termtrail.session import default_settings
from termtrail.storage.folders import Location

# Writes a DataFrame to storage and returns a DataFrame backed by the written files.
Materializer = Callable[[DataFrame], DataFrame]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Keep row groups small, even with multi-megabyte rows, to bound memory usage during scans.
_COMPRESSED_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="termtrail-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path on shared storage, valid until the application ends."""
    return f"{Location(spark, get_checkpoint_dir(spark)).temporary_child('termtrail')}/{name}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that consumers can reuse the computed partitions."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def partitioned_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that aggregations and joins on the partition keys avoid a shuffle.

    Adaptive query execution (AQE) is temporarily disabled because checkpoints computed with it
    lose their partitioning metadata.
    """
    conf = rows.sparkSession.conf
    original_aqe_setting = conf.get(_AQE_ENABLED_KEY)
    try:
        conf.set(_AQE_ENABLED_KEY, "false")
        return checkpoint(rows)
    finally:
        conf.set(_AQE_ENABLED_KEY, original_aqe_setting)


def checkpoint_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Return a checkpoint of ``rows`` and small aggregate metrics collected in the same pass."""
    observation = Observation()
    metrics = {f"measure_{index}": column for index, column in enumerate(aggregates)}
    df = checkpoint(
        rows.observe(observation, *(metrics[name].alias(name) for name in metrics))
    )
    return df, [observation.get[name] for name in metrics]


def materialize_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet and read them back.

    This costs more than ``checkpoint``, but enables column pruning and gives the optimizer
    accurate size statistics. Size estimates otherwise grow unbounded across iterative self-joins.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_compressed(rows: DataFrame, path: str) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**_COMPRESSED_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_compressed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet and clean up the shuffle files.

    Use instead of ``materialize_parquet`` after an expensive pass, so that a multi-pass job only
    needs enough disk space for its largest pass rather than for all passes combined.
    """
    return _write_compressed(rows, scratch_path(rows.sparkSession, "rows"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize_compressed`` whose tables are deleted on exit."""
    table_ids = itertools.count()
    with Location(spark, get_checkpoint_dir(spark)).work_path() as temp_dir:
        yield lambda rows: _write_compressed(rows, f"{temp_dir}/{next(table_ids)}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors and unpersist them on exit.

    Partitioning is preserved, and lost blocks are recomputed from lineage.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
