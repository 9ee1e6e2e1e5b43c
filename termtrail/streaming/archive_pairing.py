"""Load each archive as soon as both its data file and its index have arrived.

The input is a stream of file notifications, one ``FILE_SCHEMA`` row per file, such as object store
creation events. Spark's built-in file stream source is unsuitable because it skips empty files.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from termtrail.jobs.archive_load import LOADED, build_load_report, store_archives
from termtrail.sources.archives import DEFAULT_SPLIT_BYTES, data_path, is_index
from termtrail.sources.files import FILE_SCHEMA, list_files
from termtrail.storage.folders import Location
from termtrail.storage.scratch import checkpoint
from termtrail.storage.store import Store
from termtrail.streaming.feeds import write_to_store

PENDING_FILE_SCHEMA = "is_index boolean, size long, landed long"
READY_ARCHIVE_SCHEMA = (
    "folder string, path string, data_bytes long, index_bytes long, ready long"
)


class FileArrival(NamedTuple):
    """Arrival of an archive's data or index file, matching ``PENDING_FILE_SCHEMA``."""

    is_index: bool
    size: int
    landed: int


def announce_new_files(spark: SparkSession, input_path: str, feed_path: str) -> None:
    """Append a notification to the Parquet feed for each new file under ``input_path``.

    Run this on a schedule if the storage system does not emit its own events.
    """
    Location(spark, feed_path).make_folder()
    known_files = spark.read.schema(FILE_SCHEMA).parquet(feed_path)
    new_files = list_files(spark, input_path).join(
        known_files, ["folder", "path"], "left_anti"
    )
    new_files.hint("rebalance").write.mode("append").parquet(feed_path)


def _update_pairing_state(
    archive: tuple[str, str], notices: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    arrivals = [FileArrival(*state.get)] if state.exists else []
    for pdf in notices:
        arrivals += map(FileArrival, pdf["is_index"], pdf["size"], pdf["landed"])
    data_file = min(arrivals)
    index_file = max(arrivals)
    if data_file.is_index == index_file.is_index:
        state.update(index_file)
        return
    state.remove()
    folder, path = archive
    sizes = {"data_bytes": data_file.size, "index_bytes": index_file.size}
    ready_micros = max(data_file.landed, index_file.landed)
    yield pd.DataFrame(
        [{"folder": folder, "path": path, **sizes, "ready": ready_micros}]
    )


def pair_archive_files(notices: DataFrame) -> DataFrame:
    """Emit an archive once both its files have arrived. Only unpaired files are kept in state."""
    files = notices.select(
        "folder",
        data_path("path").alias("path"),
        is_index("path").alias("is_index"),
        "size",
        F.unix_micros("landed_at").alias("landed"),
    )
    ready_archives = files.groupBy("folder", "path").applyInPandasWithState(
        _update_pairing_state,
        READY_ARCHIVE_SCHEMA,
        PENDING_FILE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return ready_archives.withColumn("ready_at", F.timestamp_micros("ready")).drop(
        "ready"
    )


def load_arriving_archives(
    notices: DataFrame,
    store_path: str,
    interval: str | None = None,
    bytes_per_split: int = DEFAULT_SPLIT_BYTES,
) -> StreamingQuery:
    """Append each ready archive to the tables defined in ``termtrail.jobs.archive_load``."""

    def load_batch(store: Store, ready_archives: DataFrame) -> None:
        store_archives(store, checkpoint(ready_archives), bytes_per_split)

    return write_to_store(pair_archive_files(notices), store_path, load_batch, interval)


def arrival_report(store: Store) -> DataFrame:
    """Return each loaded archive's ``ready_at`` and its total, loaded and damaged record counts."""
    report = build_load_report(store).withColumnRenamed(LOADED, "documents")
    damaged_count = F.col("records") - F.col("documents")
    return report.select(
        "path", "ready_at", "records", "documents", damaged_count.alias("damaged")
    )
