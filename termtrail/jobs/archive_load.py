"""Load archives into a queryable document table, tracking the outcome of every record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.functions.compression import CORRUPT, INCOMPLETE
from termtrail.sources.archives import (
    ARCHIVE_SCHEMA,
    DEFAULT_SPLIT_BYTES,
    INDEX_SUFFIX,
    SHORT_READ,
    is_paired,
    list_archives,
    read_archives,
)
from termtrail.storage.store import NO_COMPACTION, Store, Table

LOADED = "loaded"
FAILED_OUTCOMES = (CORRUPT, INCOMPLETE, SHORT_READ)

ARCHIVES = Table("archives", ARCHIVE_SCHEMA)
# Valid and quarantined records are partitions of one table, so each is decompressed only once.
RECORDS = Table(
    "records",
    "path string, record_no long, text string, chars long, outcome string",
    partition_by="outcome",
    max_parts=NO_COMPACTION,
)
UNPAIRED_FILES = Table("lone_files", "path string, lacks string")


def load_archives(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    bytes_per_split: int = DEFAULT_SPLIT_BYTES,
) -> None:
    """Load new archives that have both a data file and an index, and record unpaired files."""
    store = Store(spark, store_path)
    archives = list_archives(spark, input_path)
    store_archives(store, archives.filter(is_paired()), bytes_per_split)

    has_data = F.col("data_bytes").isNotNull()
    unpaired_files = archives.filter(~is_paired()).select(
        F.concat("path", F.when(has_data, "").otherwise(INDEX_SUFFIX)).alias("path"),
        F.when(has_data, "index").otherwise("data").alias("lacks"),
    )
    store.replace(UNPAIRED_FILES, unpaired_files)
    store.commit()


def store_archives(
    store: Store, archives: DataFrame, bytes_per_split: int = DEFAULT_SPLIT_BYTES
) -> None:
    """Append the records of archives not yet stored, given paired rows from ``list_archives``."""
    new_archives = store.append(
        ARCHIVES, archives.join(store.read(ARCHIVES), "path", "left_anti")
    ).rows
    records = read_archives(new_archives, bytes_per_split).withColumns(
        {"chars": F.length("text"), "outcome": F.coalesce("error", F.lit(LOADED))}
    )
    store.append(RECORDS, records)


def read_documents(store: Store) -> DataFrame:
    """Read successfully loaded records as ``(path, record_no, text)``."""
    return store.read(RECORDS, [LOADED]).select("path", "record_no", "text")


def read_quarantine(store: Store) -> DataFrame:
    """Read failed records as ``(path, record_no, reason, text)``, including any partial text."""
    failed_records = store.read(RECORDS, FAILED_OUTCOMES)
    return failed_records.select(
        "path", "record_no", F.col("outcome").alias("reason"), "text"
    )


def build_load_report(store: Store) -> DataFrame:
    """Report ``ready_at``, record counts by outcome and loaded ``chars`` per stored archive."""
    outcome = F.col("outcome")
    counts = (
        store.read(RECORDS)
        .groupBy("path")
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(outcome == name).alias(name)
                for name in (LOADED, *FAILED_OUTCOMES)
            ),
            F.sum(F.when(outcome == LOADED, F.col("chars"))).alias("chars"),
        )
    )
    return (
        store.read(ARCHIVES)
        .select("path", "ready_at")
        .join(counts, "path", "left")
        .fillna(0)
    )
