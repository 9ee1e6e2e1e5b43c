"""Rebuild archive indexes to match their data files, so jobs do not fail or miss documents.

The output is a regular archive directory. Changes are recorded in three Parquet audit tables
under ``_repair/``, which readers skip:

- ``added_entries``: ``(path, byte_offset, n_bytes, origin)`` for each new index entry.
- ``dropped_entries``: ``(path, record_no, byte_offset, n_bytes)`` for each removed index entry.
- ``lone_indexes``: ``(path, index_bytes)`` for each index with no data file. These are not copied.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.functions.numbers import floor_divide
from termtrail.sinks.files import write_files
from termtrail.sources.archives import (
    ENTRY_BYTES,
    ENTRY_COLUMNS,
    index_entries,
    index_path,
    is_paired,
    list_archives,
    read_record_index,
)
from termtrail.sources.files import join_path
from termtrail.sources.recovery import CHUNK_BYTES, recover_records
from termtrail.storage.folders import published
from termtrail.storage.scratch import checkpoint_with_metrics

INDEXED = "indexed"

REPORT_FOLDER = "_repair"
ADDED_ENTRIES = "added_entries"
DROPPED_ENTRIES = "dropped_entries"
LONE_INDEXES = "lone_indexes"

# Matches audit tables from a previous repair and Hadoop's local filesystem checksum files.
NOT_ARCHIVES = rf"^{REPORT_FOLDER}/({ADDED_ENTRIES}|{DROPPED_ENTRIES}|{LONE_INDEXES})/|(^|/)\.[^/]*\.crc$"


def repair_archives(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Copy archives to a new directory, rebuilding each index to cover its data file exactly.

    Existing entries are kept, regardless of content, up to the first out-of-bounds entry. The rest
    of the file is split into records by ``recover_records``. Empty and hidden files are copied too.
    The input is never modified, and the output is published atomically.
    """
    with published(spark, output_path) as staging_path:
        archives = list_archives(spark, input_path, include_hidden=True)
        archives = archives.filter(~F.col("path").rlike(NOT_ARCHIVES))
        files, (total_bytes,) = checkpoint_with_metrics(
            _with_valid_entry_stats(archives), F.sum("data_bytes")
        )

        truncated_files = files.filter(
            floor_divide(F.col("index_bytes"), ENTRY_BYTES) > F.col("kept")
        )
        orphaned_indexes = archives.filter(F.col("data_bytes").isNull())
        audit_tables = {
            ADDED_ENTRIES: recover_records(files),
            DROPPED_ENTRIES: index_entries(truncated_files)
            .filter(~_is_entry_in_bounds())
            .select(*ENTRY_COLUMNS),
            LONE_INDEXES: orphaned_indexes.select(
                index_path("path").alias("path"), "index_bytes"
            ),
        }
        for name, df in audit_tables.items():
            df.write.parquet(f"{staging_path}/{REPORT_FOLDER}/{name}")
        added_entries = read_repair_list(spark, staging_path, ADDED_ENTRIES)
        write_files(
            _build_output_chunks(files, added_entries), staging_path, total_bytes or 0
        )


def read_repair_list(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    """Read a repair audit table: ``ADDED_ENTRIES``, ``DROPPED_ENTRIES`` or ``LONE_INDEXES``."""
    return spark.read.parquet(f"{output_path}/{REPORT_FOLDER}/{name}")


def read_repaired_index(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the index entries of a repaired directory, each tagged with its ``origin``."""
    entries = read_record_index(spark, output_path, include_hidden=True)
    added_entries = read_repair_list(spark, output_path, ADDED_ENTRIES)
    tagged_entries = entries.join(
        added_entries, ["path", "byte_offset", "n_bytes"], "left"
    )
    return tagged_entries.select(
        *ENTRY_COLUMNS, F.coalesce("origin", F.lit(INDEXED)).alias("origin")
    )


def _is_entry_in_bounds() -> Column:
    return F.col("byte_offset") + F.col("n_bytes") <= F.col("data_bytes")


def _with_valid_entry_stats(archives: DataFrame) -> DataFrame:
    """Return the data files with their valid entry count (``kept``) and ``indexed_bytes``."""
    valid_entry_stats = (
        index_entries(archives.filter(is_paired()))
        .filter(_is_entry_in_bounds())
        .groupBy("path")
        .agg(F.count("*").alias("kept"), F.sum("n_bytes").alias("indexed_bytes"))
    )
    files = archives.filter(F.col("data_bytes").isNotNull())
    return files.join(valid_entry_stats, "path", "left").fillna(
        0, ["kept", "indexed_bytes"]
    )


def _encode_entry_hex(length: Column) -> Column:
    """Encode a record length as an index entry in little-endian hexadecimal."""
    hex_digits = F.lpad(F.hex(length), 2 * ENTRY_BYTES, "0")
    return F.regexp_replace(hex_digits, "(..)(..)(..)(..)", "$4$3$2$1")


def _build_output_chunks(files: DataFrame, added_entries: DataFrame) -> DataFrame:
    """Build the chunks for ``write_files``: data files, valid index prefixes and new entries."""

    def build_copy_chunks(path: Column, num_bytes: Column) -> DataFrame:
        return files.select(
            path.alias("path"),
            F.lit(-1).alias("position"),
            join_path("folder", path).alias("source"),
            num_bytes.alias("source_bytes"),
        )

    sorted_entries = F.sort_array(F.collect_list(F.struct("byte_offset", "entry")))
    new_index_chunks = (
        added_entries.withColumn("entry", _encode_entry_hex(F.col("n_bytes")))
        .groupBy(
            index_path("path").alias("path"),
            floor_divide(F.col("byte_offset"), CHUNK_BYTES).alias("position"),
        )
        .agg(F.unhex(F.array_join(sorted_entries["entry"], "")).alias("content"))
    )
    return (
        build_copy_chunks(F.col("path"), F.col("data_bytes"))
        .unionByName(build_copy_chunks(index_path("path"), F.col("kept") * ENTRY_BYTES))
        .unionByName(new_index_chunks, allowMissingColumns=True)
    )
