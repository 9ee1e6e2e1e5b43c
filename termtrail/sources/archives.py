"""Read indexed archives of compressed documents.

A data file ``X`` contains concatenated zlib streams, one per document. Its index ``X.idx`` stores
each stream's length as an unsigned little-endian 32-bit integer, with no header.

Both files are read in parallel. Indexes are scanned in slices and summarised as *splits*, ranges
of consecutive records. A cumulative sum over an archive's splits gives each split's byte offset.
The splits are then distributed across tasks, which read only their assigned byte ranges.
"""

import functools
import math
from collections.abc import Iterator
from types import SimpleNamespace
from typing import BinaryIO

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtrail.functions.compression import (
    DecompressionResult,
    inflate,
    iter_text_batches,
)
from termtrail.functions.numbers import floor_divide
from termtrail.session import core_count
from termtrail.sources.files import ByteRange, is_mounted, list_files, map_ranges
from termtrail.storage.scratch import checkpoint

# Index file format: file name suffix, entry dtype and entry size.
INDEX_SUFFIX = ".idx"
ENTRY_TYPE = "<u4"
ENTRY_BYTES = 4

DEFAULT_SPLIT_BYTES = 100 * 1024 * 1024
SHORT_READ = "short_read"

# Index entries per read, which is also the maximum number of records in a split.
ENTRIES_PER_SLICE = 64 * 1024
# Splits smaller than this share a task.
MIN_TASK_BYTES = 1024 * 1024
# Splits fetched through Hadoop are fully buffered in memory, so they are capped at about this size.
MAX_FETCH_BYTES = 8 * 1024 * 1024

ARCHIVE_SCHEMA = (
    "folder string, path string, data_bytes long, index_bytes long, ready_at timestamp"
)
SPLIT_SCHEMA = (
    f"{ARCHIVE_SCHEMA}, first_record long, records long, n_bytes long, last_bytes long"
)
RECORD_SCHEMA = (
    "path string, ready_at timestamp, record_no long, text string, error string"
)
ENTRY_COLUMNS = ("path", "record_no", "byte_offset", "n_bytes")


def is_index(path: Column | str) -> Column:
    """Return whether a path is an index file. Index files are never treated as data."""
    return F.endswith(path, F.lit(INDEX_SUFFIX))


def data_path(path: Column | str) -> Column:
    """Return the data file path by stripping the index suffix, if present."""
    return F.left(
        path, F.length(path) - F.when(is_index(path), len(INDEX_SUFFIX)).otherwise(0)
    )


def index_path(path: Column | str) -> Column:
    """Return the index path for a data file."""
    return F.concat(path, F.lit(INDEX_SUFFIX))


def is_paired() -> Column:
    """Return whether a ``list_archives`` row has both a data file and an index."""
    return F.col("data_bytes").isNotNull() & F.col("index_bytes").isNotNull()


def list_archives(
    spark: SparkSession, path: str, include_hidden: bool = False
) -> DataFrame:
    """Return a snapshot of the archives under a file, folder or glob, one row per archive.

    The columns are ``folder``, the data file's relative ``path``, ``data_bytes`` and
    ``index_bytes`` (null for a missing file) and ``ready_at``, the later modification time.
    """
    files = list_files(spark, path, INDEX_SUFFIX, include_hidden)
    files = files.withColumn("index", is_index("path"))
    return checkpoint(
        files.groupBy("folder", data_path("path").alias("path")).agg(
            F.max(F.when(~F.col("index"), F.col("size"))).alias("data_bytes"),
            F.max(F.when(F.col("index"), F.col("size"))).alias("index_bytes"),
            F.max("landed_at").alias("ready_at"),
        )
    )


def read_record_index(
    spark: SparkSession, path: str, include_hidden: bool = False
) -> DataFrame:
    """Read ``(path, record_no, byte_offset, n_bytes)`` per record without opening data files."""
    return index_entries(list_archives(spark, path, include_hidden)).select(
        *ENTRY_COLUMNS
    )


def index_entries(archives: DataFrame) -> DataFrame:
    """Expand ``list_archives`` rows into ``ENTRY_COLUMNS`` and ``data_bytes`` for each record."""
    schema = (
        "path string, record_no long, byte_offset long, n_bytes long, data_bytes long"
    )
    mounted = archives.select(_all_mounted()).first()[0]
    splits = _with_offsets(_plan_splits(archives, mounted))
    repartitioned_df = splits.repartition(core_count(archives.sparkSession))
    return map_ranges(
        repartitioned_df, _locate_records, schema, [_index_range()], mounted
    )


def audit_archives(spark: SparkSession, path: str) -> DataFrame:
    """Validate each index against its data file size and report the most severe issue.

    Hidden files (names starting with ``.`` or ``_``), which readers skip by default, are included.
    """
    archives = list_archives(spark, path, include_hidden=True)
    mounted = archives.select(_all_mounted()).first()[0]
    totals = (
        _plan_splits(archives, mounted)
        .groupBy("path")
        .agg(F.sum("n_bytes").alias("n_bytes"))
    )
    index_bytes = F.col("index_bytes")
    data_bytes = F.col("data_bytes")
    archive_stats = archives.join(totals, "path", "left").select(
        "path",
        data_bytes,
        _entry_count().alias("records"),
        F.when(index_bytes.isNotNull(), F.zeroifnull("n_bytes")).alias("indexed_bytes"),
        (index_bytes % ENTRY_BYTES).alias("stray_bytes"),
    )
    status = (
        F.when(F.col("records").isNull(), "missing_index")
        .when(data_bytes.isNull(), "missing_data")
        .when(data_bytes < F.col("indexed_bytes"), "short_data")
        .when(data_bytes > F.col("indexed_bytes"), "unindexed_data")
        .when(F.col("stray_bytes") > 0, "stray_bytes")
        .otherwise("ok")
    )
    return archive_stats.withColumn("status", status)


def read_indexed_documents(
    spark: SparkSession,
    path: str,
    bytes_per_split: int = DEFAULT_SPLIT_BYTES,
    skip_unindexed: bool = False,
    include_hidden: bool = False,
) -> DataFrame:
    """Read the archives under a file, folder or glob as ``(path, record_no, text, error)``.

    A data file without an index fails the read unless ``skip_unindexed`` is set. See
    ``read_archives`` for ``error`` and ``bytes_per_split``, and ``list_files`` for hidden files.
    """
    archives = list_archives(spark, path, include_hidden)
    if not skip_unindexed:
        unindexed_df = archives.filter(F.col("index_bytes").isNull())
        count, example = unindexed_df.select(F.count("*"), F.min("path")).first()
        if count:
            raise FileNotFoundError(
                f"{example} has no index {example}{INDEX_SUFFIX} ({count} such files in {path})"
            )
    return read_archives(archives, bytes_per_split).drop("ready_at")


def read_archives(
    archives: DataFrame,
    bytes_per_split: int = DEFAULT_SPLIT_BYTES,
    fraction: float = 1.0,
) -> DataFrame:
    """Read records as ``RECORD_SCHEMA`` from ``list_archives`` rows that have both data and index.

    ``error`` is null, ``corrupt``, ``incomplete``, or ``short_read`` for a record that extends
    past the end of its file.

    Args:
        bytes_per_split: Approximate compressed bytes read per task. Does not affect the result.
        fraction: Probability of sampling each record. Sampling depends only on the path and
            record number, so it is deterministic across runs.
    """
    if bytes_per_split < 1:
        raise ValueError(f"bytes_per_split must be positive: {bytes_per_split}")
    paired_df = archives.filter(is_paired())
    total, mounted = paired_df.select(
        F.zeroifnull(F.sum("data_bytes")), _all_mounted()
    ).first()
    # Set the partition count explicitly, or AQE would coalesce the small split rows into one task.
    num_tasks = max(
        core_count(archives.sparkSession),
        math.ceil(total / max(bytes_per_split, MIN_TASK_BYTES)),
    )
    size = min(
        bytes_per_split,
        total // num_tasks + 1,
        math.inf if mounted else MAX_FETCH_BYTES,
    )
    splits = _with_offsets(_plan_splits(paired_df, mounted, size))
    df = splits.repartition(num_tasks).withColumn(
        "chosen", _sampled_positions(fraction)
    )
    return map_ranges(
        df, _read_split, RECORD_SCHEMA, [_index_range(), _data_range()], mounted
    )


def decode_indexes(files: DataFrame) -> DataFrame:
    """Decode the indexes in a table of ``path`` and ``content`` into one ``n_bytes`` per record.

    Use this for archives stored in a table rather than a folder. Other columns are preserved.
    """
    passthrough_cols = [column for column in files.columns if column != "content"]

    def split_content(df: DataFrame, size: int) -> DataFrame:
        starts = F.sequence(
            F.lit(1), F.length("content") - ENTRY_BYTES + 1, F.lit(size)
        )
        chunks = F.transform(starts, lambda start: F.substring("content", start, size))
        return df.select(*passthrough_cols, F.explode(chunks).alias("content"))

    indexes = files.filter(is_index("path") & (F.length("content") >= ENTRY_BYTES))
    slices = split_content(indexes, ENTRIES_PER_SLICE * ENTRY_BYTES)
    entries = split_content(
        slices.repartition(core_count(files.sparkSession)), ENTRY_BYTES
    )
    # Swap the byte order manually because ``reverse`` would treat the bytes as characters.
    big_endian = F.concat(
        *(F.substring("content", byte, 1) for byte in range(ENTRY_BYTES, 0, -1))
    )
    return entries.select(
        *passthrough_cols,
        F.conv(F.hex(big_endian), 16, 10).cast("long").alias("n_bytes"),
    )


def _entry_count() -> Column:
    return floor_divide(F.col("index_bytes"), ENTRY_BYTES)


def _all_mounted() -> Column:
    return F.count_if(~is_mounted(F.col("folder"))) == 0


def _index_range() -> ByteRange:
    first_record = F.col("first_record")
    num_records = F.col("records")
    return ByteRange(
        index_path("path"), first_record * ENTRY_BYTES, num_records * ENTRY_BYTES
    )


def _data_range() -> ByteRange:
    """Return a split's byte range, limited to the bounds of its data file."""
    start = F.least("byte_offset", "data_bytes")
    last_start = F.col("byte_offset") + F.col("n_bytes") - F.col("last_bytes")
    end = last_start + F.col("last_bytes")
    # A corrupt entry can declare gigabytes. It ends its split and is not fetched if it passes EOF.
    end = F.when(end <= F.col("data_bytes"), end).otherwise(
        F.least(last_start, "data_bytes")
    )
    return ByteRange(F.col("path"), start, end - start)


def _plan_splits(
    archives: DataFrame, mounted: bool, bytes_per_split: int | None = None
) -> DataFrame:
    """Scan the indexes into ``SPLIT_SCHEMA`` rows, defaulting to one split per index slice."""
    num_entries = _entry_count()
    slice_starts = F.sequence(F.lit(0), num_entries - 1, F.lit(ENTRIES_PER_SLICE))
    slices = (
        archives.filter(num_entries > 0)
        .withColumn("first_record", F.explode(slice_starts))
        .withColumn(
            "records",
            F.least(num_entries - F.col("first_record"), F.lit(ENTRIES_PER_SLICE)),
        )
        .repartition(core_count(archives.sparkSession))
    )
    split_slice = functools.partial(_split_index_slice, size=bytes_per_split)
    return map_ranges(slices, split_slice, SPLIT_SCHEMA, [_index_range()], mounted)


def _with_offsets(splits: DataFrame) -> DataFrame:
    window = Window.partitionBy("folder", "path").orderBy("first_record")
    return splits.withColumn(
        "byte_offset", F.sum("n_bytes").over(window) - F.col("n_bytes")
    )


def _sampled_positions(fraction: float) -> Column:
    """Return the sampled record positions within a split, or null to read all records."""
    if fraction >= 1:
        return F.lit(None).cast("array<long>")
    # Hashes are uniformly distributed over the signed 64-bit range.
    threshold = int(fraction * 2**64) - 2**63
    return F.filter(
        F.sequence(F.lit(0), F.col("records") - 1),
        lambda position: F.xxhash64("path", F.col("first_record") + position)
        < threshold,
    )


def _read_lengths(run: SimpleNamespace, index: BinaryIO) -> np.ndarray:
    raw = index.read(run.records * ENTRY_BYTES)
    return np.frombuffer(raw, ENTRY_TYPE, count=run.records).astype(np.int64)


def _split_index_slice(
    run: SimpleNamespace, index: BinaryIO, size: int | None
) -> Iterator[dict]:
    lengths = _read_lengths(run, index)
    split_starts = np.zeros(1, np.int64)
    if size:
        # Records past the end of the data file need no I/O, so they share one split.
        offsets = np.minimum(lengths.cumsum() - lengths, run.data_bytes)
        split_starts = np.unique(offsets // size, return_index=True)[1]
    yield {
        "first_record": run.first_record + split_starts,
        "records": np.diff(split_starts, append=run.records),
        "n_bytes": np.add.reduceat(lengths, split_starts),
        "last_bytes": lengths[np.append(split_starts[1:], run.records) - 1],
    }


def _locate_records(split: SimpleNamespace, index: BinaryIO) -> Iterator[dict]:
    lengths = _read_lengths(split, index)
    yield {
        "record_no": split.first_record + np.arange(split.records),
        "byte_offset": split.byte_offset + lengths.cumsum() - lengths,
        "n_bytes": lengths,
    }


def _read_split(
    split: SimpleNamespace, index: BinaryIO, data: BinaryIO
) -> Iterator[dict]:
    [records] = _locate_records(split, index)
    if split.chosen is not None:
        records = {name: column[split.chosen] for name, column in records.items()}
    offset_delta = data.tell() - split.byte_offset

    def read_record(offset: int, length: int) -> DecompressionResult:
        if not length:
            return inflate(b"")
        if offset + length > split.data_bytes:
            return "", SHORT_READ
        data.seek(offset + offset_delta)
        return inflate(data.read(length))

    results = map(
        read_record, records["byte_offset"].tolist(), records["n_bytes"].tolist()
    )
    for rows, texts in iter_text_batches(results, len(records["record_no"])):
        yield {"record_no": records["record_no"][rows]} | texts
