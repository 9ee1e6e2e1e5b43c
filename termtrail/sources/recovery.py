"""Recover records from the unindexed bytes of an archive.

Recovery is defined as a sequential scan: each complete, valid zlib stream is a record, and the
scan resumes after it. Large files are still processed in parallel. Tasks find every candidate
stream that starts in a chunk, including those nested in other streams. A resume offset per chunk
then determines where the sequential scan would enter it, and therefore which candidates to keep.
"""

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from types import SimpleNamespace
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrail.session import core_count
from termtrail.sources.files import ByteRange, is_mounted, map_ranges
from termtrail.storage.scratch import checkpoint, checkpoint_with_metrics

RECOVERED = "recovered"
FILLER = "filler"

CHUNK_BYTES = 4 * 1024 * 1024
BYTES_PER_TASK = 128 * 1024 * 1024
# Initial lookahead past the end of a chunk. Longer streams are retried with a larger lookahead.
FIRST_REACH = 256 * 1024
REACH_GROWTH = 4
# Deflate expands data by at most about 1000x, so this bounds memory use per decompression call.
TRIAL_BYTES = 8 * 1024
# Maximum record length that an index entry can store.
MAX_RECORD_BYTES = 2**32 - 1

STREAM_SCHEMA = (
    "folder string, path string, data_bytes long, chunk long, start long, end long"
)
ENTRY_SCHEMA = "path string, byte_offset long, n_bytes long, origin string"


def recover_records(files: DataFrame) -> DataFrame:
    """Split each file from ``indexed_bytes`` to ``data_bytes`` into ``ENTRY_SCHEMA`` rows.

    ``files`` must also have ``folder`` and a unique ``path``. Streams are marked ``recovered``.
    Each remaining gap becomes one ``filler``, or several if it is too long for an index entry.
    """
    size = F.col("data_bytes")
    chunks = (
        files.filter(F.col("indexed_bytes") < size)
        .select("folder", "path", "indexed_bytes", size)
        .withColumn(
            "chunk",
            F.explode(F.sequence("indexed_bytes", size - 1, F.lit(CHUNK_BYTES))),
        )
        .withColumn("stop", F.least(F.col("chunk") + CHUNK_BYTES, size))
    )
    by_chunk = _scan_candidate_streams(chunks).groupBy("path", "chunk")
    streams = by_chunk.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("streams")
    )
    resolved_df = _with_resume_offsets(
        checkpoint(chunks.join(streams, ["path", "chunk"], "left"))
    )
    return map_ranges(resolved_df, _split_chunk, ENTRY_SCHEMA)


def _scan_candidate_streams(chunks: DataFrame) -> DataFrame:
    """Find all valid streams starting in each chunk, as ``STREAM_SCHEMA``. Streams may overlap."""
    start = F.col("start")
    stop = F.col("stop")
    is_incomplete = F.col("end").isNull()
    byte_range = ByteRange(F.col("path"), start, F.col("length"))
    pending_df = chunks.withColumn("start", F.col("chunk"))
    lookahead = FIRST_REACH
    results = []
    while True:
        pending_df = pending_df.withColumn(
            "length", F.least(stop + lookahead, "data_bytes") - start
        )
        total_bytes, mounted = pending_df.select(
            F.zeroifnull(F.sum("length")), F.count_if(~is_mounted(F.col("folder"))) == 0
        ).first()
        num_tasks = max(
            core_count(chunks.sparkSession), math.ceil(total_bytes / BYTES_PER_TASK)
        )
        repartitioned_df = pending_df.repartition(num_tasks, "path", "start")
        candidates, (num_incomplete,) = checkpoint_with_metrics(
            map_ranges(
                repartitioned_df, _find_streams, STREAM_SCHEMA, [byte_range], mounted
            ),
            F.count_if(is_incomplete),
        )
        results.append(candidates.filter(~is_incomplete))
        if not num_incomplete:
            return reduce(DataFrame.union, results)
        pending_df = candidates.filter(is_incomplete).withColumn("stop", start + 1)
        lookahead = lookahead * REACH_GROWTH


def _with_resume_offsets(chunks: DataFrame) -> DataFrame:
    """Add ``resume``, the end offset of the last record that starts in a preceding chunk.

    Each chunk initially resumes at its own start. Every iteration updates the offsets from the
    records selected in preceding chunks, until no chunk's last record changes. This converges in
    one iteration unless valid streams overlap at a chunk boundary.
    """
    scan_end = F.aggregate(
        "streams", "resume", lambda acc, x: F.when(x.start >= acc, x.end).otherwise(acc)
    )
    last_end = F.nullif(scan_end, F.col("resume"))
    window = (
        Window.partitionBy("path")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ends = chunks.withColumn("resume", F.col("chunk")).withColumn("last_end", last_end)
    while True:
        offsets = ends.select(
            "path",
            "chunk",
            F.col("last_end").alias("assumed_end"),
            F.coalesce(F.max("last_end").over(window), "indexed_bytes").alias("resume"),
        )
        ends, (num_changed,) = checkpoint_with_metrics(
            chunks.join(offsets, ["path", "chunk"])
            .withColumn("last_end", last_end)
            .drop("streams"),
            F.count_if(~F.col("last_end").eqNullSafe(F.col("assumed_end"))),
        )
        if not num_changed:
            return chunks.join(
                ends.select("path", "chunk", "resume"), ["path", "chunk"]
            )


def _find_header_offsets(data: memoryview) -> list[int]:
    """Return the offsets of two-byte zlib headers (RFC 1950) that need no preset dictionary."""
    buffer = np.frombuffer(data, np.uint8)
    candidates = np.flatnonzero((buffer[:-1] & 0x8F) == 0x08)
    method = buffer[candidates].astype(np.int32)
    flags = buffer[candidates + 1]
    return candidates[
        ((method * 256 + flags) % 31 == 0) & ((flags & 0x20) == 0)
    ].tolist()


def _find_stream_end(data: memoryview, start: int) -> int | None:
    """Return the stream's end offset, or None if truncated. Raise ``zlib.error`` if corrupt."""
    decompressor = zlib.decompressobj()
    for offset in range(start, len(data), TRIAL_BYTES):
        block = data[offset : offset + TRIAL_BYTES]
        decompressor.decompress(block)
        if decompressor.eof:
            return offset + len(block) - len(decompressor.unused_data)
    return None


def _find_streams(span: SimpleNamespace, file: BinaryIO) -> Iterator[dict]:
    data = memoryview(file.read(span.length))
    has_more_data = span.start + span.length < span.data_bytes
    starts, ends = [], []
    for start in _find_header_offsets(data[: span.stop - span.start + 1]):
        try:
            end = _find_stream_end(data, start)
        except zlib.error:
            continue
        if end or has_more_data:
            starts.append(span.start + start)
            ends.append(span.start + end if end else None)
    yield {"start": starts, "end": ends}


def _make_filler_entries(start: int, end: int) -> list[tuple]:
    offsets = range(start, end, MAX_RECORD_BYTES)
    return [(offset, min(end - offset, MAX_RECORD_BYTES), FILLER) for offset in offsets]


def _split_chunk(chunk: SimpleNamespace) -> Iterator[dict]:
    entries, offset = [], chunk.resume
    for stream in chunk.streams or []:
        start, end = stream["start"], stream["end"]
        if start >= offset:
            if end - start > MAX_RECORD_BYTES:
                raise ValueError(
                    f"the record at {start} of {chunk.path} is too long for an index"
                )
            entries += [
                *_make_filler_entries(offset, start),
                (start, end - start, RECOVERED),
            ]
            offset = end
    if chunk.stop == chunk.data_bytes:
        entries += _make_filler_entries(offset, chunk.data_bytes)
    if entries:
        yield dict(zip(("byte_offset", "n_bytes", "origin"), zip(*entries)))
