"""Line deduplication: keep a line shared by multiple documents only in the first document.

Line hashes are range-partitioned and sorted by hash, document and position. A scan of the sorted
rows identifies first occurrences. The output is a keep bitmap per document rather than text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrail.llm.in_python import apply_row_udf
from termtrail.llm.lines import build_keep_bitmap, filter_lines_by_bitmap
from termtrail.llm.rows import DOC_KEY, join_by_doc_key, text_or_empty, key_columns
from termtrail.storage.scratch import materialize_compressed, workspace


def _hash_lines(min_length: int, text: bytes) -> list[bytes | None]:
    """Return a 128-bit hash per normalised line, or None for lines shorter than ``min_length``."""
    keys = (line.strip() for line in text.lower().split(b"\n"))
    return [
        (
            xxhash.xxh3_128_digest(key)
            if len(key.decode(errors="replace")) >= min_length
            else None
        )
        for key in keys
    ]


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes, assigned in order of first appearance."""
    return values.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _find_duplicate_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted rows whose hash occurs in an earlier document, plus any unresolved rows.

    The first and last hash of a batch may span other batches or partitions. For those hashes, the
    rows of the first document in the batch are also emitted, flagged as ``in_doubt``.
    """
    for batch in batches:
        hash_codes = _factorize(batch["hash"])
        doc_codes = _factorize(batch["doc_id"])
        is_first = doc_codes == doc_codes[hash_codes.searchsorted(hash_codes)]
        is_boundary = (hash_codes == 0) | (hash_codes == hash_codes.max(initial=0))
        yield batch.append_column("in_doubt", pa.array(is_first)).filter(
            is_boundary | ~is_first
        )


def build_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return ``(doc_id, text_key, n_lines, n_dropped, keep)`` for each distinct document.

    Texts are split on ``\\n``; a null or empty text counts as one empty line. The deduplication key
    is the line trimmed of ASCII whitespace, with A-Z lowercased. A line is dropped if its key has
    at least ``min_length`` code points and also occurs under a smaller ``doc_id``. Repeats within
    the first document are kept. Rows with the same id, including null, count as one document.

    The range partitioning key includes the document, so very frequent lines span multiple tasks.
    """
    hashes = apply_row_udf(
        partial(_hash_lines, min_length),
        "array<binary>",
        text_or_empty().cast("binary"),
    )
    doc_order = F.col("doc_id").asc_nulls_last()
    sort_keys = ["hash", doc_order, "text_key", "pos"]
    with workspace(docs.sparkSession) as materialize:
        lines = materialize(
            docs.select(*key_columns(), hashes.alias("hashes")).select(
                *DOC_KEY,
                F.size("hashes").alias("n_lines"),
                F.posexplode("hashes").alias("pos", "hash"),
            )
        )
        candidates = materialize(
            lines.filter(F.col("hash").isNotNull())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                _find_duplicate_occurrences,
                lines.withColumn("in_doubt", F.lit(True)).schema,
            )
        )
        rank = F.rank().over(Window.partitionBy("hash").orderBy(doc_order))
        boundary_duplicates = (
            candidates.filter("in_doubt")
            .withColumn("rank", rank)
            .filter(F.col("rank") > 1)
        )
        all_docs = lines.filter(F.col("pos") == 0).drop("pos")
        dropped_positions = (
            candidates.filter(~F.col("in_doubt"))
            .unionByName(boundary_duplicates, allowMissingColumns=True)
            .unionByName(all_docs, allowMissingColumns=True)
            .groupBy(*DOC_KEY, "n_lines")
            .agg(F.collect_set("pos").alias("dropped"))
        )
        return materialize_compressed(
            dropped_positions.select(
                *DOC_KEY,
                F.col("n_lines").cast("long"),
                F.size("dropped").cast("long").alias("n_dropped"),
                build_keep_bitmap("n_lines", "dropped").alias("keep"),
            )
        )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each ``text`` by its bitmap, and add ``n_lines`` and ``n_dropped``.

    A null text stays null, and a text with all lines dropped becomes an empty string.
    """
    return join_by_doc_key(
        docs,
        bitmaps,
        lambda bitmap: {
            "text": filter_lines_by_bitmap(bitmap["keep"]),
            "n_lines": bitmap["n_lines"],
            "n_dropped": bitmap["n_dropped"],
        },
    )
