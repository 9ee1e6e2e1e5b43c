"""Exact deduplication by a 128-bit content hash, confirmed by comparing bytes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.llm.rows import (
    DOC_KEY,
    text_or_empty,
    id_order,
    key_columns,
    filter_by_doc_key,
    temp_column_name,
)
from termtrail.operators.joins import SaltedJoin
from termtrail.storage.scratch import materialize_compressed


def content_hash(content: Column) -> Column:
    """Return the 128-bit MD5 digest used as the grouping key."""
    return F.unhex(F.md5(content))


def _with_duplicate_info(
    docs: DataFrame, content: Column | None, prefer: Sequence[Column], info_col: str
) -> DataFrame:
    """Add a ``(keep_id, group_size, kept)`` struct as the column ``info_col``."""
    content = text_or_empty() if content is None else F.coalesce(content, F.lit(""))
    # For a unique hash, max() returns its only row's key. This avoids a skewed join on the hash.
    singleton_keys = materialize_compressed(
        docs.select(*key_columns(), content_hash(content).alias("hash"))
        .groupBy("hash")
        .agg(
            F.count("*").alias("rows"),
            *(F.max(key_col).alias(key_col) for key_col in DOC_KEY),
        )
        .filter(F.col("rows") == 1)
        .select(*DOC_KEY)
    )
    sort_key = F.struct(
        *(preference.alias(f"wish_{index}") for index, preference in enumerate(prefer)),
        *id_order(),
        F.xxhash64("text").alias("text_key"),
        F.monotonically_increasing_id().alias("serial"),
    )
    candidates = materialize_compressed(
        filter_by_doc_key(docs, singleton_keys, "anti")
        .select(
            F.struct("*").alias("row"),
            sort_key.alias("place"),
            content.alias("content"),
        )
        .withColumn("hash", content_hash(F.col("content")))
    )
    groups = materialize_compressed(
        candidates.groupBy("hash", F.col("content").alias("group_content")).agg(
            F.min("place").alias("first"), F.count("*").alias("rows")
        )
    )

    def build_duplicate_info(
        keep_id: Column, row_count: Column, is_kept: Column
    ) -> Column:
        group_size = row_count.cast("long").alias("group_size")
        return F.struct(
            keep_id.alias("keep_id"), group_size, is_kept.alias("kept")
        ).alias(info_col)

    is_first = F.col("place.serial") == F.col("first.serial")
    marked = (
        SaltedJoin(groups, "hash", "rows")
        .join(candidates, groups, by="place")
        .filter(F.col("content") == F.col("group_content"))
        .select(
            "row.*",
            build_duplicate_info(F.col("first.doc_id"), F.col("rows"), is_first),
        )
    )
    singleton_info = build_duplicate_info(F.col("doc_id"), F.lit(1), F.lit(True))
    return (
        filter_by_doc_key(docs, singleton_keys, "semi")
        .select("*", singleton_info)
        .union(marked)
    )


def mark_exact_duplicates(
    docs: DataFrame, content: Column | None = None, prefer: Sequence[Column] = ()
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, marking one row to keep per distinct content.

    The first aggregation groups by hash only. Rows that share a hash are then grouped by their
    bytes, so a collision never merges different contents. To handle skew, large groups are
    partially aggregated before the shuffle, and their results are joined back with a salted join.

    Null content is treated as empty. Exactly one of several identical rows is kept. Null ids sort
    last among rows that tie on ``prefer``.

    Args:
        docs: Input documents.
        content: Expression to deduplicate on. Defaults to the text.
        prefer: Sort keys. The row with the smallest values is kept; ties go to the smallest id.
    """
    info_col = temp_column_name()
    columns = {
        field: F.col(info_col)[field] for field in ("keep_id", "group_size", "kept")
    }
    return (
        _with_duplicate_info(docs, content, prefer, info_col)
        .withColumns(columns)
        .drop(info_col)
    )


def drop_exact_duplicates(
    docs: DataFrame, content: Column | None = None, prefer: Sequence[Column] = ()
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with the input schema."""
    info_col = temp_column_name()
    return (
        _with_duplicate_info(docs, content, prefer, info_col)
        .filter(F.col(info_col)["kept"])
        .drop(info_col)
    )
