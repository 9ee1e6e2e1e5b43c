"""Helpers for joining per-document results back to their source rows."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids may be null or duplicated, so a hash of the text distinguishes rows with the same id.
DOC_KEY = ("doc_id", "text_key")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def key_columns(*extra_cols: str) -> list[Column]:
    """Build the ``DOC_KEY`` columns, also hashing any ``extra_cols`` that the result depends on."""
    return [F.col("doc_id"), F.xxhash64(text_or_empty(), *extra_cols).alias("text_key")]


def id_order() -> list[Column]:
    """Return leading struct fields that order by ascending id, nulls last."""
    return [F.col("doc_id").isNull().alias("no_id"), F.col("doc_id")]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_by_doc_key(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    *extra_cols: str,
) -> DataFrame:
    """Add ``build_columns(result)`` to each document, given its row of ``results`` or null.

    ``results`` must have at most one row per ``DOC_KEY``, built by ``key_columns(*extra_cols)``.
    It is never broadcast, because it grows with the corpus and its compressed size is a poor
    estimate of its size in memory.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    keyed = docs.withColumn(key_col, F.struct(*key_columns(*extra_cols)))
    packed = results.select(
        F.struct(*DOC_KEY).alias(key_col), F.struct(*results.columns).alias(result_col)
    )
    joined = keyed.join(packed.hint("merge"), key_col, "left")
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        key_col, result_col
    )


def filter_by_doc_key(
    docs: DataFrame, keys: DataFrame, how: str, once: bool = False
) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join to ``keys``; ``once`` deduplicates by key."""
    key_col = temp_column_name()
    keyed = docs.withColumn(key_col, F.struct(*key_columns()))
    filtered = keyed.join(
        keys.select(F.struct(*DOC_KEY).alias(key_col)).hint("merge"), key_col, how
    )
    return (filtered.dropDuplicates([key_col]) if once else filtered).drop(key_col)
