"""Document decompression, tokenization, and term and document frequencies."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtrail.functions.compression import inflate, iter_text_batches
from termtrail.functions.text import (
    compute_content_key,
    find_run_boundaries,
    build_term_runs,
    extract_distinct_terms,
    extract_terms,
)


def _other_columns(df: DataFrame, excluded: str) -> list[str]:
    return [column for column in df.columns if column != excluded]


def inflate_documents(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Replace zlib payloads with ``text`` and ``error``, flagging corrupt ones without failing."""
    other_cols = _other_columns(payloads, payload_col)

    def inflate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = map(inflate, batch[payload_col].to_pylist())
            for rows, texts in iter_text_batches(results, batch.num_rows):
                yield pa.record_batch(
                    {name: batch[name][rows] for name in other_cols} | texts
                )

    schema = StructType([payloads.schema[name] for name in other_cols])
    return payloads.mapInArrow(
        inflate_batches, schema.add("text", "string").add("error", "string")
    )


def with_content_key(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``content_key``, a numeric key derived only from the text."""
    return docs.withColumn("content_key", compute_content_key(text))


def tokenize(docs: DataFrame, text: str = "text") -> DataFrame:
    """Explode the text into one row per token, with its zero-based ``pos`` and ``term``."""
    tokens = F.posexplode(extract_terms(text)).alias("pos", "term")
    exploded = docs.select(*_other_columns(docs, text), tokens)
    return exploded.withColumn("pos", F.col("pos").cast("long"))


def distinct_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """Explode the text into one row per distinct ``term``, without a shuffle."""
    return docs.select(
        *_other_columns(docs, text),
        F.explode(extract_distinct_terms(text)).alias("term")
    )


def term_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Explode the text into one row per distinct ``term``, with ``tf`` and ``doc_length``.

    ``tf`` is the term's frequency in the document and ``doc_length`` is the total token count.
    The counts are the run lengths of the document's sorted terms, so no shuffle is needed.
    """
    other_cols = _other_columns(docs, text)
    return (
        docs.select(*other_cols, F.sort_array(extract_terms(text)).alias("_terms"))
        .withColumns(
            {
                "_bounds": find_run_boundaries("_terms"),
                "doc_length": F.size("_terms").cast("long"),
            }
        )
        .select(
            "*",
            F.inline(build_term_runs("_terms", "_bounds")).alias(
                "term", "_start", "_end"
            ),
        )
        .withColumn("tf", (F.col("_end") - F.col("_start")).cast("long"))
        .select(*other_cols, "term", "tf", "doc_length")
    )


def document_frequency(docs: DataFrame, text: str = "text") -> DataFrame:
    """Count the rows containing each ``term`` as ``doc_freq``. Duplicate texts count separately."""
    terms = distinct_terms(docs.select(text), text)
    return terms.groupBy("term").agg(F.count("*").alias("doc_freq"))


def merge_frequencies(*tables: DataFrame) -> DataFrame:
    """Sum the ``(term, doc_freq)`` tables of disjoint document sets, ignoring rows with nulls."""
    if not tables:
        raise ValueError("there must be at least one frequency table to merge")
    combined = reduce(
        DataFrame.unionByName, (table.select("term", "doc_freq") for table in tables)
    )
    non_null = combined.filter(
        F.col("term").isNotNull() & F.col("doc_freq").isNotNull()
    )
    return non_null.groupBy("term").agg(F.sum("doc_freq").alias("doc_freq"))


def corpus_size(docs: DataFrame, text: str = "text") -> Column:
    """Return the number of documents with non-null text, as a scalar subquery."""
    return docs.filter(F.col(text).isNotNull()).select(F.count("*")).scalar()
