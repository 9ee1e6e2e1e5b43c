"""Incrementally update document frequencies from a stream of crawled documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtrail.operators.terms import distinct_terms
from termtrail.storage.store import Store, Table
from termtrail.streaming.feeds import write_to_store

FREQUENCIES = Table(
    "frequencies", "term string, doc_freq long, last_seen timestamp", key=("term",)
)


def track_document_frequency(
    docs: DataFrame, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Update ``FREQUENCIES`` from a ``DOCUMENT_FEED_SCHEMA`` stream, writing only changed terms."""
    totals = (
        distinct_terms(docs.select("fetched_at", "text"))
        .groupBy("term")
        .agg(F.count("*").alias("doc_freq"), F.max("fetched_at").alias("last_seen"))
    )

    def upsert_frequencies(store: Store, batch_df: DataFrame) -> None:
        store.upsert(FREQUENCIES, batch_df)

    return write_to_store(totals, store_path, upsert_frequencies, interval)
