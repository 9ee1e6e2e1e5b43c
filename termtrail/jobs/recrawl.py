"""Sync a stored corpus and its document frequencies with the recrawl feed.

A fetch has ``fetch_id``, ``doc_id``, ``url``, ``fetched_at``, ``received_at``, ``gone`` and a zlib
``payload``. The latest version of each document by ``fetched_at`` is kept. Ties prefer a fetch over
the original row, then the highest ``fetch_id``. This rule is idempotent and independent of arrival
order, so any part of the feed can be replayed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.functions.text import extract_terms
from termtrail.functions.times import period_number, shift_timestamp
from termtrail.operators.ranking import first_per_group
from termtrail.operators.terms import document_frequency, inflate_documents
from termtrail.storage.scratch import checkpoint
from termtrail.storage.store import Store, Table

# Deleted pages are kept as tombstones so that a late-arriving older fetch cannot restore them.
DOCUMENTS = Table(
    "documents",
    "doc_id long, url string, fetched_at timestamp, text string, fetch_id long, gone boolean",
    key=("doc_id",),
)
QUARANTINE = Table(
    "quarantine", "fetch_id long, doc_id long, reason string", key=("fetch_id",)
)
FREQUENCIES = Table(
    "frequencies", "term string, doc_freq long", key=("term",), live="doc_freq > 0"
)
# Number of documents that gained or lost each term, per applied batch.
TERM_CHANGES = Table("term_changes", "term string, gained long, lost long")


def initialize_corpus(store: Store, docs: DataFrame, count_terms: bool = False) -> None:
    """Load documents into an empty store. Set ``count_terms`` to also maintain ``FREQUENCIES``.

    This is a no-op if the store is already initialized, so an interrupted job can be rerun.
    """
    if store.version:
        return
    initial_docs = docs.withColumns(
        {"fetch_id": F.lit(None).cast("long"), "gone": F.lit(False)}
    )
    stored_docs = store.replace(DOCUMENTS, initial_docs).rows
    if count_terms:
        store.replace(FREQUENCIES, document_frequency(stored_docs))
    store.commit()


def apply_feed(store: Store, fetches: DataFrame, batch_interval: timedelta) -> None:
    """Apply a backlog in ``received_at`` order, with one commit per ``batch_interval``."""
    periods = fetches.select(
        F.collect_set(period_number("received_at", batch_interval))
    ).first()[0]
    received_at = F.col("received_at")
    for period in sorted(periods):
        start = shift_timestamp(F.timestamp_seconds(F.lit(0)), period * batch_interval)
        in_batch = (received_at >= start) & (
            received_at < shift_timestamp(start, batch_interval)
        )
        apply_fetches(store, fetches.filter(in_batch))


def apply_fetches(store: Store, fetches: DataFrame) -> None:
    """Upsert and soft-delete documents in one commit, quarantining invalid fetches."""
    error_reason = F.when(F.col("text").isNull(), "no_payload").otherwise(
        F.col("error")
    )
    decoded = checkpoint(
        inflate_documents(fetches).withColumn(
            "reason", F.when(~F.col("gone"), error_reason)
        )
    )
    is_valid = F.col("reason").isNull()
    store.upsert(
        QUARANTINE, decoded.filter(~is_valid).select(*QUARANTINE.columns).distinct()
    )

    latest = first_per_group(
        decoded.filter(is_valid), ["doc_id"], [F.desc("fetched_at"), F.desc("fetch_id")]
    )
    # In a struct, the null ``fetch_id`` of an original row sorts before every id.
    version = F.struct("fetched_at", "fetch_id")
    stored = store.read(DOCUMENTS, matching=decoded.select("doc_id"))
    updates = latest.join(
        stored.select("doc_id", version.alias("stored")), "doc_id", "left"
    ).filter(F.col("stored").isNull() | (version > F.col("stored")))
    upserted = store.upsert(
        DOCUMENTS, updates.withColumn("text", F.when(~F.col("gone"), F.col("text")))
    )

    if store.partitions(FREQUENCIES):
        changes = store.append(
            TERM_CHANGES, _compute_term_changes(stored, upserted.rows)
        ).rows
        deltas = changes.select(
            "term", (F.col("gained") - F.col("lost")).alias("doc_freq")
        )
        store.accumulate(FREQUENCIES, deltas, doc_freq=F.sum)
    store.commit()


def _compute_term_changes(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Count the documents in ``new_docs`` that gained or lost each term since ``old_docs``."""
    old_texts = old_docs.select("doc_id", F.col("text").alias("old_text"))
    versions = new_docs.join(old_texts, "doc_id", "left").fillna(
        "", ["old_text", "text"]
    )
    terms = versions.select(
        extract_terms("old_text").alias("old"), extract_terms("text").alias("new")
    )
    term_diffs = F.create_map(
        F.lit(True),
        F.array_except("new", "old"),
        F.lit(False),
        F.array_except("old", "new"),
    )
    return (
        terms.select(F.explode(term_diffs).alias("is_new", "terms"))
        .select("is_new", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count_if("is_new").alias("gained"),
            F.count_if(~F.col("is_new")).alias("lost"),
        )
    )


def read_documents(store: Store) -> DataFrame:
    """Read the current version of each non-deleted page. ``fetch_id`` is null for original rows."""
    return store.read(DOCUMENTS).filter(~F.col("gone")).drop("gone")


def build_frequency_report(store: Store) -> DataFrame:
    """Report how each term's document frequency has changed since the initial load.

    Returns the initial ``old_freq``, the documents ``gained`` and ``lost``, and ``new_freq``.
    """
    current_freqs = store.read(FREQUENCIES).withColumnRenamed("doc_freq", "new_freq")
    totals = (
        current_freqs.unionByName(store.read(TERM_CHANGES), allowMissingColumns=True)
        .groupBy("term")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("gained", "lost", "new_freq")
            )
        )
    )
    old_freq = F.col("new_freq") - F.col("gained") + F.col("lost")
    return totals.select(
        "term", old_freq.alias("old_freq"), "gained", "lost", "new_freq"
    )
