"""Compute document frequencies for a directory of archives, as a full or incremental job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.functions.times import utc_day
from termtrail.operators.terms import distinct_terms, document_frequency
from termtrail.sinks.tsv import write_tsv
from termtrail.sources.archives import (
    ARCHIVE_SCHEMA,
    DEFAULT_SPLIT_BYTES,
    is_paired,
    list_archives,
    read_archives,
    read_indexed_documents,
)
from termtrail.storage.folders import Location
from termtrail.storage.store import Store, Table

OUTPUT_SCHEMA = "term string, doc_freq long"

PROCESSED_ARCHIVES = Table("counted_archives", ARCHIVE_SCHEMA)
FREQUENCIES = Table(
    "frequencies",
    "term string, doc_freq long, first_day date, last_day date",
    key=("term",),
)


def run_document_frequency(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    bytes_per_split: int = DEFAULT_SPLIT_BYTES,
    num_files: int | None = None,
    skip_unindexed: bool = False,
) -> None:
    """Write each term's document frequency in the archives as a ``term<TAB>count`` line.

    Corrupt records contribute any recoverable text. The output directory must not exist yet.
    """
    Location(spark, output_path).require_absent()
    docs = read_indexed_documents(spark, input_path, bytes_per_split, skip_unindexed)
    write_tsv(document_frequency(docs), output_path, ["term"], num_files)


def preview_document_frequency(
    spark: SparkSession,
    input_path: str,
    one_in: int = 10,
    bytes_per_split: int = DEFAULT_SPLIT_BYTES,
) -> DataFrame:
    """Estimate ``doc_freq`` by decompressing a reproducible ``1 / one_in`` random sample."""
    sample = read_archives(
        list_archives(spark, input_path), bytes_per_split, fraction=1 / one_in
    )
    counts = document_frequency(sample).withColumnRenamed("doc_freq", "sample_docs")
    return counts.withColumn("doc_freq", one_in * F.col("sample_docs"))


def update_document_frequency(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    bytes_per_split: int = DEFAULT_SPLIT_BYTES,
) -> None:
    """Incrementally update ``FREQUENCIES`` from complete, unprocessed archives.

    ``first_day`` and ``last_day`` are the earliest and latest UTC days on which an archive
    containing the term became complete. The counts and ``PROCESSED_ARCHIVES`` are updated in one
    commit, so the job is idempotent.
    """
    store = Store(spark, store_path)
    complete_archives = list_archives(spark, input_path).filter(is_paired())
    new_archives = complete_archives.join(
        store.read(PROCESSED_ARCHIVES), "path", "left_anti"
    )
    if new_archives.isEmpty():
        return
    docs = read_archives(
        store.append(PROCESSED_ARCHIVES, new_archives).rows, bytes_per_split
    )
    day = utc_day("ready_at")
    dated_docs = docs.withColumns(
        {"doc_freq": F.lit(1), "first_day": day, "last_day": day}
    )
    store.accumulate(
        FREQUENCIES,
        distinct_terms(dated_docs),
        doc_freq=F.sum,
        first_day=F.min,
        last_day=F.max,
    )
    store.commit()
