"""Export jobs that write tables in another format or layout and return the written data.

If ``output_path`` is omitted, they write to scratch space that lasts until the application exits.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from termtrail.jobs import recrawl
from termtrail.operators.clicks import count_clicks
from termtrail.session import shuffle_partition_count
from termtrail.sinks.archives import read_packed_documents, write_archives
from termtrail.sinks.layout import read_host_layout, write_host_layout
from termtrail.sinks.tsv import read_tsv_lines, write_tsv
from termtrail.sources.tables import read_clicks, read_corpus, read_table
from termtrail.storage.scratch import scratch_path
from termtrail.storage.store import Store


def host_sorted_layout(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """Write clicks clustered by host and sorted by query so consumers can read in one pass."""
    output_path = output_path or scratch_path(spark, "clicks_by_host")
    write_host_layout(
        read_clicks(spark, data_dir),
        output_path,
        num_files or shuffle_partition_count(spark),
    )
    return read_host_layout(spark, output_path)


def sorted_tsv_export(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """Export click counts by host and query as sorted TSV, quarantining rows unsafe for TSV."""
    output_path = output_path or scratch_path(spark, "click_counts")
    counts_df = count_clicks(read_clicks(spark, data_dir))
    write_tsv(counts_df, output_path, ["host", "query"], num_files, quarantine=True)
    return read_tsv_lines(spark, output_path)


def archive_pack_job(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    max_bytes: int = 2**20,
) -> DataFrame:
    """Pack the crawled documents into indexed archives of at most ``max_bytes``."""
    output_path = output_path or scratch_path(spark, "packed")
    write_archives(read_corpus(spark, data_dir), output_path, max_bytes)
    return read_packed_documents(spark, output_path)


def recrawl_merge_job(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    batch_length: timedelta = timedelta(days=14),
) -> DataFrame:
    """Store the crawled documents and merge the recrawl feed into them in batches."""
    store = Store(spark, output_path or scratch_path(spark, "corpus"))
    recrawl.initialize_corpus(store, read_table(spark, data_dir, "web_docs"))
    recrawl.apply_feed(store, read_table(spark, data_dir, "page_fetches"), batch_length)
    return recrawl.read_documents(store)


def recrawl_frequency_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Store the crawl's document frequencies and update them incrementally from changed pages."""
    store = Store(spark, output_path or scratch_path(spark, "corpus"))
    recrawl.initialize_corpus(store, read_corpus(spark, data_dir), count_terms=True)
    recrawl.apply_fetches(store, read_table(spark, data_dir, "page_fetches"))
    return recrawl.build_frequency_report(store)
