"""Approximate reports. See ``termtrail.operators.sketches`` for their error bounds."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.operators import sketches
from termtrail.operators.terms import distinct_terms
from termtrail.sources.archives import decode_indexes
from termtrail.sources.tables import read_clicks, read_corpus, read_table
from termtrail.storage.scratch import scratch_path


def approx_best_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's top query without computing exact counts for all its queries."""
    return sketches.approx_best_query(read_clicks(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms that occur in at least 2% of documents."""
    return sketches.approx_frequent_terms(read_corpus(spark, data_dir))


def approx_document_frequency(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write a fixed-size corpus sketch and estimate document frequencies of tracked query terms."""
    output_path = output_path or scratch_path(spark, "frequency_sketch")
    sketch = sketches.FrequencySketch()
    sketch.summarize(read_corpus(spark, data_dir)).write.parquet(output_path)
    terms_df = distinct_terms(read_table(spark, data_dir, "tracked_queries"), "query")
    return sketch.estimate(spark.read.parquet(output_path), terms_df)


def approx_host_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size of each crawled host and of the whole corpus."""
    return sketches.approx_host_vocabulary(read_corpus(spark, data_dir))


def approx_weekly_distinct_queries(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write daily sketches per host and merge them to estimate weekly distinct query counts."""
    output_path = output_path or scratch_path(spark, "daily_query_sketches")
    daily_sketches_df = sketches.daily_query_sketches(read_clicks(spark, data_dir))
    daily_sketches_df.sortWithinPartitions("day").write.parquet(output_path)
    return sketches.distinct_queries_per_period(spark.read.parquet(output_path))


def approx_record_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of compressed record size."""
    records_df = decode_indexes(read_table(spark, data_dir, "archive_files"))
    return sketches.record_size_quantiles(records_df)
