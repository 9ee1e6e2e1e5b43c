"""Read Parquet tables stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.operators.clicks import filter_complete_clicks
from termtrail.session import core_count
from termtrail.storage.folders import Location

# Typical size of a Parquet row group, the smallest unit that a scan can assign to a task.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without transformations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete clicks from ``search_clicks``, with their ``host``."""
    return filter_complete_clicks(read_table(spark, data_dir, "search_clicks"))


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "web_docs"
) -> DataFrame:
    """Read a document table with enough partitions to tokenize on all cores.

    Tokenizing is far more expensive than reading, so a table with too few row groups to use every
    core is repartitioned first. Larger tables are scanned without a shuffle.
    """
    docs = read_table(spark, data_dir, name)
    num_cores = core_count(spark)
    size = Location(spark, f"{data_dir}/{name}.parquet").size()
    return (
        docs
        if size >= num_cores * ROW_GROUP_BYTES
        else docs.repartition(num_cores, "doc_id")
    )
