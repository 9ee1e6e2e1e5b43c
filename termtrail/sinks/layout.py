"""File layouts that cluster rows by key and sort them within each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.operators.clicks import count_clicks
from termtrail.operators.joins import join_skewed
from termtrail.operators.search import build_posting_blocks
from termtrail.storage.folders import published

# Maximum array length when exploding a count back into rows.
MAX_REPEATS_PER_CHUNK = 10_000
# Write one file per task. Sorted duplicates compress so well that a very large host would fit in
# one row group, which only a single task can read, so row groups are also capped by row count.
LAYOUT_OPTIONS = {"maxRecordsPerFile": 0, "parquet.block.row.count.limit": 500_000}


def file_number() -> Column:
    """Return the part number from the name of the file a row was read from."""
    return F.get(F.split("_metadata.file_name", "-"), 1).cast("int")


def column_list(names: str | Sequence[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def sort_within_groups(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: str | Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition by ``keys`` and sort each partition by ``keys``, then ``order_by``."""
    keys = column_list(keys)
    count_args = [num_partitions] if num_partitions else []
    return df.repartition(*count_args, *keys).sortWithinPartitions(
        *keys, *column_list(order_by)
    )


def write_host_layout(
    clicks: DataFrame, path: str, num_files: int | None = None
) -> None:
    """Write one ``(host, query)`` row per click as sorted Parquet, with each host in a single file.

    A single task must write all rows for a host. To reduce its load, only aggregated counts are
    shuffled and sorted, then exploded back into rows at write time.
    """
    counts = sort_within_groups(count_clicks(clicks), ["host"], ["query"], num_files)
    remaining = F.sequence("clicks", F.lit(1), F.lit(-MAX_REPEATS_PER_CHUNK))
    repeats = F.sequence(F.lit(1), F.least("left", F.lit(MAX_REPEATS_PER_CHUNK)))
    df = counts.withColumn("left", F.explode(remaining)).withColumn(
        "repeat", F.explode(repeats)
    )
    with published(clicks.sparkSession, path) as staging_dir:
        df.select("host", "query").write.options(**LAYOUT_OPTIONS).parquet(staging_dir)


def read_host_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read stored clicks with their ``file_no`` and ``seq``, the row number within each host."""
    df = spark.read.parquet(path).select(
        "host",
        "query",
        file_number().alias("file_no"),
        F.col("_metadata.row_index").alias("row"),
    )
    host_stats = df.groupBy("host").agg(
        F.min("row").alias("first_row"), F.count("*").alias("rows")
    )
    seq = F.col("row") - F.col("first_row") + 1
    joined_df = join_skewed(df, host_stats, "host", rows="rows", deal_by="row")
    return joined_df.select("host", seq.alias("seq"), "query", "file_no")


def write_inverted_index(docs: DataFrame, path: str) -> None:
    """Write posting blocks as Parquet, sorted so that lookups can skip most row groups."""
    with published(docs.sparkSession, path) as staging_dir:
        build_posting_blocks(docs).sortWithinPartitions(
            "term", "block_no"
        ).write.parquet(staging_dir)
