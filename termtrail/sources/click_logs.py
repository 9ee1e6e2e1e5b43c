"""Read click logs: plain or compressed text files of ``query<TAB>url`` lines.

Logs are read with Spark's text source, which splits large uncompressed files across tasks, infers
the codec from the file extension, ends lines at LF, CRLF or CR, and drops a leading BOM.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtrail.operators.clicks import OnMalformed, parse_clicks
from termtrail.session import core_count, default_settings
from termtrail.sources.files import base_folder
from termtrail.storage.scratch import checkpoint

# Matches the scheme and authority at the start of an absolute path.
URI_PREFIX_PATTERN = r"^[^:]+:(?://[^/]*)?"
# Hadoop's default local file system looks for a sidecar checksum file, and fails to build its path
# if the file name contains a colon. Logs have no checksum files.
NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_log_lines(
    spark: SparkSession, path: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read each line under a file, folder or glob as ``value``, which may contain invalid UTF-8.

    ``path`` and ``landed_at`` are defined as in ``list_files``, and filtering on either prunes
    files before they are opened. ``only`` restricts the read to the given relative paths, so other
    files are not even listed. ``split_start`` identifies the input split within a file.
    """
    folder = base_folder(spark, path)
    escaped_paths = [
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", f"{folder}/{name}") for name in only or ()
    ]
    reader = spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            core_count(spark)
        )
    }
    with default_settings(spark, conf):
        lines = reader.options(**NO_LOCAL_CHECKSUMS).text(
            path if only is None else escaped_paths
        )
    return lines.select(
        _relative_path(F.col("_metadata.file_path"), folder).alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        "value",
    )


def _relative_path(uri: Column, folder: str) -> Column:
    def strip_prefix(num_slashes: int) -> Column:
        return F.substr(uri, F.length(F.substring_index(uri, "/", num_slashes)) + 2)

    depth = re.sub(URI_PREFIX_PATTERN, "", folder).rstrip("/").count("/") + 1
    encoded = F.when(uri.contains("://"), strip_prefix(depth + 2)).otherwise(
        strip_prefix(depth)
    )
    # Escape plus signs first: ``url_decode`` uses form decoding, which turns them into spaces.
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(encoded)


def read_click_log(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read one ``(path, query, url)`` per line of a file, folder or glob. See ``parse_clicks``."""
    lines = read_log_lines(spark, path).select("path", "value")
    return parse_clicks(lines, on_malformed=on_malformed)


def locate_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return ``(path, landed_at, line_no, line)`` per malformed line, numbered from 1 in each file.

    ``lines`` must contain complete, unshuffled files from ``read_log_lines``. Row IDs are then
    consecutive within a split, so a line number is its position in the split plus the line count
    of the preceding splits. Valid lines are aggregated to one count per split before any shuffle.
    """
    df = parse_clicks(
        lines.withColumn("id", F.monotonically_increasing_id()), "value", "mark"
    )
    malformed = F.when(~F.col("valid"), F.struct("id", "value"))
    line_counts = checkpoint(
        df.groupBy(
            "path", "landed_at", "split_start", malformed.alias("malformed")
        ).agg(F.min("id").alias("first_id"), F.count("*").alias("lines"))
    )
    window = Window.partitionBy("path").orderBy("split_start")
    preceding_lines = F.sum("lines").over(window) - F.col("lines")
    split_offsets = (
        line_counts.groupBy("path", "split_start")
        .agg(F.min("first_id").alias("first_id"), F.sum("lines").alias("lines"))
        .select(
            "path",
            "split_start",
            (preceding_lines + 1 - F.col("first_id")).alias("shift"),
        )
    )
    return (
        line_counts.filter(F.col("malformed").isNotNull())
        .join(split_offsets, ["path", "split_start"])
        .select(
            "path",
            "landed_at",
            (F.col("malformed.id") + F.col("shift")).alias("line_no"),
            F.make_valid_utf8("malformed.value").alias("line"),
        )
    )
