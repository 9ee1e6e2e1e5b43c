"""Read and write sorted UTF-8 TSV with LF line endings and no header, quoting or trimming.

Spark's CSV writer cannot produce this format because it quotes, escapes and trims fields.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtrail.sinks.layout import column_list, file_number, sort_within_groups
from termtrail.storage.folders import published
from termtrail.storage.scratch import checkpoint

# Path of quarantined rows, relative to the output folder. Readers of the text files skip names
# with a leading underscore.
QUARANTINE_PATH = "_quarantine/rows"


def write_tsv(
    df: DataFrame,
    path: str,
    key: str | Sequence[str],
    num_files: int | None = None,
    quarantine: bool = False,
) -> None:
    """Publish ``df`` as a new folder of TSV files, each sorted by ``key`` in byte order.

    A row with a null, tab, CR or LF in any field would break the format, so it fails the write.
    With ``quarantine``, such rows are saved separately for ``read_quarantine`` instead. Without
    ``num_files``, one file is written per partition of ``df``, with no shuffle.
    """
    fields = [F.col(column).cast("string") for column in df.columns]
    is_valid = F.coalesce(~F.concat(*fields).rlike(r"[\t\r\n]"), F.lit(False))
    with published(df.sparkSession, path) as staging_dir:
        if quarantine:
            df = checkpoint(df)
            df.filter(~is_valid).write.parquet(f"{staging_dir}/{QUARANTINE_PATH}")
            df = df.filter(is_valid)
        if num_files:
            df = sort_within_groups(df, key, num_partitions=num_files)
        else:
            df = df.sortWithinPartitions(*column_list(key))
        error_msg = F.concat(
            F.lit("row does not fit on a line: "), F.to_json(F.struct("*"))
        )
        line = F.when(is_valid, F.concat_ws("\t", *fields)).otherwise(
            F.raise_error(error_msg)
        )
        df.select(line).write.mode("append").text(staging_dir)


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``line`` of a TSV folder, with the ``file_no`` of its source file.

    Spark treats a U+FEFF at the start of a file as a byte-order mark and drops it.
    """
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(F.col("value").alias("line"), file_number().alias("file_no"))


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a TSV folder into a DataFrame using the DDL string ``schema``."""
    fields = F.split("line", "\t")
    return read_tsv_lines(spark, path).select(
        *(
            fields[position].cast(column.dataType).alias(column.name)
            for position, column in enumerate(StructType.fromDDL(schema))
        )
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows quarantined by ``write_tsv``."""
    return spark.read.parquet(f"{path}/{QUARANTINE_PATH}")
