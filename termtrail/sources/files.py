"""List and open files on the executors.

Spark's ``binaryFile`` source loads entire files, is limited to 2 GiB and skips empty files. These
helpers support readers that need byte ranges of very large files or a complete file listing.

Tasks open files in mounted (``file:``) folders directly. All other folders are accessed through
the session's Hadoop file system, regardless of scheme and configuration.
"""

import functools
import io
import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termtrail.session import core_count
from termtrail.storage import hadoop_files
from termtrail.storage.folders import Location

# ``path`` is relative to ``folder``, and ``landed_at`` is the file's modification time.
FILE_SCHEMA = "folder string, path string, size long, landed_at timestamp"

# As in Spark's built-in sources, names starting with a dot or an underscore are treated as hidden.
HIDDEN_PATH_PATTERN = r"(^|/)[._]"

MOUNTED_SCHEME = "file:"
READ_BUFFER_BYTES = 256 * 1024


class ByteRange(NamedTuple):
    """A byte range of the file at ``path``, relative to a row's ``folder``."""

    path: Column
    offset: Column
    length: Column


def is_mounted(location: Column | str) -> Column | bool:
    """Return whether a path in ``Location`` format can be opened directly by the OS."""
    return location.startswith(MOUNTED_SCHEME)


def mounted_path(location: str) -> Path:
    """Convert a mounted (``file:``) location to a local path."""
    return Path(location.removeprefix(MOUNTED_SCHEME))


def join_path(folder: Column | str, path: Column | str) -> Column:
    """Join a folder and a relative path into a full file path."""
    return F.concat(folder, F.lit("/"), path)


def map_ranges(
    df: DataFrame,
    read_fn: Callable[..., Iterator[dict[str, Sequence]]],
    schema: str,
    ranges: Sequence[ByteRange] = (),
    mounted: bool = False,
) -> DataFrame:
    """Call ``read_fn(row, *files)`` on the executors, with a file opened at each range's start.

    ``read_fn`` yields dictionaries of equal-length columns. Any ``schema`` columns it omits are
    copied from the input row. Unless all folders are ``mounted``, ranges are buffered in memory.
    """
    spark = df.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    make_range_col = (
        F.struct if mounted else functools.partial(hadoop_files.read_range, spark)
    )
    open_range = _open_mounted if mounted else io.BytesIO
    range_cols = [f"_range_{i}" for i in range(len(ranges))]
    for name, (path, offset, length) in zip(range_cols, ranges):
        df = df.withColumn(
            name, make_range_col(join_path("folder", path), offset, length)
        )

    def read_row(row: dict) -> Iterator[pa.RecordBatch]:
        with ExitStack() as stack:
            files = [
                stack.enter_context(open_range(row.pop(name))) for name in range_cols
            ]
            for columns in read_fn(SimpleNamespace(**row), *files):
                num_rows = len(next(iter(columns.values())))
                copied = {
                    name: [row[name]] * num_rows
                    for name in arrow_schema.names & row.keys()
                }
                yield pa.record_batch(copied | columns, schema=arrow_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from read_row(row)

    # The optimizer would estimate the output size from the small metadata rows and might broadcast
    # a whole corpus. A union with an empty DataFrame of unknown size defers to runtime statistics.
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)
    return df.mapInArrow(read_partition, schema).union(unknown_size_df)


def _open_mounted(place: dict) -> BinaryIO:
    path, offset, _ = place.values()
    file = mounted_path(path).open("rb", READ_BUFFER_BYTES)
    file.seek(offset)
    return file


def base_folder(spark: SparkSession, pattern: str) -> str:
    """Return the base folder for the relative paths listed under a file, folder or glob."""
    location = Location(spark, pattern)
    prefix, *wildcards = re.split(r"[*?\[{]", str(location), maxsplit=1)
    return posixpath.dirname(prefix) if wildcards or location.is_file() else prefix


def list_files(
    spark: SparkSession,
    pattern: str,
    companion: str | None = None,
    include_hidden: bool = False,
) -> DataFrame:
    """List the files matching a file, folder or glob as ``FILE_SCHEMA``, including empty files.

    Folders are listed recursively, with subfolders processed in parallel. With ``companion``, each
    match ``X`` also includes the sidecar file ``X + companion`` if it exists. Names starting with
    ``.`` or ``_`` are excluded unless ``include_hidden`` is set.
    """
    matches = Location(spark, pattern).matches()
    if not matches:
        raise FileNotFoundError(f"nothing matches {pattern}")
    folder = base_folder(spark, pattern)
    paths = {match.removeprefix(folder).lstrip("/") for match in matches}
    if companion:
        paths |= {
            path + companion for path in paths if path and not path.endswith(companion)
        }

    entries = spark.createDataFrame(pa.table({"path": sorted(paths)})).withColumns(
        {
            "folder": F.lit(folder),
            "size": F.lit(None).cast("long"),
            "landed_at": F.lit(None).cast("timestamp"),
        }
    )
    is_visible = F.lit(include_hidden) | ~F.col("path").rlike(HIDDEN_PATH_PATTERN)
    children = _list_entries(entries, folder, recursive=False)
    repartitioned_df = children.where(is_visible).repartition(core_count(spark), "path")
    listing_df = _list_entries(repartitioned_df, folder, recursive=True)
    return listing_df.where(is_visible & F.col("size").isNotNull())


def _list_entries(entries: DataFrame, folder: str, recursive: bool) -> DataFrame:
    """Return metadata for each file and each folder's contents. Folders have a null size."""
    if is_mounted(folder):
        return map_ranges(
            entries, functools.partial(_list_mounted_entries, recursive), FILE_SCHEMA
        )
    listed = hadoop_files.list_path_entries(
        entries.sparkSession, F.col("folder"), F.col("path"), recursive
    )
    existing = F.array(F.struct("path", "size", "landed_at"))
    df = entries.withColumn(
        "found", F.when(F.col("size").isNull(), listed).otherwise(existing)
    )
    return df.select("folder", F.inline("found"))


def _list_mounted_entries(recursive: bool, entry: SimpleNamespace) -> Iterator[dict]:
    if entry.size is not None:
        yield {"path": [entry.path]}
        return
    filesystem = fs.SubTreeFileSystem(
        str(mounted_path(entry.folder)), fs.LocalFileSystem()
    )
    file_infos = [filesystem.get_file_info(entry.path)]
    if file_infos[0].type == fs.FileType.NotFound:
        return
    if not file_infos[0].is_file:
        file_infos = filesystem.get_file_info(
            fs.FileSelector(entry.path, recursive=recursive)
        )
    yield {
        "path": [info.path for info in file_infos],
        "size": [info.size if info.is_file else None for info in file_infos],
        "landed_at": [info.mtime for info in file_infos],
    }
