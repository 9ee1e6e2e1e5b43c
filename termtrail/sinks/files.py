"""Write raw files from chunks on the executors, to any file system the session supports."""

import itertools
import math
import uuid
from collections.abc import Iterable
from operator import attrgetter
from typing import BinaryIO

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from termtrail.session import core_count
from termtrail.sources.files import (
    READ_BUFFER_BYTES,
    join_path,
    is_mounted,
    mounted_path,
)
from termtrail.storage import hadoop_files
from termtrail.storage.folders import Location

BYTES_PER_TASK = 256 * 1024 * 1024


def write_files(pieces: DataFrame, folder: str, total_bytes: int) -> None:
    """Write one file per ``path`` under ``folder``, concatenating its rows in ``position`` order.

    Each row appends the first ``source_bytes`` of the ``source`` file, then its ``content``. Either
    may be null. A single task streams each file to a unique temporary path and renames it on
    completion, so task retries are safe. ``total_bytes`` only determines the number of tasks.
    """
    spark = pieces.sparkSession
    target = Location(pieces.sparkSession, folder)
    num_tasks = max(core_count(spark), math.ceil(total_bytes / BYTES_PER_TASK))
    sorted_df = pieces.repartition(num_tasks, "path").sortWithinPartitions(
        "path", "position"
    )
    with target.work_path() as staging_dir:
        staging_dir.make_folder()
        prepared_df = sorted_df.select(
            join_path(F.lit(str(target)), "path").alias("file"),
            F.lit(str(staging_dir)).alias("work"),
            "source",
            F.zeroifnull("source_bytes").cast("long").alias("source_bytes"),
            F.coalesce("content", F.lit(b"")).alias("content"),
        )
        sources_mounted = pieces.filter(~is_mounted(F.col("source"))).isEmpty()
        if sources_mounted and is_mounted(str(target)):
            prepared_df.foreachPartition(_write_mounted)
        else:
            hadoop_files.write_pieces(prepared_df)


def _write_mounted(pieces: Iterable[Row]) -> None:
    for (file, staging_dir), file_pieces in itertools.groupby(
        pieces, attrgetter("file", "work")
    ):
        temp_path = mounted_path(staging_dir) / uuid.uuid4().hex
        target = mounted_path(file)
        with temp_path.open("xb") as output:
            for piece in file_pieces:
                if piece.source_bytes:
                    _copy_prefix(piece.source, piece.source_bytes, output)
                output.write(piece.content)
        target.parent.mkdir(parents=True, exist_ok=True)
        temp_path.replace(target)


def _copy_prefix(file: str, num_bytes: int, output: BinaryIO) -> None:
    with mounted_path(file).open("rb") as source:
        while num_bytes:
            if not (block := source.read(min(num_bytes, READ_BUFFER_BYTES))):
                raise EOFError(f"{file} has shrunk since it was listed")
            num_bytes -= output.write(block)
