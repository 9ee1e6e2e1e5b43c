"""Write a document table in the archive format read by ``termtrail.sources.archives``.

The output directory contains the archives under ``archives/`` and a Parquet table under
``catalog/`` that maps ``doc_id`` to ``path`` and ``record_no``.

Each task attempt writes its partition to its own files, so the corpus is not shuffled.
Spark commits the catalog rows of exactly one attempt per partition, and only files listed in
the catalog are published. Failed and speculative attempts therefore add no extra documents.
"""

import functools
import itertools
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termtrail.session import core_count
from termtrail.sources.archives import ENTRY_TYPE, INDEX_SUFFIX, read_indexed_documents
from termtrail.sources.file_systems import make_folder_opener, require_supported_scheme
from termtrail.storage.folders import Location, published

DEFAULT_FILE_BYTES = 256 * 1024 * 1024
CATALOG_SCHEMA = "doc_id long, path string, record_no long"


def write_archives(
    docs_df: DataFrame, path: str, max_bytes: int = DEFAULT_FILE_BYTES
) -> None:
    """Publish the ``(doc_id, text)`` rows with non-null text as a new archive directory.

    Each data file holds at most ``max_bytes``, unless a single record exceeds that limit.
    """
    spark = docs_df.sparkSession
    open_folder = make_folder_opener(docs_df.sparkSession)
    require_supported_scheme(str(Location(spark, path)))
    texts_df = docs_df.filter(F.col("text").isNotNull()).select("doc_id", "text")
    with published(spark, path) as staging_dir, Location(
        spark, staging_dir
    ).work_path() as work_dir:
        pack_partition = functools.partial(
            _pack_partition, open_folder, str(work_dir), max_bytes
        )
        catalog_df = texts_df.mapInArrow(
            pack_partition, f"{CATALOG_SCHEMA}, attempt string"
        )
        catalog_df.write.parquet(f"{staging_dir}/catalog")

        Location(spark, f"{staging_dir}/archives").make_folder()
        files_df = (
            spark.read.parquet(f"{staging_dir}/catalog")
            .select("attempt", "path")
            .distinct()
        )
        move_archives = functools.partial(
            _move_archives, open_folder, staging_dir, work_dir.name
        )
        files_df.repartition(core_count(spark), "path").foreachPartition(move_archives)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog that maps each document to its archive path and record number."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(f"{path}/catalog")


def read_packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``text`` from the archives and join it to the catalog."""
    texts_df = read_indexed_documents(spark, f"{path}/archives")
    catalog_df = read_catalog(spark, path)
    return texts_df.join(catalog_df, ["path", "record_no"]).select(
        *catalog_df.columns, "text"
    )


def _assign_files(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Iterator[tuple]:
    """Compress texts and yield ``(file_no, doc_id, payload)``, rolling files at ``max_bytes``."""
    file_no, file_bytes = 0, 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            payload = zlib.compress(text.as_buffer())
            if file_bytes and file_bytes + len(payload) > max_bytes:
                file_no, file_bytes = file_no + 1, 0
            file_bytes += len(payload)
            yield file_no, doc_id, payload


def _pack_partition(
    open_folder: Callable,
    folder: str,
    max_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem = open_folder(folder)
    attempt_id = uuid.uuid4().hex
    partition_dir = f"part-{TaskContext.get().partitionId():05d}"
    filesystem.create_dir(f"{attempt_id}/{partition_dir}")
    for file_no, records in itertools.groupby(
        _assign_files(batches, max_bytes), itemgetter(0)
    ):
        path = f"{partition_dir}/{file_no:05d}.pack"
        doc_ids = []
        lengths = []
        with filesystem.open_output_stream(
            f"{attempt_id}/{path}", buffer_size=2**20
        ) as data_file:
            for _, doc_id, payload in records:
                data_file.write(payload)
                doc_ids.append(doc_id)
                lengths.append(len(payload))
        with filesystem.open_output_stream(
            f"{attempt_id}/{path}{INDEX_SUFFIX}"
        ) as index_file:
            index_file.write(np.array(lengths, ENTRY_TYPE).tobytes())
        num_records = len(doc_ids)
        columns = [
            doc_ids,
            [path] * num_records,
            range(num_records),
            [attempt_id] * num_records,
        ]
        yield pa.record_batch(columns, names=["doc_id", "path", "record_no", "attempt"])


def _move_archives(
    open_folder: Callable, folder: str, source: str, files: Iterable[Row]
) -> None:
    """Move files into ``archives/``, skipping any already moved so task retries are idempotent."""
    filesystem = open_folder(folder)
    for file in files:
        filesystem.create_dir(f"archives/{posixpath.dirname(file.path)}")
        for path in (file.path, file.path + INDEX_SUFFIX):
            if (
                filesystem.get_file_info(f"archives/{path}").type
                == fs.FileType.NotFound
            ):
                filesystem.move(f"{source}/{file.attempt}/{path}", f"archives/{path}")
