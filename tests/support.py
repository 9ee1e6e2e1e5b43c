"""Helpers for building inputs and comparing results."""

import math
import os
import struct
import zlib
from collections.abc import Callable
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from termtrail.storage.store import Store

# A Monday, six days before daylight saving time starts in the test session's time zone.
START = datetime(2024, 3, 4, tzinfo=UTC)


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(days=days, **timedelta_kwargs)


def day(offset: int):
    return at(offset).date()


def _sort_key(row: tuple) -> str:
    def normalize(value):
        if isinstance(value, datetime):
            return value.timestamp()
        return round(value, 4) + 0.0 if isinstance(value, float) else value

    return repr([normalize(value) for value in row])


def rows(table) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of tuples into a deterministically sorted list."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def _is_close(a, b) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert is_match, f"got {actual_row!r:.400}, expected {expected_row!r:.400}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def load(data_dir: str, table_name: str) -> list[SimpleNamespace]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def write_file(path: Path, content: bytes, landed_at: datetime = START) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (landed_at.timestamp(),) * 2)


def compress_text(text: str) -> bytes:
    return zlib.compress(text.encode())


def encode_index(*lengths: int) -> bytes:
    return struct.pack(f"<{len(lengths)}I", *lengths)


def write_archive(
    path: Path, records: list[str | bytes], landed_at: datetime = START
) -> None:
    """Write a data file and its index. Strings are compressed; bytes are written unchanged."""
    payloads = [
        compress_text(record) if isinstance(record, str) else record
        for record in records
    ]
    write_file(path, b"".join(payloads), landed_at)
    write_file(Path(f"{path}.idx"), encode_index(*map(len, payloads)), landed_at)


def read_output_files(output_dir: Path) -> list[list[bytes]]:
    """Return the lines of each part file in an output directory, preserving line endings."""
    return [
        file.read_bytes().splitlines(keepends=True)
        for file in sorted(output_dir.glob("part-*"))
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the number of rows output by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        node
        for node in map(leaves.apply, range(leaves.size()))
        if "parquet" in node.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def collect_shuffle_metrics(df: DataFrame) -> list[SimpleNamespace]:
    """Execute a DataFrame and return each shuffle's ``rows``, ``partitions`` and ``schema``."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes.extend(map(node.children().apply, range(node.children().size())))
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            metadata = {
                "partitions": node.numPartitions(),
                "schema": node.schema().catalogString(),
            }
            shuffles.append(SimpleNamespace(rows=records_written, **metadata))
    return shuffles


def collect_all_shuffle_metrics(
    spark, build_df: Callable[[], DataFrame]
) -> list[SimpleNamespace]:
    """Run ``collect_shuffle_metrics`` on every DataFrame ``build_df`` checkpoints or returns."""
    df_class, dfs = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        dfs.append(df)
        return original_checkpoint(df)

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with mock.patch.object(df_class, "checkpoint", record_checkpoint):
            dfs.append(build_df())
    return [shuffle for df in dfs for shuffle in collect_shuffle_metrics(df)]


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does on executor loss."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(context.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_at_commit(committed: bool = False):
    """Inject and expect a job failure just before the commit, or just after if ``committed``."""
    original_commit = Store.commit

    def failing_commit(store: Store) -> None:
        if committed:
            original_commit(store)
        raise RuntimeError("the job was stopped")

    with mock.patch.object(Store, "commit", failing_commit), pytest.raises(
        Exception, match="was stopped"
    ):
        yield
