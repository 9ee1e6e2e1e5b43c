"""Parquet tables with atomic, exactly-once multi-table commits for incremental and streaming jobs.

Every write adds an immutable directory ``<table>/part=<id>``. A commit is a small manifest file
listing the active parts. Readers see only committed parts, so an interrupted run has no visible
effect and can safely be retried. A store supports one writer at a time.

Write cost is proportional to the rows written. Files are sorted by key, so lookups skip most of
them. Small parts are compacted with each other until their total size reaches that of the
preceding part.

This implements the subset of a table format such as Delta Lake or Iceberg that the jobs need, so
they can run on plain Spark.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtrail.operators.joins import broadcast_if_small
from termtrail.storage.folders import Location
from termtrail.storage.scratch import checkpoint

# Partition name used for tables without ``partition_by``.
UNPARTITIONED = ""
# ``max_parts`` value for large append-only tables that would not benefit from compaction.
NO_COMPACTION = float("inf")
# Maximum number of lookup keys pushed down to the Parquet reader for page skipping.
MAX_PUSHDOWN_KEYS = 1000


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    Attributes:
        name: Name of the table's directory in the store.
        schema: Table schema as a DDL string.
        key: Primary key columns used by ``upsert``. A key must stay in one partition.
        live: SQL predicate for active rows. Upserting a row that fails it deletes the key.
        partition_by: Partition column. Values must be non-null dates or path-safe strings.
        max_parts: Number of parts in a partition above which its newer parts are compacted.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    live: str = "true"
    partition_by: str | None = None
    max_parts: float = 16

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


class Part(NamedTuple):
    """Result of a write: the rows read back from storage and the partitions written."""

    rows: DataFrame
    partitions: list[str]


def _get_latest_records(table: Table, df: DataFrame) -> DataFrame:
    row_num = F.row_number().over(
        Window.partitionBy(*table.key).orderBy(F.desc("part"))
    )
    return df.withColumn("age", row_num).filter(F.col("age") == 1).drop("age")


def _repartition_by_key_range(table: Table, df: DataFrame) -> DataFrame:
    return df.repartitionByRange(*table.key) if table.key else df


def _make_key_filter(matching: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter that pushes down small key sets and broadcasts moderate ones."""
    keys_df = broadcast_if_small(matching.distinct())
    key_sample = keys_df.limit(MAX_PUSHDOWN_KEYS + 1).toArrow()

    def filter_by_keys(df: DataFrame) -> DataFrame:
        for name in (
            key_sample.column_names if len(key_sample) <= MAX_PUSHDOWN_KEYS else ()
        ):
            df = df.filter(
                F.col(name).isin(key_sample[name].unique().drop_null().to_pylist())
            )
        return df.join(keys_df, keys_df.columns, "left_semi")

    return filter_by_keys


class Store:
    """A snapshot of the tables under ``root`` at commit ``version`` (the latest by default).

    Writes are visible to this instance immediately, and to other readers after ``commit``.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self._root = Location(spark, root)
        if version is None:
            commit_files = (self._root / "_commits").names()
            version = max(
                (int(name) for name in commit_files if name.isdigit()), default=0
            )
        self.version = version
        manifest = json.loads(self._commit_file(version).read_text()) if version else {}
        # ID of the last streaming micro-batch applied.
        self.batch_id: int = manifest.get("batch_id", -1)
        # table name -> partition -> part IDs, oldest first
        self._parts: dict[str, dict[str, list[str]]] = manifest.get("parts", {})

    def partitions(self, table: Table) -> list[str]:
        """Return the table's partition values as sorted strings."""
        return sorted(self._parts.get(table.name, {}))

    def read(
        self,
        table: Table,
        partitions: Iterable[str] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table's current rows.

        Args:
            partitions: Read only these partitions.
            matching: Keep only rows that match this DataFrame (a semi-join). It must contain only
                columns that an upsert never changes.
        """
        parts = self._parts.get(table.name, {})
        if partitions is not None:
            parts = {name: parts[name] for name in partitions if name in parts}
        key_filter = (
            (lambda df: df)
            if matching is None or not parts
            else _make_key_filter(matching)
        )
        delta_parts = {name: ids[1:] for name, ids in parts.items() if len(ids) > 1}
        if not (table.key and delta_parts):
            result_df = key_filter(self._scan(table, parts))
        elif matching is not None:
            result_df = _get_latest_records(table, key_filter(self._scan(table, parts)))
        else:
            # Deduplicate only the delta parts to avoid shuffling the large base parts.
            delta_df = self._scan(table, delta_parts)
            key = F.struct(*table.key)
            changed_keys_df = broadcast_if_small(
                delta_df.select(key.alias("_key")).distinct()
            )
            base_df = self._scan(table, {name: ids[:1] for name, ids in parts.items()})
            unchanged_df = base_df.join(
                changed_keys_df, key == F.col("_key"), "left_anti"
            )
            result_df = unchanged_df.unionByName(_get_latest_records(table, delta_df))
        return result_df.filter(table.live).select(*table.columns)

    def append(self, table: Table, df: DataFrame) -> Part:
        """Append ``df`` to a table without a primary key."""
        return self._compacting(table, self._write(table, df))

    def upsert(self, table: Table, df: DataFrame) -> Part:
        """Insert or replace rows by primary key. ``df`` must have one row per key."""
        return self._compacting(table, self._write(table, df))

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[str] = (UNPARTITIONED,)
    ) -> Part:
        """Overwrite the given partitions with ``df``."""
        return self._write(
            table, _repartition_by_key_range(table, df), dict.fromkeys(partitions, 0)
        )

    def accumulate(self, table: Table, df: DataFrame, **agg_funcs: Callable) -> Part:
        """Merge ``df`` into the stored rows by key, using the given aggregate for each column."""

        def aggregate_by_key(input_df: DataFrame) -> DataFrame:
            aggregates = (
                agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
            )
            return input_df.groupBy(*table.key).agg(*aggregates)

        new_df = checkpoint(aggregate_by_key(df))
        existing_df = self.read(table, matching=new_df.select(*table.key))
        return self.upsert(table, aggregate_by_key(new_df.unionByName(existing_df)))

    def commit(self) -> None:
        """Commit all pending writes atomically. Fails if another writer has committed first."""
        with self._commit_file(self.version + 1).publishing() as staging_path:
            staging_path.write_text(
                json.dumps({"batch_id": self.batch_id, "parts": self._parts})
            )
        self.version += 1

    def _write(
        self, table: Table, df: DataFrame, retain: dict[str, int] | None = None
    ) -> Part:
        """Write a part. Partitions listed in ``retain`` keep only that many of their oldest."""
        parts = self._parts.setdefault(table.name, {})
        last_sequence = max(
            (int(ids[-1].split("-")[0]) for ids in parts.values()), default=0
        )
        part_id = f"{last_sequence + 1:010d}-{uuid.uuid4().hex[:8]}"
        part_dir = self._root / f"{table.name}/part={part_id}"

        df = df.to(StructType.fromDDL(table.schema))
        sort_columns = [name for name in (table.partition_by, *table.key) if name]
        writer = (df.sortWithinPartitions(*sort_columns) if table.key else df).write
        if table.partition_by:
            writer.partitionBy(table.partition_by).parquet(str(part_dir))
            written_partitions = [
                name.split("=")[1] for name in part_dir.names() if "=" in name
            ]
        else:
            writer.parquet(str(part_dir))
            written_partitions = [UNPARTITIONED]

        for name, count in (retain or {}).items():
            if retained_ids := parts.pop(name, [])[:count]:
                parts[name] = retained_ids
        for name in written_partitions:
            parts.setdefault(name, []).append(part_id)
        written_df = self._scan(table, {name: [part_id] for name in written_partitions})
        return Part(written_df.select(*table.columns), written_partitions)

    def _compacting(self, table: Table, part: Part) -> Part:
        parts = self._parts[table.name]
        to_compact = [
            name for name in part.partitions if len(parts[name]) > table.max_parts
        ]
        for name in to_compact:
            paths = [self._folder(table, name, part_id) for part_id in parts[name]]
            sizes = [Location(self.spark, path).size() for path in paths]
            # To limit write amplification, compact a part only once newer parts add up to its size.
            candidates = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            start_index = min(next(candidates, len(sizes)), len(sizes) - 2)
            df = self._scan(table, {name: parts[name][start_index:]})
            if table.key:
                df = _repartition_by_key_range(table, _get_latest_records(table, df))
            else:
                df = df.hint("rebalance")
            # Keep tombstones as long as an older part may still contain the deleted key.
            self._write(
                table, df if start_index else df.filter(table.live), {name: start_index}
            )
        return part

    def _commit_file(self, version: int) -> Location:
        return self._root / f"_commits/{version:010d}"

    def _folder(self, table: Table, partition: str, part_id: str) -> str:
        prefix = f"{table.partition_by}=" if table.partition_by else ""
        return f"{self._root}/{table.name}/part={part_id}/{prefix}{partition}"

    def _scan(self, table: Table, parts: dict[str, list[str]]) -> DataFrame:
        base_path = f"{self._root}/{table.name}"
        paths = [
            self._folder(table, name, part_id)
            for name in parts
            for part_id in parts[name]
        ]
        schema = f"{table.schema}, part string"
        if not paths:
            # limit(0) lets the optimizer detect the empty relation and eliminate joins on it.
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )
