"""Skew-resistant joins and size-checked broadcasts."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.session import shuffle_partition_count, task_count
from termtrail.storage.scratch import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
# Target rows per salt bucket. A key with more rows than this is considered hot.
ROWS_PER_LANE = 20_000
# Any key outside the 10,000 most frequent has under 0.01% of the rows and needs no salting.
MAX_HOT_KEYS = 10_000
# Salt buckets are hash-partitioned, so several per partition are needed to balance the load.
LANES_PER_PARTITION = 8
# Target bytes of text per block, and therefore per task.
BLOCK_BYTES = 32 * 1024 * 1024


class SaltedJoin:
    """A many-to-few join that salts only the hot keys.

    For each hot key, rows on the large side are distributed across salt buckets and rows on the
    small side are replicated to every bucket. The join runs on key and salt, so no matches are
    lost or duplicated.

    Args:
        key_counts: A DataFrame with one row per key.
        key: The name of the join column.
        rows: The column holding each key's approximate row count on the large side.
    """

    def __init__(self, key_counts: DataFrame, key: str, rows: str):
        spark = key_counts.sparkSession
        hot_keys = (
            key_counts.filter(F.col(rows) > ROWS_PER_LANE)
            .select(F.xxhash64(key), F.ceil(F.col(rows) / ROWS_PER_LANE).alias("lanes"))
            .orderBy(F.desc("lanes"))
            .take(MAX_HOT_KEYS)
        )
        max_salts = LANES_PER_PARTITION * shuffle_partition_count(spark)
        # Hashing keeps the table at 16 bytes per row. A collision only salts a cold key as well.
        salt_counts = {
            key_hash: min(num_salts, max_salts) for key_hash, num_salts in hot_keys
        }
        hot_keys_json = json.dumps(
            [
                {"_hash": key_hash, "_lanes": salt_counts[key_hash]}
                for key_hash in salt_counts
            ]
        )
        entries = F.from_json(
            F.lit(hot_keys_json), "array<struct<_hash: long, _lanes: long>>"
        )
        self._key = key
        self._hot = (
            spark.range(1, numPartitions=1).select(F.inline(entries))
            if salt_counts
            else None
        )
        self.columns = [key, "_lane"] if salt_counts else [key]

    def deal(self, large_df: DataFrame, by: str) -> DataFrame:
        """Salt each row of the large side by hashing ``by``, a column that varies within a key."""
        return self._with_lane(large_df, F.pmod(F.xxhash64(by), F.col("_lanes")))

    def copy(self, few: DataFrame) -> DataFrame:
        """Replicate each row of the small side to every salt bucket of its key."""
        return self._with_lane(
            few, F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
        )

    def match(
        self, salted_df: DataFrame, few: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows already salted by ``deal``. ``how`` may be an inner or any left join."""
        return salted_df.join(self.copy(few), self.columns, how).drop("_lane")

    def join(
        self, large_df: DataFrame, few: DataFrame, by: str, how: str = "inner"
    ) -> DataFrame:
        """Salt the large side and join it to the small side (``deal`` followed by ``match``)."""
        return self.match(self.deal(large_df, by), few, how)

    def _with_lane(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return rows
        joined = rows.join(
            F.broadcast(self._hot), F.xxhash64(self._key) == F.col("_hash"), "left"
        )
        return joined.fillna({"_lanes": 1}).select(*rows.columns, salt.alias("_lane"))


def _materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``rows`` and estimate in the same pass whether they fit the broadcast limit."""
    row_bytes = F.lit(8 * (len(rows.columns) + 1))
    for name, dtype in rows.dtypes:
        if dtype in ("array<float>", "array<double>", "array<int>", "array<bigint>"):
            row_bytes += 8 * F.zeroifnull(F.array_size(name))
        elif dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += F.zeroifnull(F.octet_length(F.col(name).cast("string")))
    checkpointed, (total_bytes,) = checkpoint_with_metrics(rows, F.sum(row_bytes))
    return checkpointed, (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint if they fit the broadcast limit.

    Otherwise joins fall back to a shuffle, where adaptive query execution splits skewed partitions.
    """
    checkpointed, is_small = _materialize_and_check_size(rows)
    return F.broadcast(checkpointed) if is_small else checkpointed


def prepare_lookup(
    lookup: DataFrame, key: str, rows: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Checkpoint a lookup table with one row per key and choose a join strategy for it.

    The returned function is called like ``SaltedJoin.join`` and works for any table no larger than
    ``lookup``. It uses a broadcast join if ``lookup`` is small enough, and a salted join otherwise.
    """

    def broadcast_join(
        large_df: DataFrame, few: DataFrame, by: str, how: str = "inner"
    ) -> DataFrame:
        return large_df.join(F.broadcast(few), key, how)

    checkpointed, is_small = _materialize_and_check_size(lookup)
    return checkpointed, (
        broadcast_join if is_small else SaltedJoin(checkpointed, key, rows).join
    )


def join_skewed(
    large_df: DataFrame,
    lookup: DataFrame,
    key: str,
    rows: str,
    deal_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``large_df`` to a per-key ``lookup`` whose ``rows`` column gives each key's row count."""
    checkpointed, join_fn = prepare_lookup(lookup, key, rows)
    return join_fn(large_df, checkpointed, deal_by, how)


def partition_texts_into_blocks(texts: DataFrame, key: str) -> DataFrame:
    """Return ``(key, text, block)``, hashed by key into one partition per ``BLOCK_BYTES`` of text.

    Derived rows can be grouped by ``block`` and additional columns without another shuffle.
    """
    (total_bytes,) = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    num_blocks = task_count(texts.sparkSession, total_bytes, BLOCK_BYTES)
    block = F.pmod(F.hash(key), num_blocks).alias(
        "block", metadata={"blocks": num_blocks}
    )
    return texts.select(key, "text", block).repartitionById(num_blocks, "block")


def partition_by_block(rows: DataFrame, block: Column, blocks: int) -> DataFrame:
    """Partition ``rows`` by ``block``, an integer expression less than ``blocks``.

    Generalises ``partition_texts_into_blocks`` to any DataFrame and partitioning expression.
    """
    partitioned = rows.repartitionById(blocks, block).withColumn("block", block)
    return partitioned.withMetadata("block", {"blocks": blocks})


def join_by_block(
    large_df: DataFrame, few: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``block`` and ``key`` without shuffling ``large_df``.

    ``large_df`` must be partitioned by block, as from ``partition_texts_into_blocks``.
    """
    copartitioned = few.repartitionById(
        large_df.schema["block"].metadata["blocks"], "block"
    )
    return large_df.join(copartitioned.hint("shuffle_hash"), ["block", key], how)


def join_lookup_by_block(
    large_df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Join ``large_df`` to a per-key ``lookup`` without shuffling ``large_df``.

    ``large_df`` must be partitioned by block, as from ``partition_texts_into_blocks``. A small
    lookup is broadcast. Otherwise each block receives one lookup row per key it contains, which
    avoids skew. Pass the distinct ``(block, key)`` pairs as ``wanted`` if already computed.
    """
    checkpointed, is_small = _materialize_and_check_size(lookup)
    if is_small:
        return large_df.join(F.broadcast(checkpointed), key, how)
    if wanted is None:
        wanted = large_df.select("block", key).distinct()
    return join_by_block(
        large_df, wanted.join(checkpointed.hint("merge"), key), key, how
    )
