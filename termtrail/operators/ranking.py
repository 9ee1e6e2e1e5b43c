"""Ranking and running totals that stay parallel when group sizes are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.storage.scratch import checkpoint

# Compare scores at this precision so floating-point summation order does not affect tie-breaking.
SCORE_DECIMALS = 9


def score_rank_order(score_col: str) -> Column:
    """Return a descending sort expression on the score, rounded to ``SCORE_DECIMALS``."""
    return F.round(score_col, SCORE_DECIMALS).desc()


def top_k(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits each group to
    ``k`` rows per task before the shuffle (``WindowGroupLimit``), so large groups cause no skew.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(rows, group, order, 1).drop("rank")


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named amount.

    A plain window would send each group to one task. Instead, this range-partitions by
    ``(group, order)``, computes running totals within each partition, and adds the group's total
    from preceding partitions as an offset. ``group`` may be empty. ``order`` must not have ties
    within a group.
    """
    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range bounds are sampled, so checkpoint to give both uses below the same partitioning.
    partitioned = checkpoint(partitioned)

    group_key = F.struct(F.lit(0).alias("_any"), *group)
    range_window = Window.partitionBy(*group).orderBy("_range")
    prior_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("_range", *group)
        .agg(*(F.sum(amount).alias(f"_{name}") for name, amount in amounts.items()))
        .select(
            F.col("_range").alias("_into"),
            group_key.alias("_group"),
            F.count("*").over(prior_ranges).alias("_earlier_ranges"),
            *(
                F.sum(f"_{name}").over(prior_ranges).alias(f"_carried_{name}")
                for name in amounts
            ),
        )
        .filter(F.col("_earlier_ranges") > 0)
    )
    # Only a partition's first group can start in an earlier partition, so the broadcast has at
    # most one row per partition.
    join_condition = (F.col("_range") == F.col("_into")) & (
        group_key == F.col("_group")
    )
    running_window = (
        Window.partitionBy("_range", *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(F.broadcast(offsets), join_condition, "left").select(
        *rows.columns,
        *(
            (
                F.sum(amount).over(running_window) + F.zeroifnull(f"_carried_{name}")
            ).alias(name)
            for name, amount in amounts.items()
        ),
    )


def with_row_numbers(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers within each group, processing large groups in parallel."""
    return with_running_totals(rows, group, order, **{output_col: F.lit(1)})
