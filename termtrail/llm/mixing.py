"""Mix sources to target weights using systematic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.llm.rows import DOC_KEY, key_columns, temp_column_name
from termtrail.llm.words import count_words
from termtrail.operators.joins import join_skewed
from termtrail.operators.ranking import with_row_numbers, with_running_totals
from termtrail.storage.scratch import checkpoint_with_metrics, workspace

# Sum expected copies as decimals so that results do not depend on summation order.
_EXPECTED_COPIES_TYPE = "decimal(20, 12)"
_SUM_TYPE = "decimal(32, 12)"
_ROW_COUNT_TYPE = "decimal(12, 0)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, repeating ``cycle`` in source code point order, nulls last."""
    order = [F.col("source").asc_nulls_last()]
    sources = with_row_numbers(docs.select("source").distinct(), [], order, "number")
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    weight_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    return sources.select("source", F.get(weights, weight_index).alias("weight"))


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.struct("source").alias("origin")


def _with_targets(sources: DataFrame, total: float, max_repeats: float) -> DataFrame:
    """Add each source's ``target`` word count, proportional to its weight and limited by its cap.

    Uses water-filling: sources saturate in ascending order of cap / weight. Treating each prefix of
    that order as saturated gives a budget per unit weight for the remaining sources, and the
    maximum over all prefixes is the correct one.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    sources, (total_words, total_weight) = checkpoint_with_metrics(
        sources, F.sum("source_size"), F.sum(weight)
    )
    running_totals = with_running_totals(
        sources.filter(weight > 0),
        [],
        [cap / weight, "origin"],
        full=cap,
        served=weight,
    )
    remaining_words = float(total) * (total_words or 0) - (F.col("full") - cap)
    remaining_weight = F.greatest(
        (total_weight or 0) - (F.col("served") - weight), weight
    )
    (words_per_weight,) = running_totals.agg(
        F.max(remaining_words / remaining_weight)
    ).first()
    return sources.withColumn(
        "target", F.least(weight * (words_per_weight or 0.0), cap)
    )


def _with_sampled_copies(
    docs: DataFrame,
    weights: DataFrame,
    total: float,
    max_repeats: float,
    seed: int,
    output_col: str,
) -> DataFrame:
    """Add the struct ``(size, source_size, target, copies)`` as ``output_col``."""
    with workspace(docs.sparkSession) as materialize:
        sampling_units = materialize(
            docs.groupBy(
                *key_columns("source"),
                _source_join_key(),
                count_words("text").alias("size")
            ).agg(F.count("*").alias("rows"))
        )
        source_weights = weights.groupBy(_source_join_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = (
            sampling_units.groupBy("origin")
            .agg(
                F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                F.count("*").alias("n"),
            )
            .join(source_weights, "origin", "left")
            .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        )
        sampling_rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0)
        expected_copies = join_skewed(
            sampling_units,
            _with_targets(sources, total, max_repeats),
            "origin",
            "n",
            deal_by="doc_id",
        ).withColumn("expected", sampling_rate.cast(_EXPECTED_COPIES_TYPE))
        running_totals = with_running_totals(
            expected_copies,
            ["origin"],
            ["size", F.xxhash64(F.lit(seed), *DOC_KEY), *DOC_KEY],
            upto=F.col("expected") * F.col("rows").cast(_ROW_COUNT_TYPE),
        )

    offset = (F.pmod(F.xxhash64(F.lit(seed), "origin"), 10**9) / 10**9).cast(
        _EXPECTED_COPIES_TYPE
    )
    interval_end = (F.col("upto").cast(_SUM_TYPE) + offset).alias("end")
    join_key = temp_column_name()
    interval = F.col(output_col)
    intervals = running_totals.select(
        F.struct(*DOC_KEY).alias(join_key),
        F.struct("size", "source_size", "target", "expected", interval_end).alias(
            output_col
        ),
    )
    # Rows with the same id, source and text get consecutive subintervals of one interval.
    duplicate_index = (
        F.row_number().over(Window.partitionBy(join_key).orderBy(join_key)) - 1
    ).cast(_ROW_COUNT_TYPE)
    row_end = interval["end"] - interval["expected"] * duplicate_index
    copies = (F.floor(row_end) - F.floor(row_end - interval["expected"])).cast("long")
    return (
        docs.withColumn(join_key, F.struct(*key_columns("source")))
        .join(intervals, join_key, "left")
        .withColumn(output_col, interval.withField("copies", copies))
        .drop(join_key)
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Add the word counts ``size``, ``source_size`` and ``target``, and the ``copies`` to sample.

    Each document's expected number of copies is ``target / source_size``. A running total per
    source, starting at a random offset, gives each document an interval, and the document is
    sampled once per integer in that interval. Documents are ordered by size, so a source deviates
    from its target by less than its largest document. The running total uses balanced range
    partitions regardless of source skew, and the result does not depend on partitioning.

    Null is treated as a separate source. Sources without a positive weight and documents without
    words get no copies. Duplicate rows are sampled individually. Ties in size are broken randomly.

    Args:
        docs: Documents with a ``source`` column.
        weights: ``(source, weight)`` rows. Multiple weights for the same source are summed.
        total: Target size of the mix as a multiple of the input word count.
        max_repeats: Cap on each target as a multiple of the source's size. Any excess is
            redistributed to the other sources.
        seed: Seed for the offsets and for ordering documents of equal size.
    """
    temp_col = temp_column_name()
    plan_columns = {
        field: F.col(temp_col)[field]
        for field in ("size", "source_size", "target", "copies")
    }
    return (
        _with_sampled_copies(docs, weights, total, max_repeats, seed, temp_col)
        .withColumns(plan_columns)
        .drop(temp_col)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, as many times as the ``copies`` assigned by ``plan_mix``."""
    plan_col = temp_column_name()
    repeat_col = temp_column_name()
    repeats = F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["copies"].cast("int")))
    planned_docs = _with_sampled_copies(
        docs, weights, total, max_repeats, seed, plan_col
    )
    return planned_docs.withColumn(repeat_col, repeats).drop(plan_col, repeat_col)
