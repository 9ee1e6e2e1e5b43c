"""Approximate aggregates with error bounds, for when exact ones are costly to shuffle or store."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.functions.numbers import floor_divide
from termtrail.functions.text import extract_distinct_terms
from termtrail.functions.times import week_start, utc_day
from termtrail.functions.urls import extract_host
from termtrail.operators.terms import corpus_size, distinct_terms
from termtrail.operators.trends import filter_dated_clicks
from termtrail.storage.scratch import checkpoint

# HyperLogLog with 2^14 registers has a standard error of 0.8% and takes at most 16 KiB.
HLL_BITS = 14
# A frequent-items sketch that tracks 768 items is off by at most 3.5 / 1024 of the stream length.
TRACKED_QUERIES = 768
# A hot host gets a sketch from every scan task, so sketches are pre-merged in groups of this size.
SKETCHES_PER_MERGE = 1000


def _merge_group_id() -> Column:
    return floor_divide(F.spark_partition_id(), SKETCHES_PER_MERGE)


def approx_best_query(clicks: DataFrame) -> DataFrame:
    """Estimate each host's top query and its clicks, to within 1% of the exact ``host_clicks``.

    Each task shuffles one bounded sketch per host rather than a count per host and query. Results
    are exact for hosts with fewer queries than the sketch tracks.
    """
    max_tracked = F.lit(TRACKED_QUERIES)
    sketch = F.call_function("approx_top_k_accumulate", F.col("query"), max_tracked)
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked)
    top = F.get(F.call_function("approx_top_k_estimate", merged, F.lit(1)), 0)
    hosts = (
        clicks.withColumn("branch", _merge_group_id())
        .groupBy("host", "branch")
        .agg(
            sketch.alias("sketch"),
            F.min("query").alias("any"),
            F.count("*").alias("clicks"),
        )
        .groupBy("host")
        .agg(
            top.alias("top"),
            F.min("any").alias("any"),
            F.sum("clicks").alias("host_clicks"),
        )
    )
    # The sketch returns nothing if no count exceeds its error. Any query is then within the bound.
    return hosts.select(
        "host",
        F.coalesce("top.item", "any").alias("query"),
        F.coalesce("top.count", F.lit(1)).alias("clicks"),
        "host_clicks",
    )


def approx_frequent_terms(
    docs: DataFrame, share: float = 0.02, error: float = 0.01
) -> DataFrame:
    """Return all terms in at least ``share`` of the texts, and none below ``share - error``.

    Uses lossy counting: each batch of documents emits only the terms in at least ``error`` of them,
    so the long tail is never shuffled and ``doc_freq`` is undercounted by less than ``error * N``.
    """

    def count_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(batch["terms"].flatten())
            frequent = counts.filter(
                pc.greater_equal(counts.field("counts"), error * batch.num_rows)
            )
            yield pa.record_batch(frequent.flatten(), names=["term", "doc_freq"])

    return (
        docs.filter(F.col("text").isNotNull())
        .select(extract_distinct_terms("text").alias("terms"))
        .mapInArrow(count_frequent_terms, "term string, doc_freq long")
        .groupBy("term")
        .agg(F.sum("doc_freq").alias("doc_freq"))
        .filter(F.col("doc_freq") > (share - error) * corpus_size(docs))
    )


@dataclass(frozen=True)
class FrequencySketch:
    """A count-min sketch of document frequencies, stored as a table of ``(cell, docs)``.

    It has at most ``depth * e / error`` rows for any corpus. It never underestimates, and with
    probability ``1 - exp(-depth)`` overestimates by at most ``error`` times the sum of all
    frequencies. A sketch table must be read with the same settings that were used to build it.
    """

    error: float = 0.00002
    depth: int = 5

    def _cells(self) -> Column:
        width = math.ceil(math.e / self.error)
        cells = (
            row * width + F.pmod(F.xxhash64(F.lit(row), "term"), F.lit(width))
            for row in range(self.depth)
        )
        return F.explode(F.array(*cells)).alias("cell")

    def summarize(self, docs: DataFrame) -> DataFrame:
        """Build the sketch for a set of documents."""
        cells = distinct_terms(docs.select("text")).select(self._cells())
        return cells.groupBy("cell").agg(F.count("*").alias("docs"))

    @staticmethod
    def merge(*sketches: DataFrame) -> DataFrame:
        """Merge the sketches of disjoint document sets."""
        cells = reduce(DataFrame.unionByName, sketches)
        return cells.groupBy("cell").agg(F.sum("docs").alias("docs"))

    def estimate(self, sketch: DataFrame, terms: DataFrame) -> DataFrame:
        """Return the estimated ``(term, doc_freq)`` for each distinct ``term`` in ``terms``."""
        counters = terms.select("term", self._cells()).join(sketch, "cell", "left")
        return counters.groupBy("term").agg(
            F.min(F.zeroifnull("docs")).alias("doc_freq")
        )


def approx_host_vocabulary(docs: DataFrame) -> DataFrame:
    """Count ``docs`` and estimate distinct ``terms`` per host, with overall totals as host null."""
    terms = F.posexplode_outer(extract_distinct_terms("text")).alias("pos", "term")
    hosts = checkpoint(
        docs.select(
            extract_host("url").alias("host"), _merge_group_id().alias("branch"), "text"
        )
        .select("host", "branch", terms)
        .groupBy("host", "branch")
        .agg(
            F.count_if(F.zeroifnull("pos") == 0).alias("docs"),
            F.hll_sketch_agg("term", HLL_BITS).alias("sketch"),
        )
        .groupBy("host")
        .agg(F.sum("docs").alias("docs"), F.hll_union_agg("sketch").alias("sketch"))
    )
    overall = hosts.select(
        F.lit(None), F.zeroifnull(F.sum("docs")), F.hll_union_agg("sketch")
    )
    combined = hosts.filter(F.col("host").isNotNull()).union(overall)
    return combined.select(
        "host", "docs", F.hll_sketch_estimate("sketch").alias("terms")
    )


def daily_query_sketches(clicks: DataFrame) -> DataFrame:
    """Return ``clicks`` and a mergeable HLL ``sketch`` of distinct queries per host and UTC day."""
    # Hash the queries first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("query"), HLL_BITS)
    by_host_day = filter_dated_clicks(clicks).groupBy("host", "day")
    return by_host_day.agg(F.count("*").alias("clicks"), sketch.alias("sketch"))


def distinct_queries_per_period(
    daily: DataFrame, period: Column | None = None
) -> DataFrame:
    """Merge ``daily_query_sketches`` per host and ``period`` of ``day`` (weekly by default)."""
    period = week_start("day").alias("week_start") if period is None else period
    return daily.groupBy("host", period).agg(
        F.sum("clicks").alias("clicks"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("queries"),
    )


def record_size_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate ``n_bytes`` percentiles per UTC day of ``landed_at``, within 0.1% rank error."""
    size_quantiles = F.percentile_approx(
        "n_bytes", [p / 100 for p in percentiles], 2000
    )
    daily = records.groupBy(utc_day("landed_at").alias("day")).agg(
        F.count("*").alias("records"), size_quantiles.alias("n_bytes")
    )
    return (
        daily.withColumn("percent", F.lit(list(percentiles)))
        .select("day", "records", F.inline(F.arrays_zip("percent", "n_bytes")))
        .select("day", "percent", "records", "n_bytes")
    )
