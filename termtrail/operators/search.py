"""Posting list construction and batch search over a corpus.

``docs`` has ``doc_id`` and ``text``; ``queries`` has ``query_id`` and ``query``. For small query
sets, each document is scored within its own row, and only counts or top-k results are shuffled.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.functions.numbers import floor_divide
from termtrail.functions.text import (
    find_run_boundaries,
    build_term_runs,
    extract_distinct_terms,
    extract_terms,
    build_bigrams,
)
from termtrail.operators.joins import (
    broadcast_if_small,
    join_by_block,
    partition_by_block,
)
from termtrail.operators.ranking import score_rank_order, top_k
from termtrail.operators.terms import distinct_terms, term_counts
from termtrail.session import shuffle_partition_count, task_count
from termtrail.storage.scratch import checkpoint_with_metrics, partitioned_checkpoint

# Approximate limit on documents indexed per task, and therefore on postings held in one row.
DOCS_PER_SHARD = 65_536
# Query sets with up to this many total terms are inlined as literals. Larger sets use a join.
MAX_INLINE_TERMS = 2000


def _partition_by_doc_id_range(docs: DataFrame) -> DataFrame:
    """Partition documents into even ``doc_id`` ranges, nulls first, with the range ID in ``block``.

    With ``repartitionByRange``, Spark would shuffle again to group rows within each range.
    """
    spark = docs.sparkSession
    num_shards = max(
        shuffle_partition_count(spark), task_count(spark, docs.count(), DOCS_PER_SHARD)
    )
    bounds = docs.approxQuantile(
        "doc_id", [n / num_shards for n in range(1, num_shards)], 0.02 / num_shards
    )
    splits = [-math.inf, *sorted(set(bounds or [0.0])), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="doc_id", outputCol="shard"
    ).transform(docs)
    return partition_by_block(
        bucketed, F.zeroifnull("shard").cast("int"), num_shards
    ).drop("shard")


def build_posting_blocks(docs: DataFrame, block_size: int = 128) -> DataFrame:
    """Build each term's posting list, sorted by ``doc_id`` and split into blocks of ``block_size``.

    Each row has ``term``, ``block_no``, ``doc_ids`` and the term's ``counts`` in those documents.

    The inverted index is built in shards of consecutive IDs, so even a term that occurs in every
    document is never collected in one task. A running sum over a term's shards gives the offset of
    each shard's list, which determines the block boundaries. Only list lengths are shuffled for
    that sum; the lists stay in their shards until they are sliced.
    """
    postings = partitioned_checkpoint(
        term_counts(_partition_by_doc_id_range(docs.select("doc_id", "text")))
        .groupBy("block", "term")
        .agg(F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings"))
        .select("block", "term", "postings.doc_id", "postings.tf")
        .withColumnsRenamed({"doc_id": "doc_ids", "tf": "counts"})
        .withColumn("length", F.size("doc_ids"))
    )
    length = F.col("length")
    start = F.zeroifnull("start")
    end = F.sum(length).over(Window.partitionBy("term").orderBy("block"))
    offsets = (
        postings.select("block", "term", length, end.alias("end"))
        # A list that ends within its term's first ``block_size`` postings needs no splitting.
        .filter(F.col("end") > block_size).select(
            "block", "term", (F.col("end") - length).alias("start")
        )
    )

    block_numbers = F.sequence(
        floor_divide(start, block_size), floor_divide(start + length - 1, block_size)
    )
    block_start = (F.col("block_no") * block_size - start).cast("int")
    slice_offset = F.greatest(block_start, F.lit(0))
    slice_length = block_start + block_size - slice_offset
    array_cols = ["doc_ids", "counts"]
    return (
        join_by_block(postings, offsets, "term", how="left")
        .withColumn("block_no", F.explode(block_numbers))
        .select(
            "term",
            "block_no",
            *(F.slice(c, slice_offset + 1, slice_length).alias(c) for c in array_cols),
        )
        # A block's slices come from different tasks, so map-side aggregation would not help.
        .repartition("term", "block_no")
        .groupBy("term", "block_no")
        .agg(F.sort_array(F.collect_list(F.struct(*array_cols))).alias("pieces"))
        .select(
            "term", "block_no", *(F.flatten(f"pieces.{c}").alias(c) for c in array_cols)
        )
    )


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    return distinct_terms(queries.select("query_id", "query"), "query")


def _with_hits(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return ``(doc_id, doc_length, hits)`` for each document with non-null text.

    ``hits`` includes a ``(term, tf)`` entry for each term in ``wanted`` found in the document.
    """
    query_terms = [row.term for row in wanted.take(MAX_INLINE_TERMS + 1)]
    candidates = F.col("terms")
    if len(query_terms) <= MAX_INLINE_TERMS:
        candidates = F.filter(
            candidates, lambda term: term.isin(list(set(query_terms)))
        )
    runs = build_term_runs("found", "bounds").cast(
        "array<struct<term: string, start: int, end: int>>"
    )
    hits = F.transform(
        runs, lambda run: F.struct(run.term, (run.end - run.start).alias("tf"))
    )
    return (
        docs.filter(F.col("text").isNotNull())
        .select("doc_id", extract_terms("text").alias("terms"))
        .select(
            "doc_id",
            F.size("terms").alias("doc_length"),
            F.sort_array(candidates).alias("found"),
        )
        .withColumn("bounds", find_run_boundaries("found"))
        .select("doc_id", "doc_length", hits.alias("hits"))
    )


def _compute_query_scores(
    docs: DataFrame, wanted: DataFrame, weight_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return ``(query_id, doc_id, score)``, summing ``factor * weight_fn(tf)`` over shared terms.

    ``docs`` is the output of ``_with_hits``, and ``wanted`` has ``(query_id, term, factor)``.
    """
    query_terms = wanted.take(MAX_INLINE_TERMS + 1)
    if len(query_terms) > MAX_INLINE_TERMS:
        return (
            docs.select("doc_id", "doc_length", F.inline("hits"))
            .join(broadcast_if_small(wanted), "term")
            .groupBy("query_id", "doc_id")
            .agg(F.sum(F.col("factor") * weight_fn(F.col("tf"))).alias("score"))
        )
    queries_by_term = defaultdict(list)
    for row in query_terms:
        queries_by_term[row.term].append(
            {"query_id": row.query_id, "factor": row.factor}
        )
    entry_schema = wanted.select("query_id", "factor").schema.simpleString()
    query_lookup = F.from_json(
        F.lit(json.dumps(queries_by_term)), f"map<string, array<{entry_schema}>>"
    )

    def score_hit(hit: Column) -> Column:
        return F.transform(
            query_lookup[hit.term],
            lambda entry: entry.withField("factor", entry.factor * weight_fn(hit.tf)),
        )

    term_scores = F.slice("values", F.col("start") + 1, F.col("end") - F.col("start"))
    score = F.aggregate(term_scores, F.lit(0.0), lambda acc, x: acc + x)
    return (
        docs.select(
            "doc_id",
            F.sort_array(F.flatten(F.transform("hits", score_hit))).alias("shares"),
        )
        .withColumns(
            {"ids": F.col("shares.query_id"), "values": F.col("shares.factor")}
        )
        .withColumn("bounds", find_run_boundaries("ids"))
        .select(
            "*",
            F.inline(build_term_runs("ids", "bounds")).alias(
                "query_id", "start", "end"
            ),
        )
        .select("query_id", "doc_id", score.alias("score"))
    )


def count_matching_documents(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """Count each query's distinct ``terms`` and the documents that contain all or any of them."""
    query_sizes = queries.select(
        "query_id",
        F.zeroifnull(F.array_size(extract_distinct_terms("query")))
        .cast("long")
        .alias("terms"),
    )
    query_terms = _extract_query_terms(queries).withColumn("factor", F.lit(1.0))
    docs_by_overlap = (
        _compute_query_scores(
            _with_hits(docs, query_terms), query_terms, lambda tf: F.lit(1)
        )
        .groupBy("query_id", F.col("score").alias("found"))
        .agg(F.count("*").alias("docs"))
    )
    full_match_count = F.when(F.col("found") == F.col("terms"), F.col("docs"))
    return (
        query_sizes.join(docs_by_overlap, "query_id", "left")
        .groupBy("query_id", "terms")
        .agg(
            F.zeroifnull(F.sum(full_match_count)).alias("all_docs"),
            F.zeroifnull(F.sum("docs")).alias("any_docs"),
        )
    )


def find_phrases(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """Find exact phrase matches for queries with two or more terms.

    Returns ``matches`` and ``first_pos`` per query and document. Each matching bigram implies a
    start position, and a phrase matches where all its bigrams imply the same one. Bigrams are used
    as the join key because they are far more selective than common individual terms.
    """
    query_bigrams = queries.select(
        "query_id", extract_terms("query").alias("terms")
    ).select(
        "query_id",
        (F.size("terms") - 1).alias("pairs"),
        F.posexplode(build_bigrams("terms")).alias("offset", "pair"),
    )
    doc_bigrams = docs.select("doc_id", extract_terms("text").alias("terms")).select(
        "doc_id", F.posexplode(build_bigrams("terms")).alias("pos", "pair")
    )
    start = (F.col("pos") - F.col("offset")).cast("long")
    return (
        doc_bigrams.join(broadcast_if_small(query_bigrams), "pair")
        .groupBy("query_id", "doc_id", "pairs", start.alias("start"))
        .agg(F.count("*").alias("votes"))
        .filter(F.col("votes") == F.col("pairs"))
        .groupBy("query_id", "doc_id")
        .agg(F.count("*").alias("matches"), F.min("start").alias("first_pos"))
    )


def bm25_idf(n: int, doc_freq: Column) -> Column:
    """Return the BM25 inverse document frequency of a term in ``doc_freq`` of ``n`` documents."""
    return F.log1p((n - doc_freq + 0.5) / (doc_freq + 0.5))


def bm25_saturation(
    tf: Column, mean_length: float | None, k1: float, b: float
) -> Column:
    """Return the BM25 saturated term frequency, normalised by the ``doc_length`` column."""
    return (
        (k1 + 1)
        * tf
        / (tf + k1 * (1 - b + b * F.col("doc_length") / F.lit(mean_length)))
    )


def bm25_top_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return each query's top ``k`` documents by BM25 score.

    ``k1`` controls term frequency saturation, and ``b`` controls document length normalisation.
    """
    query_terms = _extract_query_terms(queries)
    hits, (num_docs, mean_length) = checkpoint_with_metrics(
        _with_hits(docs, query_terms), F.count("*"), F.avg("doc_length")
    )
    doc_freqs = (
        hits.select(F.explode("hits.term").alias("term")).groupBy("term").count()
    )
    scores = _compute_query_scores(
        hits,
        query_terms.join(doc_freqs, "term").withColumn(
            "factor", bm25_idf(num_docs, F.col("count"))
        ),
        lambda tf: bm25_saturation(tf, mean_length, k1, b),
    )
    top_docs = top_k(scores, ["query_id"], [score_rank_order("score"), "doc_id"], k)
    return top_docs.select("query_id", "rank", "doc_id", "score")
