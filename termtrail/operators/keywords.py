"""Keyword and phrase extraction for documents, hosts and the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.functions.text import (
    extract_distinct_terms,
    extract_terms,
    build_bigrams,
)
from termtrail.functions.urls import extract_host
from termtrail.operators.joins import (
    MAX_HOT_KEYS,
    partition_texts_into_blocks,
    join_skewed,
    join_lookup_by_block,
    prepare_lookup,
    partition_by_block,
)
from termtrail.operators.ranking import score_rank_order, top_k
from termtrail.operators.terms import corpus_size, distinct_terms, term_counts
from termtrail.session import shuffle_partition_count, task_count
from termtrail.storage.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    partitioned_checkpoint,
)

# Pages aggregated and ranked per task. At 8 KB per page, this equals ``BLOCK_BYTES`` of text.
PAGES_PER_BLOCK = 4096
# Hosts are hash-partitioned into blocks, so several per block are needed to balance the load.
HOSTS_PER_BLOCK = 8
# At roughly this many pages, terms repeat enough that the term counts are no larger than the text.
PAGES_TO_COMBINE = 100


def tfidf_keywords(docs: DataFrame, k: int = 5) -> DataFrame:
    """Return each document's top ``k`` terms by ``tf * ln(N / doc_freq)``.

    Terms are ranked within blocks of documents, so task memory does not grow with corpus size.
    """
    docs = partition_texts_into_blocks(docs, "doc_id")
    # Append an empty sentinel term to each text; its document frequency is N.
    terms = docs.select(
        "block",
        F.explode(F.array_append(extract_distinct_terms("text"), "")).alias("term"),
    )
    block_freqs, (num_docs,) = checkpoint_with_metrics(
        terms.groupBy("block", "term").count(),
        F.zeroifnull(F.sum(F.when(F.col("term") == "", F.col("count")))),
    )
    doc_freqs = block_freqs.groupBy("term").agg(F.sum("count").alias("count"))
    counts = join_lookup_by_block(
        term_counts(docs), doc_freqs, "term", wanted=block_freqs.drop("count")
    )
    scored = counts.withColumn("score", F.col("tf") * F.log(num_docs / F.col("count")))
    top_terms = top_k(
        scored, ["block", "doc_id"], [score_rank_order("score"), "term"], k
    )
    return top_terms.select("doc_id", "rank", "term", "tf", "score")


def _split_by_host_size(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pages into ``(block, host, text)`` for small hosts and ``(host, text)`` for large ones.

    Each small host is assigned to a single block. A host is large if it would skew the blocks, or
    if it already has enough pages per input partition for map-side aggregation. Pages without a
    host are distributed across blocks by ``doc_id``.
    """
    spark = docs.sparkSession
    host = extract_host("url")
    host_sizes, (num_pages,) = checkpoint_with_metrics(
        docs.groupBy(host.alias("host"), F.spark_partition_id())
        .count()
        .groupBy("host")
        .agg(F.sum("count").alias("pages"), F.avg("count").alias("per_task")),
        F.zeroifnull(F.sum("pages")),
    )
    num_blocks = max(
        shuffle_partition_count(spark), task_count(spark, num_pages, PAGES_PER_BLOCK)
    )
    causes_skew = F.col("pages") > num_pages / num_blocks / HOSTS_PER_BLOCK
    large_hosts = (
        host_sizes.filter(F.col("host").isNotNull())
        .filter(causes_skew | (F.col("per_task") >= PAGES_TO_COMBINE))
        .orderBy(F.desc("pages"))
        .select(F.xxhash64("host"))
        .take(MAX_HOT_KEYS)
    )
    is_large = F.xxhash64(host).isin([host_hash for (host_hash,) in large_hosts])
    block = F.pmod(F.hash(F.coalesce(host, F.col("doc_id").cast("string"))), num_blocks)
    return (
        partition_by_block(docs.filter(~is_large), block, num_blocks).select(
            "block", host.alias("host"), "text"
        ),
        docs.filter(is_large).select(host.alias("host"), "text"),
    )


def host_signature_terms(docs: DataFrame, k: int = 5) -> DataFrame:
    """Return each host's top ``k`` terms by ``host_docs * ln(N / doc_freq)``.

    Documents without a URL have no host but still count towards ``N`` and ``doc_freq``.

    A small host's term counts are larger than its text, so its pages are co-located to avoid
    shuffling the counts. Large hosts are pre-aggregated in parallel in their input partitions.
    """
    small_hosts, large_hosts = _split_by_host_size(docs)
    host_docs = F.count("*").alias("host_docs")
    doc_freq = F.sum("host_docs").alias("doc_freq")
    small_hosts = partitioned_checkpoint(
        distinct_terms(small_hosts).groupBy("block", "host", "term").agg(host_docs)
    )
    large_hosts = checkpoint(
        distinct_terms(large_hosts).groupBy("host", "term").agg(host_docs)
    )
    term_stats = checkpoint(
        small_hosts.drop("block")
        .unionByName(large_hosts)
        .groupBy("term")
        .agg(doc_freq, F.count("*").alias("hosts"))
    )
    scored = (
        join_lookup_by_block(small_hosts, term_stats, "term")
        .drop("block")
        .unionByName(
            join_skewed(large_hosts, term_stats, "term", rows="hosts", deal_by="host")
        )
        .filter(F.col("host").isNotNull())
        .withColumn(
            "score", F.col("host_docs") * F.log(corpus_size(docs) / F.col("doc_freq"))
        )
    )
    top_terms = top_k(scored, ["host"], [score_rank_order("score"), "term"], k)
    return top_terms.select("host", "rank", "term", "host_docs", "score")


def collocations(docs: DataFrame, min_docs: int = 5) -> DataFrame:
    """Compute pointwise mutual information for bigrams in at least ``min_docs`` documents."""
    # Count unigrams and bigrams in one pass. A unigram is at least as frequent as any bigram
    # containing it, so the threshold never drops a required unigram.
    frequent_ngrams = checkpoint(
        docs.select(extract_terms("text").alias("terms"))
        .select(
            F.explode(F.array_union("terms", build_bigrams("terms"))).alias("words")
        )
        .groupBy("words")
        .agg(F.count("*").alias("doc_freq"))
        .filter(F.col("doc_freq") >= min_docs)
    )
    is_bigram = F.col("words").contains(" ")
    unigrams, join_fn = prepare_lookup(
        frequent_ngrams.filter(~is_bigram).toDF("term", "docs"), "term", "docs"
    )
    bigrams = frequent_ngrams.filter(is_bigram)
    for term_col, position in (("first_term", 1), ("second_term", -1)):
        keyed = bigrams.withColumn("term", F.substring_index("words", " ", position))
        bigrams = join_fn(keyed, unigrams, by="words")
        bigrams = bigrams.withColumnsRenamed(
            {"term": term_col, "docs": f"{term_col}_freq"}
        )
    expected_freq = (
        F.col("first_term_freq") / corpus_size(docs) * F.col("second_term_freq")
    )
    pmi = F.log(F.col("doc_freq") / expected_freq)
    return bigrams.select("first_term", "second_term", "doc_freq", pmi.alias("pmi"))
