"""Evaluate text ranking against user clicks.

``clicks`` has non-null ``query`` and ``url``; ``docs`` has ``doc_id``, ``url``, ``fetched_at`` and
``text``. Only clicked pairs are scored, using per-page term statistics, which avoids a cross join
of queries and documents. Joins on hot URLs and terms are salted, and ranking is range-partitioned
to handle hot queries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.functions.text import (
    find_run_boundaries,
    extract_distinct_terms,
    extract_terms,
)
from termtrail.operators.clicks import count_clicks_by
from termtrail.operators.joins import SaltedJoin, join_skewed
from termtrail.operators.ranking import (
    first_per_group,
    score_rank_order,
    with_row_numbers,
)
from termtrail.operators.search import bm25_idf, bm25_saturation
from termtrail.storage.scratch import checkpoint, materialize_parquet


def evaluate_ranking(
    clicks: DataFrame, docs: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Evaluate the BM25 ranking for each query with at least one term and two clicked pages.

    Each row has the number of clicked ``pages``, their total ``clicks``, the ``top_url`` by score
    (ties broken by smallest URL) and ``ndcg``. NDCG is the sum of clicks / log2(rank + 1),
    normalised by the same sum when ranked by clicks, so 1 means the ranking matches click order.
    """
    scores = score_clicked_pages(clicks, docs, k1, b)
    ranked = with_row_numbers(
        scores, ["query"], [score_rank_order("score"), "url"], "rank"
    )
    ranked = with_row_numbers(
        ranked, ["query"], [F.desc("clicks"), "rank"], "ideal_rank"
    )

    def compute_dcg(rank_col: str) -> Column:
        return F.sum(F.col("clicks") / F.log2(F.col(rank_col) + 1))

    return (
        ranked.groupBy("query")
        .agg(
            F.count("*").alias("pages"),
            F.sum("clicks").alias("clicks"),
            F.min(F.when(F.col("rank") == 1, F.col("url"))).alias("top_url"),
            (compute_dcg("rank") / compute_dcg("ideal_rank")).alias("ndcg"),
        )
        .filter(F.col("pages") >= 2)
    )


def score_clicked_pages(
    clicks: DataFrame, docs: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return ``(query, url, clicks, score)`` for each clicked pair whose query has any terms.

    Uses the latest document with non-null text for each URL. The corpus statistics for the BM25
    ``score`` cover all pages, clicked or not.
    """
    pages = materialize_parquet(_build_page_term_stats(docs))
    num_pages, mean_length = pages.select(F.count("*"), F.avg("doc_length")).first()
    pair_terms = checkpoint(
        _join_term_frequencies(
            checkpoint(count_clicks_by(clicks, "query", "url")), pages
        )
    )

    doc_freqs = pages.select(F.explode("terms").alias("term")).groupBy("term").count()
    idf_weights = (
        pair_terms.groupBy("term")
        .agg(F.count("*").alias("uses"))
        .join(doc_freqs, "term", "left")
        .select("term", "uses", bm25_idf(num_pages, F.zeroifnull("count")).alias("idf"))
    )
    term_score = F.col("idf") * bm25_saturation(F.col("tf"), mean_length, k1, b)
    with_pair_hash = pair_terms.withColumn("pair", F.xxhash64("query", "url"))
    return (
        join_skewed(with_pair_hash, idf_weights, "term", rows="uses", deal_by="pair")
        .groupBy("query", "url", "clicks")
        .agg(F.sum(F.when(F.col("tf") > 0, term_score).otherwise(0.0)).alias("score"))
    )


def _build_page_term_stats(docs: DataFrame) -> DataFrame:
    """Compute ``doc_length``, distinct ``terms`` and run ``bounds`` for each URL.

    The differences between consecutive ``bounds`` are the term frequencies.
    """
    valid_docs = docs.select("url", "fetched_at", "doc_id", "text").dropna(
        subset=["url", "text"]
    )
    return (
        first_per_group(valid_docs, ["url"], [F.desc("fetched_at"), F.desc("doc_id")])
        .select("url", F.sort_array(extract_terms("text")).alias("words"))
        .select(
            "url",
            F.size("words").alias("doc_length"),
            F.array_distinct("words").alias("terms"),
            find_run_boundaries("words").alias("bounds"),
        )
    )


def _join_term_frequencies(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per clicked pair and distinct query term, with its ``tf`` on the page."""
    salted_join = SaltedJoin(pairs.groupBy("url").count(), "url", "count")
    term_pos = F.array_position("terms", F.col("term")).cast("int")
    tf = F.zeroifnull(F.get("bounds", term_pos) - F.get("bounds", term_pos - 1))
    return (
        salted_join.join(pairs, pages, by="query")
        .withColumn("term", F.explode(extract_distinct_terms("query")))
        .select("query", "url", "clicks", "doc_length", "term", tf.alias("tf"))
    )
