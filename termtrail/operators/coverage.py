"""Crawl coverage metrics for user queries and clicks.

``clicks`` is the output of ``filter_complete_clicks``; ``docs`` has ``doc_id``, ``url``,
``fetched_at`` and ``text``. Each side is reduced to one row per key before joining.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.functions.aggregates import argmax
from termtrail.functions.text import extract_terms
from termtrail.functions.urls import extract_host, strip_fragment
from termtrail.operators.clicks import best_query_per_host, count_clicks_by
from termtrail.operators.joins import broadcast_if_small
from termtrail.operators.ranking import first_per_group
from termtrail.operators.terms import distinct_terms, document_frequency
from termtrail.storage.scratch import checkpoint


def term_demand(clicks: DataFrame) -> DataFrame:
    """Count the ``clicks`` and distinct ``queries`` for each query term."""
    return (
        distinct_terms(count_clicks_by(clicks, "query"), "query")
        .groupBy("term")
        .agg(F.sum("clicks").alias("clicks"), F.count("*").alias("queries"))
    )


def term_demand_gap(clicks: DataFrame, docs: DataFrame) -> DataFrame:
    """Compare each query term's clicks with its document frequency.

    A high ``demand_ratio`` indicates a content gap.
    """
    term_stats = term_demand(clicks).join(document_frequency(docs), "term", "left")
    ratio = F.col("clicks") / (F.col("doc_freq") + 1)
    return term_stats.fillna({"doc_freq": 0}).withColumn("demand_ratio", ratio)


def best_query_landing_match(clicks: DataFrame, docs: DataFrame) -> DataFrame:
    """Find the terms of each host's top query that are missing from its most-clicked landing page.

    Uses the latest document for the landing URL. If there is none, ``missing_terms`` is null.
    """
    click_counts = (
        count_clicks_by(clicks, "query", "url")
        .groupBy(extract_host("url").alias("host"), "query")
        .agg(F.sum("clicks").alias("clicks"), argmax("url")["url"].alias("url"))
    )
    latest_docs = first_per_group(
        docs.select("url", "fetched_at", "doc_id"),
        group=["url"],
        order=[F.desc("fetched_at"), F.desc("doc_id")],
    )
    landings = checkpoint(
        best_query_per_host(click_counts)
        .join(latest_docs, "url", "left")
        .select("host", "query", "url", "doc_id")
    )
    # Exclude hosts without a page from the join: their null keys would all shuffle to one task.
    has_page = F.col("doc_id").isNotNull()
    missing = F.array_except(
        extract_terms("query"), extract_terms(F.coalesce("text", F.lit("")))
    )
    matched = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(landings.filter(has_page)), "doc_id")
        .select(*landings.columns, F.sort_array(missing).alias("missing_terms"))
    )
    return matched.unionByName(landings.filter(~has_page), allowMissingColumns=True)


def crawl_coverage(clicks: DataFrame, docs: DataFrame) -> DataFrame:
    """Count each host's clicked pages, crawled pages and overlap, and pick a page to fetch next."""

    def flag_pages(df: DataFrame, crawled: bool) -> DataFrame:
        with_url = df.filter(F.col("url").isNotNull())
        return with_url.select(
            strip_fragment("url").alias("page"), F.lit(crawled).alias("crawled")
        )

    is_crawled = F.col("crawled")
    is_clicked = F.col("clicks") > 0
    pages = (
        flag_pages(clicks, crawled=False)
        .unionByName(flag_pages(docs, crawled=True))
        .groupBy("page")
        .agg(
            F.count_if(~is_crawled).alias("clicks"),
            F.bool_or(is_crawled).alias("crawled"),
        )
    )
    return pages.groupBy(extract_host("page").alias("host")).agg(
        F.count_if(is_clicked).alias("clicked_pages"),
        F.count_if(is_crawled).alias("crawled_pages"),
        F.count_if(is_clicked & is_crawled).alias("both_pages"),
        F.sum(F.when(is_crawled, 0).otherwise(F.col("clicks"))).alias("missed_clicks"),
        argmax("page", among=~is_crawled)["page"].alias("next_page"),
    )
