"""Search traffic reports by host, page and query.

``clicks`` is the output of ``filter_complete_clicks``; ``counts`` is that of ``count_clicks``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.functions.aggregates import argmax
from termtrail.functions.text import normalize_query
from termtrail.functions.urls import (
    extract_host,
    strip_fragment,
    extract_section,
    normalize_host,
)
from termtrail.operators.clicks import (
    count_clicks_by,
    count_clicks,
    filter_min_clicks,
    click_rank_order,
)
from termtrail.operators.joins import join_skewed
from termtrail.operators.ranking import top_k, with_row_numbers
from termtrail.storage.scratch import checkpoint


def top_queries_per_host(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return each host's ``k`` most-clicked queries with their ``share`` of its total clicks."""
    totals = counts.groupBy("host").agg(F.sum("clicks").alias("host_clicks"))
    share = F.col("clicks") / F.col("host_clicks")
    top = top_k(counts, ["host"], click_rank_order("query"), k).join(totals, "host")
    return top.select("host", "rank", "query", "clicks", share.alias("share"))


def best_query_margin(counts: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute the click margin of each host's top query over its ``runner_up`` (null if none).

    ``is_clear`` is true if the margin is at least ``z`` standard deviations under the null
    hypothesis that the two queries are equally popular.
    """
    top = top_k(counts, ["host"], click_rank_order("query"), 2)

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("rank") == rank, F.col(column)))

    first = value_at_rank(1, "clicks")
    second = F.zeroifnull(value_at_rank(2, "clicks"))
    return top.groupBy("host").agg(
        value_at_rank(1, "query").alias("query"),
        first.alias("clicks"),
        value_at_rank(2, "query").alias("runner_up"),
        (first - second).alias("margin"),
        (first - second >= z * F.sqrt(first + second)).alias("is_clear"),
    )


def competing_pages(
    clicks: DataFrame, min_clicks: int = 10, percent: int = 75
) -> DataFrame:
    """Find queries whose clicks are split across pages of one host (keyword cannibalization).

    These have at least ``min_clicks`` on the host, of which ``top_page`` gets under ``percent``.
    """
    host_queries = (
        count_clicks(clicks, strip_fragment("url").alias("page"))
        .groupBy("host", "query")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.count("*").alias("pages"),
            argmax("page")["page"].alias("top_page"),
            F.max("clicks").alias("top_page_clicks"),
        )
    )
    is_split = 100 * F.col("top_page_clicks") < percent * F.col("clicks")
    return filter_min_clicks(host_queries, min_clicks).filter(is_split)


def best_host_per_query(
    counts: DataFrame, min_clicks: int = 10, percent: int = 90
) -> DataFrame:
    """Return the most-clicked host for each query.

    A query is ``navigational`` if it has at least ``min_clicks`` clicks and its top host receives
    at least ``percent`` of them.
    """
    queries = counts.groupBy("query").agg(
        argmax("host").alias("best"),
        F.sum("clicks").alias("total_clicks"),
        F.count("*").alias("hosts"),
    )
    total = F.col("total_clicks")
    is_navigational = (total >= min_clicks) & (100 * F.col("clicks") >= percent * total)
    top_hosts = queries.select(
        "query", "best.host", "best.clicks", "total_clicks", "hosts"
    )
    return top_hosts.withColumn("navigational", is_navigational)


def best_query_per_page(clicks: DataFrame) -> DataFrame:
    """Return each landing page's top query and the page's rank by clicks within its host."""
    pages = (
        count_clicks_by(clicks, strip_fragment("url").alias("page"), "query")
        .groupBy("page")
        .agg(argmax("query").alias("best"), F.sum("clicks").alias("page_clicks"))
        .select(
            "page",
            extract_host("page").alias("host"),
            "best.query",
            "best.clicks",
            "page_clicks",
        )
    )
    return with_row_numbers(
        pages, ["host"], [F.desc("page_clicks"), "page"], "page_rank"
    )


def best_query_per_site(counts: DataFrame) -> DataFrame:
    """Return each site's top query after normalizing hosts and queries."""
    normalized = counts.withColumns(
        {"site": normalize_host("host"), "query": normalize_query("query")}
    )
    # As a filter, this predicate would be pushed below the aggregation and run once per raw click.
    valid_clicks = F.when(
        (F.col("site") != "") & (F.col("query") != ""), F.col("clicks")
    )
    return (
        normalized.withColumn("clicks", valid_clicks)
        .groupingSets([("site", "query"), ("site", "host")], "site", "query", "host")
        .agg(F.sum("clicks").alias("clicks"))
        .filter(F.col("clicks").isNotNull())
        .groupBy("site")
        .agg(
            argmax("query", among=F.col("query").isNotNull()).alias("best"),
            F.count("host").alias("spellings"),
        )
        .select("site", "best.query", "best.clicks", "spellings")
    )


def host_traffic_profile(clicks: DataFrame) -> DataFrame:
    """Summarize each host's click volume, distinct queries and URLs, and query concentration."""
    counts = clicks.groupingSets(
        [("host", "query"), ("host", "url")], "host", "query", "url"
    ).agg(F.count("*").alias("clicks"))
    query_clicks = F.when(F.col("query").isNotNull(), F.col("clicks"))
    total = F.sum(query_clicks)
    # The sum of p * log2(1 / p), rearranged to avoid a second pass to compute the shares.
    entropy = F.log2(total) - F.sum(query_clicks * F.log2(query_clicks)) / total
    return counts.groupBy("host").agg(
        total.alias("clicks"),
        F.count("query").alias("queries"),
        F.count("url").alias("urls"),
        F.count_if(query_clicks == 1).alias("single_click_queries"),
        (F.max(query_clicks) / total).alias("best_share"),
        F.when(F.count("query") == 1, 0.0).otherwise(entropy).alias("entropy"),
    )


def site_section_rollup(clicks: DataFrame) -> DataFrame:
    """Roll up clicks, distinct queries and the top query per site section, per host and overall."""
    level = (
        F.when(F.col("host").isNull(), "all")
        .when(F.col("section").isNull(), "host")
        .otherwise("section")
    )
    keys = ("host", "section", "query")
    return (
        count_clicks(clicks, extract_section("url").alias("section"))
        .groupingSets([keys, ("host", "query"), ("query",)], *keys)
        .agg(F.sum("clicks").alias("clicks"))
        .groupBy(level.alias("level"), "host", "section")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.count("*").alias("queries"),
            argmax("query")["query"].alias("best_query"),
            F.max("clicks").alias("best_clicks"),
        )
    )


def query_head_tail(clicks: DataFrame) -> DataFrame:
    """Assign each query to the ``head``, ``torso`` or ``tail`` third of the traffic."""
    queries = checkpoint(count_clicks_by(clicks, "query"))
    # T clicks yield at most sqrt(2T) distinct counts, so these unpartitioned windows are small.
    histogram = queries.groupBy("clicks").agg(F.count("*").alias("queries"))
    traffic = F.col("clicks") * F.col("queries")
    window = Window.orderBy(F.desc("clicks"))
    clicks_above = F.sum(traffic).over(window) - traffic
    total = F.sum(traffic).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    band = (
        F.when(3 * clicks_above < total, "head")
        .when(3 * clicks_above < 2 * total, "torso")
        .otherwise("tail")
    )
    bands = histogram.withColumns({"clicks_above": clicks_above, "band": band})
    banded = join_skewed(queries, bands, "clicks", rows="queries", deal_by="query")
    return banded.select("query", "clicks", "clicks_above", "band")


def host_rivals(links: DataFrame) -> DataFrame:
    """For each host, find the competing hosts that get the most clicks for its queries.

    ``links`` is the output of ``count_links``. Each link is compared only with its query's top
    host, so the cost is linear in the number of links.
    """
    links = checkpoint(links)
    multi_host_queries = best_host_per_query(links).filter(F.col("hosts") > 1)
    top_hosts = multi_host_queries.select(
        "query",
        "hosts",
        F.col("host").alias("rival"),
        F.col("clicks").alias("rival_clicks"),
    )
    return (
        join_skewed(links, top_hosts, "query", rows="hosts", deal_by="host")
        .filter(F.col("host") != F.col("rival"))
        .groupBy("host", "rival")
        .agg(
            F.count("*").alias("queries"),
            F.sum("clicks").alias("own_clicks"),
            F.sum("rival_clicks").alias("rival_clicks"),
        )
    )


def query_completions(
    clicks: DataFrame, max_prefix_length: int = 10, k: int = 5
) -> DataFrame:
    """Build an autocomplete table of the ``k`` most-clicked normalized queries for each prefix."""
    normalized = (
        count_clicks_by(clicks, "query")
        .groupBy(normalize_query("query").alias("query"))
        .agg(F.sum("clicks").alias("clicks"))
    )
    max_length = F.least(F.length("query"), F.lit(max_prefix_length))
    prefix_lengths = F.when(max_length > 0, F.sequence(F.lit(1), max_length))
    candidates = normalized.withColumn("length", F.explode(prefix_lengths)).select(
        F.left("query", "length").alias("typed"), "query", "clicks"
    )
    top = top_k(candidates, ["typed"], click_rank_order("query"), k)
    return top.select("typed", "rank", "query", "clicks")
