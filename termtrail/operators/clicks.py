"""Parse raw click logs and find the top query for each host."""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.functions.urls import extract_host
from termtrail.operators.ranking import first_per_group, top_k

OnMalformed = Literal["fail", "drop", "mark"]
Mode = Literal["exact", "legacy"]


def _as_non_nullable(text: Column) -> Column:
    """Make a string expression non-nullable so that null checks do not re-evaluate it."""
    return F.coalesce(text, F.lit(""))


def click_rank_order(tiebreak_col: str) -> list[Column]:
    """Return the order for click rankings: clicks descending, then ``tiebreak_col`` in byte order."""
    return [F.desc("clicks"), F.asc(tiebreak_col)]


def parse_clicks(
    lines: DataFrame, line_col: str = "value", on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Parse ``query<TAB>url`` lines, replacing ``line_col`` with ``query`` and ``url`` columns.

    Fields are not trimmed or unquoted, extra fields are ignored, and invalid UTF-8 becomes U+FFFD.
    A line is malformed unless it has a non-tab character somewhere after its first tab.
    ``on_malformed`` controls how malformed lines are handled:

    * ``fail``: fail the job and include the row in the error message.
    * ``drop``: drop the row.
    * ``mark``: set the parsed fields to null. All rows keep their line and gain a ``valid`` column.
    """
    if on_malformed not in get_args(OnMalformed):
        raise ValueError(
            f"on_malformed must be one of {get_args(OnMalformed)}: {on_malformed!r}"
        )
    # These searches operate on bytes. Only the rare line that ends in a tab needs the regex.
    text = F.coalesce(line_col, F.lit(""))
    is_valid = F.when(text.endswith("\t"), text.rlike(r"\t[^\t]")).otherwise(
        text.contains("\t")
    )
    first_two = F.substring_index(text, "\t", 2)
    fields = {
        "query": _as_non_nullable(
            F.make_valid_utf8(F.substring_index(first_two, "\t", 1))
        ),
        "url": _as_non_nullable(
            F.make_valid_utf8(F.substring_index(first_two, "\t", -1))
        ),
    }
    if on_malformed == "mark":
        nullable_fields = {
            name: F.when(is_valid, field) for name, field in fields.items()
        }
        return lines.withColumns({"valid": is_valid, **nullable_fields})
    if on_malformed == "fail":
        # Assert in a filter so the check is not pruned when no parsed column is selected.
        row_json = F.to_json(F.struct(*lines.columns), {"ignoreNullFields": "false"})
        is_valid = F.assert_true(
            is_valid, F.concat(F.lit("malformed click line: "), row_json)
        ).isNull()
    return lines.filter(is_valid).withColumns(fields).drop(line_col)


def with_host(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add a ``host`` column extracted from each URL, without normalization."""
    return df.withColumn("host", extract_host(url_col))


def filter_complete_clicks(df: DataFrame) -> DataFrame:
    """Return one row per click with a non-null query and URL, adding its ``host``."""
    complete = df.filter(F.col("query").isNotNull() & F.col("url").isNotNull())
    return complete.withColumn("host", _as_non_nullable(extract_host("url")))


def count_clicks_by(clicks: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``clicks`` grouped by ``keys``."""
    return clicks.groupBy(*keys).agg(F.count("*").alias("clicks"))


def count_clicks(clicks: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Count clicks by host, query and ``extra_keys``.

    Duplicate rows are all counted. Rows with a null host or query are excluded.
    """
    non_null = clicks.filter(F.col("host").isNotNull() & F.col("query").isNotNull())
    return count_clicks_by(non_null, "host", "query", *extra_keys)


def count_links(clicks: DataFrame) -> DataFrame:
    """Count clicks like ``count_clicks``, excluding empty hosts and queries, which form no link."""
    # As a filter, this predicate would be pushed down to the scan and extract every host twice.
    non_empty_count = F.count_if((F.col("host") != "") & (F.col("query") != ""))
    return filter_min_clicks(
        clicks.groupBy("host", "query").agg(non_empty_count.alias("clicks"))
    )


def best_query_per_host(counts: DataFrame, mode: Mode = "exact") -> DataFrame:
    """Select one ``(host, query, clicks)`` row per host from the output of ``count_clicks``.

    ``exact`` selects the most-clicked query. ``legacy`` keeps new reports comparable with those
    that used the old counting rule: a non-empty query scores its clicks minus one, a host's last
    query in byte order scores 0, and a top query that scores 0 is reported as the empty query.
    """
    if mode not in get_args(Mode):
        raise ValueError(f"mode must be one of {get_args(Mode)}: {mode!r}")
    if mode == "legacy":
        return _legacy_best_query(counts)
    return first_per_group(counts, ["host"], click_rank_order("query"))


def _legacy_best_query(counts: DataFrame) -> DataFrame:
    query, clicks = F.col("query"), F.col("clicks")
    scores = counts.withColumn(
        "clicks", F.when(query == "", clicks).otherwise(clicks - 1)
    )
    # Only a host's top two queries and its last one matter, so no task needs all of its rows.
    candidates = top_k(scores, ["host"], click_rank_order("query"), 2).unionByName(
        top_k(scores, ["host"], [query.desc()], 1)
    )
    is_last = query == F.max(query).over(Window.partitionBy("host"))
    rescored = candidates.withColumn("clicks", F.when(is_last, 0).otherwise(clicks))
    top_queries = first_per_group(rescored, ["host"], click_rank_order("query"))
    return top_queries.withColumn("query", F.when(clicks == 0, "").otherwise(query))


def filter_min_clicks(counts: DataFrame, min_clicks: int = 1) -> DataFrame:
    """Keep the rows with at least ``min_clicks`` clicks."""
    return counts.filter(F.col("clicks") >= min_clicks)


def compare_modes(counts: DataFrame) -> DataFrame:
    """Return each host's top query in exact and legacy mode, and whether the two match."""
    exact, legacy = (
        best_query_per_host(counts, mode).withColumnsRenamed(
            {"query": f"{mode}_query", "clicks": f"{mode}_clicks"}
        )
        for mode in get_args(Mode)
    )
    same_query = F.col("exact_query") == F.col("legacy_query")
    return exact.join(legacy, "host").withColumn("same_query", same_query)


def sweep_min_clicks(counts: DataFrame) -> DataFrame:
    """Count the hosts and clicks retained at each threshold that changes the result."""
    host_totals = counts.groupBy("host").agg(
        F.max("clicks").alias("min_clicks"), F.sum("clicks").alias("clicks")
    )
    thresholds = host_totals.groupBy("min_clicks").agg(
        F.count("*").alias("hosts"), F.sum("clicks").alias("clicks")
    )
    # T clicks yield at most sqrt(2T) distinct thresholds, so these unpartitioned windows are small.
    cumulative = Window.orderBy(F.desc("min_clicks"))
    unbounded = cumulative.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return thresholds.select(
        "min_clicks",
        F.sum("hosts").over(cumulative).alias("hosts"),
        F.sum("clicks").over(cumulative).alias("host_clicks"),
        (F.sum("clicks").over(cumulative) / F.sum("clicks").over(unbounded)).alias(
            "click_share"
        ),
    )
