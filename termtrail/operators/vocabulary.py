"""Corpus vocabulary statistics. ``docs`` has one row per document and a ``text`` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrail.functions.times import utc_day
from termtrail.operators.ranking import with_row_numbers, with_running_totals
from termtrail.operators.terms import (
    corpus_size,
    distinct_terms,
    document_frequency,
    term_counts,
)


def term_statistics(docs: DataFrame) -> DataFrame:
    """Compute ``doc_freq``, ``occurrences``, ``max_in_doc`` and ``idf`` per term in one shuffle."""
    return (
        term_counts(docs.select("text"))
        .groupBy("term")
        .agg(
            F.count("*").alias("doc_freq"),
            F.sum("tf").alias("occurrences"),
            F.max("tf").alias("max_in_doc"),
        )
        .withColumn("idf", F.log(corpus_size(docs) / F.col("doc_freq")))
    )


def ranked_vocabulary(docs: DataFrame, stop_percent: int = 10) -> DataFrame:
    """Rank terms by descending document frequency.

    Terms that occur in at least ``stop_percent`` of the texts are flagged as stop words.
    """
    ranked = with_running_totals(
        document_frequency(docs),
        group=[],
        order=[F.desc("doc_freq"), "term"],
        rank=F.lit(1),
        covered=F.col("doc_freq"),
    )
    total = ranked.select(F.sum("doc_freq")).scalar()
    return ranked.select(
        "term",
        "doc_freq",
        "rank",
        (F.col("covered") / total).alias("cumulative_share"),
        (100 * F.col("doc_freq") >= stop_percent * corpus_size(docs)).alias("is_stop"),
    )


def vocabulary_growth(docs: DataFrame) -> DataFrame:
    """Count documents, terms, new terms and cumulative vocabulary per UTC day of ``fetched_at``."""
    dated = docs.select(utc_day("fetched_at").alias("day"), "text")
    # Both windows hold at most one row per calendar day in each partition.
    first_day = F.min("day").over(Window.partitionBy("term"))
    terms = (
        distinct_terms(dated)
        .distinct()
        .withColumn("is_new", F.col("day") == first_day)
        .groupBy("day")
        .agg(F.count("*").alias("terms"), F.count_if("is_new").alias("new_terms"))
    )
    daily = (
        dated.groupBy("day")
        .agg(F.count("*").alias("docs"))
        .join(terms, "day", "left")
        .fillna(0)
    )
    return daily.withColumn(
        "vocabulary", F.sum("new_terms").over(Window.orderBy("day"))
    )


def frequency_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two ``(term, doc_freq)`` tables, summing duplicate terms within each table.

    ``log_ratio`` is the log of the ratio of the term's new share to its old share. Add-one
    smoothing keeps it finite for terms that appear in only one table.
    """

    def select_frequencies(table: DataFrame, name: str) -> DataFrame:
        valid = table.filter(F.col("term").isNotNull() & (F.col("doc_freq") > 0))
        return valid.select("term", F.col("doc_freq").alias(name))

    combined = (
        select_frequencies(old, "old_freq")
        .unionByName(select_frequencies(new, "new_freq"), allowMissingColumns=True)
        .groupBy("term")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("old_freq", "new_freq")
            )
        )
    )
    old_count = F.col("old_freq") + 1
    new_count = F.col("new_freq") + 1
    overall_growth = combined.select(F.sum(new_count) / F.sum(old_count)).scalar()
    return combined.withColumn(
        "log_ratio", F.log(new_count / old_count / overall_growth)
    )


def zipf_fit(docs: DataFrame, group_col: str) -> DataFrame:
    """Fit ``ln(doc_freq) = intercept + slope * ln(rank)`` to each group with two or more terms."""
    frequencies = (
        distinct_terms(docs.select(group_col, "text"))
        .groupBy(group_col, "term")
        .agg(F.count("*").alias("doc_freq"))
    )
    ranked = with_row_numbers(
        frequencies, [group_col], [F.desc("doc_freq"), "term"], "rank"
    )
    x, y = F.log("rank"), F.log("doc_freq")
    is_constant = F.min("doc_freq") == F.max("doc_freq")
    fits = ranked.groupBy(group_col).agg(
        F.count("*").alias("terms"),
        F.when(is_constant, 0.0).otherwise(F.regr_slope(y, x)).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.when(~is_constant, F.regr_r2(y, x)).alias("r_squared"),
    )
    return fits.filter(F.col("terms") >= 2)
