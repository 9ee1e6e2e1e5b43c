"""Quality rules: remove per-host boilerplate lines and flag low-quality documents."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.functions.text import lower_case
from termtrail.llm.in_python import apply_row_udf, hash_word_ngrams
from termtrail.llm.lines import build_keep_bitmap, filter_lines_by_bitmap
from termtrail.llm.rows import (
    DOC_KEY,
    join_by_doc_key,
    text_or_empty,
    key_columns,
    temp_column_name,
)
from termtrail.llm.words import remove_white_space, count_words
from termtrail.operators.joins import join_skewed
from termtrail.storage.scratch import materialize_compressed, workspace

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 5
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for lines and documents. A value equal to its threshold passes.

    Attributes:
        free_line_docs: Lines in at most this many of a host's documents are always kept.
        max_line_percent: Maximum percentage of a host's documents that may contain a line, once it
            exceeds ``free_line_docs``.
        max_line_docs: Maximum number of a host's documents that may contain a line, once it exceeds
            ``free_line_docs``.
        min_words: Minimum document word count, both before and after boilerplate removal.
        max_repeat_percent: Maximum percentage of a document's words in repeated n-grams.
        max_lost_percent: Maximum percentage of a document's words removed as boilerplate.
    """

    free_line_docs: int = 4
    max_line_percent: float = 2
    max_line_docs: int = 200
    min_words: int = 10
    max_repeat_percent: float = 20
    max_lost_percent: float = 70


def _compute_signals(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    _, ngram_ids, counts = np.unique(
        hash_word_ngrams(words, REPEAT_WIDTH), return_inverse=True, return_counts=True
    )
    repeat_starts = np.flatnonzero(counts[ngram_ids] > 1)
    newly_covered = np.minimum(
        np.diff(repeat_starts, prepend=-REPEAT_WIDTH), REPEAT_WIDTH
    )
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        int(newly_covered.sum()),
    )


def with_signals(docs: DataFrame) -> DataFrame:
    """Add per-document quality signals, all of which are 0 for a null or empty text.

    The signals are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by 5-grams that occur more than once).
    """
    temp_col = temp_column_name()
    schema = ", ".join(f"{signal} long" for signal in SIGNALS)
    signals_df = docs.withColumn(
        temp_col,
        apply_row_udf(_compute_signals, schema, text_or_empty().cast("binary")),
    )
    return signals_df.withColumns(
        {signal: F.col(temp_col)[signal] for signal in SIGNALS}
    ).drop(temp_col)


def _line_hash(line: Column) -> Column:
    """Hash a line, normalising case, whitespace and numbers so that e.g. dated footers match."""
    return F.unhex(
        F.md5(lower_case(F.regexp_replace(remove_white_space(line), "[0-9]+", "0")))
    )


def find_boilerplate(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    """Return ``(doc_id, text_key, lines, words, keep)`` for documents that contain boilerplate."""
    host_key = F.struct(F.col(host).alias("name")).alias("host")
    doc_count = F.count_distinct(F.struct("doc_id"))
    with workspace(docs.sparkSession) as materialize:
        lines = materialize(
            docs.select(
                *key_columns(host),
                host_key,
                F.split(text_or_empty(), "\n").alias("lines"),
            )
            .select(
                *DOC_KEY,
                "host",
                F.size("lines").alias("n_lines"),
                F.posexplode("lines"),
            )
            .withColumns(
                {"hash": _line_hash(F.col("col")), "words": count_words("col")}
            )
            .drop("col")
        )
        lines = lines.filter(F.col("words") > 0).withColumn(
            "line", F.struct("host", "hash")
        )
        candidate_lines = (
            lines.groupBy("line")
            .agg(doc_count.alias("line_docs"))
            .filter(F.col("line_docs") > rules.free_line_docs)
            .withColumn("host", F.col("line.host"))
        )
        host_counts = docs.groupBy(host_key).agg(doc_count.alias("host_docs"))
        exceeds_max_docs = F.col("line_docs") > rules.max_line_docs
        exceeds_max_percent = 100 * F.col("line_docs") > rules.max_line_percent * F.col(
            "host_docs"
        )
        boilerplate = (
            join_skewed(
                candidate_lines, host_counts, "host", rows="host_docs", deal_by="line"
            )
            .filter(exceeds_max_docs | exceeds_max_percent)
            .select("line", "line_docs")
        )
        removed_lines = (
            join_skewed(
                lines,
                boilerplate,
                "line",
                rows="line_docs",
                deal_by="doc_id",
                how="semi",
            )
            .groupBy(*DOC_KEY, "n_lines")
            .agg(F.collect_set(F.struct("pos", "words")).alias("lost"))
        )
        return materialize_compressed(
            removed_lines.select(
                *DOC_KEY,
                F.size("lost").cast("long").alias("lines"),
                F.aggregate(
                    "lost.words", F.lit(0).cast("long"), lambda acc, x: acc + x
                ).alias("words"),
                build_keep_bitmap("n_lines", "lost.pos").alias("keep"),
            )
        )


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add a ``kept`` flag and failure reasons.

    Lines are normalised and hashed, and their document frequency is computed per host. Lines above
    the thresholds are removed from all of that host's documents. A document is ``depleted`` if too
    little text remains, and ``base_failed`` if the original was too short or repetitive. Also adds
    the ``with_signals`` columns for the original text, ``n_removed_lines`` and
    ``n_removed_words``.

    Null is treated as a separate host. Rows with the same id count once towards a line's frequency.
    Blank lines are always kept. A null text stays null and, like an empty text, fails the minimum
    word count.
    """
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive

    def build_quality_columns(boilerplate: Column) -> dict[str, Column]:
        n_removed_words = F.zeroifnull(boilerplate["words"])
        exceeds_max_loss = 100 * n_removed_words > rules.max_lost_percent * n_words
        depleted = (n_removed_words > 0) & (
            exceeds_max_loss | (n_words - n_removed_words < rules.min_words)
        )
        return {
            "text": filter_lines_by_bitmap(boilerplate["keep"]),
            "n_removed_lines": F.zeroifnull(boilerplate["lines"]),
            "n_removed_words": n_removed_words,
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }

    return join_by_doc_key(
        with_signals(docs),
        find_boilerplate(docs, host, rules),
        build_quality_columns,
        host,
    )
