"""Reports that each apply a single operator to a full table in ``data_dir``.

Most reports on text-producing operators return a digest of the text, which is enough to compare
runs. Reports that can be expressed in SQL are followed by the equivalent DuckDB query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.llm import recipe
from termtrail.llm.exact_dedup import mark_exact_duplicates
from termtrail.llm.html_text import extract_text
from termtrail.llm.jaccard_join import mark_near_duplicates
from termtrail.llm.language_id import identify_languages, train_language_model
from termtrail.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from termtrail.llm.mixing import plan_mix, assign_cyclic_weights
from termtrail.llm.quality import SIGNALS, apply_quality_rules
from termtrail.llm.rows import text_or_empty
from termtrail.llm.suffix_dedup import remove_repeats
from termtrail.llm.surrogates import replace_personal_data
from termtrail.sources.tables import read_table

SECRET_SETTING = "spark.termtrail.surrogates.secret"

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWERCASE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def _sha256(value: Column | str, name: str) -> Column:
    return F.sha2(value, 256).alias(name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words each document contributes to the mix and its source's target."""
    docs = _read_documents(spark, data_dir, "source")
    weights = assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    plan = plan_mix(docs, weights, recipe.MIX_TOTAL, recipe.MAX_REPEATS)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines that appear in an earlier document."""
    docs = _read_documents(spark, data_dir)
    deduped = apply_bitmaps(docs, build_keep_bitmaps(docs, min_length=10))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", _sha256(text_or_empty(), "kept_sha256")
    )


LINE_DEDUP_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS pos FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_ASCII_LOWERCASE_ARGS}) AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals and filter result, using its source as the host."""
    evaluated = apply_quality_rules(
        _read_documents(spark, data_dir, "source"), host="source"
    )
    reason_cols = ("depleted", "n_removed_lines", "n_removed_words")
    return evaluated.select("doc_id", *SIGNALS, "base_failed", "kept", *reason_cols)


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with surrogates, keyed by the Spark setting ``SECRET_SETTING``.

    The key defaults to empty, which is acceptable for testing but not for a release.
    """
    secret = spark.conf.get(SECRET_SETTING, "").encode()
    return replace_personal_data(_read_documents(spark, data_dir), secret)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate component and its number of linked documents."""
    marked = mark_near_duplicates(_read_documents(spark, data_dir), width=5, percent=80)
    return marked.select("doc_id", "n_shingles", "component_id", "n_links")


JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE lowered AS (SELECT doc_id, translate(text, {_ASCII_LOWERCASE_ARGS}) AS text FROM documents),
words AS (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, least(len(words), greatest(len(words) - 4, 1)))]) AS shingles
    FROM words),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other
    FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are equal ignoring whitespace, and mark the longest in each as kept."""
    dedup_key = recipe.exact_dedup_key()
    docs = _read_documents(spark, data_dir).select(
        "*", _sha256(dedup_key, "text_sha256")
    )
    marked = mark_exact_duplicates(docs, dedup_key, recipe.longest_first())
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DEDUP_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM contents
"""


def html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode it again."""
    return recipe.round_trip(_read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 20% ``held_out`` split."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", recipe.held_out()
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "distance", "rejected"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    docs = _read_documents(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("long")
    )
    return remove_repeats(docs, window=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes", "kept_sha256"),
    )
