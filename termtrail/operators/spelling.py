"""Spelling corrections for query terms, using the corpus as the dictionary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.operators.coverage import term_demand
from termtrail.operators.ranking import first_per_group
from termtrail.operators.terms import document_frequency
from termtrail.storage.scratch import checkpoint

# Words up to this length are split into single characters; longer ones into this many segments.
MAX_PIECES = 24


def _with_wildcard_hashes(words: DataFrame, word_col: str, length: Column) -> DataFrame:
    """Explode each word into one row per ``outline``, a hash of the word with one segment masked.

    Segment boundaries are those of a dictionary word of ``length`` characters. A single edit
    changes one segment and leaves the prefix and suffix intact, so words at edit distance 1 always
    share a hash.
    """
    num_segments = F.least(length, F.lit(MAX_PIECES))
    segment = F.col("piece").cast("long")
    prefix_len = F.floor(segment * length / num_segments).cast("int")
    suffix_len = length - F.floor((segment + 1) * length / num_segments).cast("int")
    wildcard_hash = F.xxhash64(
        length, segment, F.left(word_col, prefix_len), F.right(word_col, suffix_len)
    )
    exploded = words.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_segments - 1))
    )
    return exploded.select(*words.columns, wildcard_hash.alias("outline"))


def find_nearest_words(unknown: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add each term's most frequent ``correction`` at edit distance 1, with its ``doc_freq``.

    An edit inserts, deletes or replaces one code point. Terms with no match are dropped.
    """
    known = dictionary.select(F.col("term").alias("correction"), "doc_freq")
    term_length = F.length("term")
    probes = unknown.withColumn(
        "meant",
        F.explode(F.sequence(F.greatest(term_length - 1, F.lit(1)), term_length + 1)),
    )
    candidates = (
        _with_wildcard_hashes(probes, "term", F.col("meant"))
        .join(
            _with_wildcard_hashes(known, "correction", F.length("correction")),
            "outline",
        )
        .filter(F.levenshtein("term", "correction", 1) == 1)
        .drop("outline", "meant")
    )
    return first_per_group(candidates, ["term"], [F.desc("doc_freq"), "correction"])


def suggest_spelling_corrections(
    clicks: DataFrame, docs: DataFrame, min_length: int = 4
) -> DataFrame:
    """Suggest corrections for out-of-vocabulary query terms of at least ``min_length`` letters."""
    dictionary = checkpoint(document_frequency(docs))
    query_terms = (
        term_demand(clicks)
        .filter(F.length("term") >= min_length)
        .select("term", "clicks")
    )
    corrected = find_nearest_words(
        query_terms.join(dictionary, "term", "left_anti"), dictionary
    )
    return corrected.select("term", "correction", "doc_freq", "clicks")
