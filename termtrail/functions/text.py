"""Text tokenization, normalization and content hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters. Query words may also contain digits.
TERM_PATTERN = r"\p{L}+"
QUERY_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
# Matches term separators other than a plain space.
NON_SPACE_SEPARATOR_PATTERN = r"[^\p{L} ]+"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using full Unicode case mapping, regardless of the executor locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def _split_terms(text: Column | str) -> Column:
    """Split text into lowercase terms, leaving empty strings between adjacent separators.

    Separators are replaced first because lowercasing can introduce one: ``İ`` becomes ``i`` plus a
    combining dot, which must not split the word. Replacing the few non-space separators is
    cheaper than extracting every term.
    """
    return F.split(
        lower_case(F.regexp_replace(text, NON_SPACE_SEPARATOR_PATTERN, " ")), " "
    )


def extract_terms(text: Column | str) -> Column:
    """Return the lowercase terms of a text, preserving order and duplicates."""
    return F.array_remove(_split_terms(text), "")


def extract_distinct_terms(text: Column | str) -> Column:
    """Return the distinct terms of a text."""
    return F.array_remove(F.array_distinct(_split_terms(text)), "")


def _adjacent_slices(array_col: str) -> tuple[Column, Column]:
    """Return the ``[:-1]`` and ``[1:]`` slices of an array column."""
    num_pairs = F.greatest(F.size(array_col) - 1, F.lit(0))
    return F.slice(array_col, 1, num_pairs), F.slice(array_col, 2, num_pairs)


def build_bigrams(terms_col: str) -> Column:
    """Build bigrams by joining each pair of consecutive terms with a space."""
    return F.zip_with(
        *_adjacent_slices(terms_col),
        lambda first, second: F.concat_ws(" ", first, second)
    )


def find_run_boundaries(terms_col: str) -> Column:
    """Return the start index of each run of equal array elements, plus the end of the last run."""
    positions = F.sequence(F.lit(0), F.array_size(terms_col))
    return F.filter(
        positions, lambda i: ~F.get(terms_col, i).eqNullSafe(F.get(terms_col, i - 1))
    )


def build_term_runs(sorted_terms_col: str, boundaries_col: str) -> Column:
    """Build one ``(term, start, end)`` struct per run from the ``find_run_boundaries`` output."""
    return F.arrays_zip(
        F.array_distinct(sorted_terms_col), *_adjacent_slices(boundaries_col)
    )


def normalize_query(query: Column | str) -> Column:
    """Normalize a query to lowercase words joined by single spaces, so variants compare equal."""
    words = F.regexp_extract_all(query, F.lit(QUERY_WORD_PATTERN), F.lit(0))
    return lower_case(F.array_join(words, " "))


def compute_content_key(text: Column | str) -> Column:
    """Return the first 60 bits of the text's MD5 digest as a portable, non-negative key."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
