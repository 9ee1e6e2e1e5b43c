"""SQL expressions and common table expressions (CTEs) shared by the report queries."""

from termtrail.functions.text import QUERY_WORD_PATTERN, TERM_PATTERN
from termtrail.functions.urls import HOST_PATTERN


def lower_sql(text: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB lacks the rules for dotted capital I and final sigma."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    final_sigma = rf"regexp_replace({text}, '([{cased}])Σ([^{cased}]|$)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def terms_sql(text: str, pattern: str = TERM_PATTERN) -> str:
    """Build SQL that tokenizes text into a list of lowercase terms."""
    return f"[{lower_sql('word')} FOR word IN regexp_extract_all({text}, '{pattern}')]"


def normal_form_sql(query: str) -> str:
    """Build SQL that normalizes a search query."""
    return f"coalesce(array_to_string({terms_sql(query, QUERY_WORD_PATTERN)}, ' '), '')"


def host_sql(url: str) -> str:
    """Build SQL that extracts the host from a URL."""
    return f"regexp_extract({url}, '{HOST_PATTERN}', 1)"


def corpus_views(table: str = "web_docs") -> str:
    """Build the ``tokens``, ``postings``, ``frequencies`` and ``corpus`` CTEs for ``table``."""
    return f"""
    tokens AS (
        SELECT doc_id, unnest(range(len(terms))) AS pos, unnest(terms) AS term
        FROM (SELECT doc_id, {terms_sql("text")} AS terms FROM {table})),
    postings AS (SELECT doc_id, term, count(*) AS tf FROM tokens GROUP BY ALL),
    frequencies AS (SELECT term, count(*) AS doc_freq FROM postings GROUP BY term),
    corpus AS (SELECT count(text) AS n FROM {table})"""


CORPUS_VIEWS = corpus_views()

CLICK_VIEWS = f"""
    clicks AS (
        SELECT query, url, {host_sql("url")} AS host, timezone('UTC', clicked_at)::DATE AS day
        FROM search_clicks WHERE query IS NOT NULL AND url IS NOT NULL),
    counts AS (SELECT host, query, count(*) AS clicks FROM clicks GROUP BY ALL),
    links AS (FROM counts WHERE host <> '' AND query <> ''),
    winners AS (
        FROM counts QUALIFY row_number() OVER (PARTITION BY host ORDER BY clicks DESC, query) = 1),
    daily AS (
        SELECT host, query, day, count(*) AS clicks FROM clicks WHERE day NOTNULL GROUP BY ALL)"""
