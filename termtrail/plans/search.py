"""Search reports that match queries against the crawled documents."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.operators import coverage, evaluation, search, spelling
from termtrail.plans.definitions import (
    CLICK_VIEWS,
    CORPUS_VIEWS,
    corpus_views,
    host_sql,
    terms_sql,
)
from termtrail.sinks.layout import write_inverted_index
from termtrail.sources.tables import read_clicks, read_corpus, read_table
from termtrail.storage.scratch import scratch_path

TRACKED_VIEWS = f"""
    tracked AS (SELECT query_id, {terms_sql("query")} AS terms FROM tracked_queries),
    wanted AS (SELECT DISTINCT query_id, unnest(terms) AS term FROM tracked)"""

DEMAND_VIEW = f"""
    demand AS (
        SELECT term, count(*) AS clicks, count(DISTINCT query) AS queries
        FROM (SELECT query, unnest(list_distinct({terms_sql("query")})) AS term FROM clicks)
        GROUP BY term)"""


def _read_tracked_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_queries")


def inverted_index(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the corpus's posting lists, to scratch space by default, and read them back."""
    output_path = output_path or scratch_path(spark, "inverted_index")
    write_inverted_index(read_table(spark, data_dir, "web_docs"), output_path)
    return spark.read.parquet(output_path)


INVERTED_INDEX_SQL = f"""
    WITH {CORPUS_VIEWS}
    SELECT term, block_no,
           list(doc_id ORDER BY doc_id) AS doc_ids, list(tf ORDER BY doc_id) AS counts
    FROM (SELECT *, (row_number() OVER (PARTITION BY term ORDER BY doc_id) - 1) // 128 AS block_no
          FROM postings)
    GROUP BY ALL"""


def all_terms_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tracked query, count the documents matching all its terms and those matching any."""
    return search.count_matching_documents(
        read_corpus(spark, data_dir), _read_tracked_queries(spark, data_dir)
    )


ALL_TERMS_SEARCH_SQL = f"""
    WITH {CORPUS_VIEWS}, {TRACKED_VIEWS},
    sizes AS (
        SELECT query_id, count(term) AS terms
        FROM tracked_queries LEFT JOIN wanted USING (query_id) GROUP BY query_id),
    hits AS (
        SELECT query_id, doc_id, count(*) AS found
        FROM wanted JOIN postings USING (term) GROUP BY ALL)
    SELECT query_id, terms, count(*) FILTER (found = terms) AS all_docs, count(found) AS any_docs
    FROM sizes LEFT JOIN hits USING (query_id) GROUP BY query_id, terms"""


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that contain a tracked query as an exact phrase."""
    return search.find_phrases(
        read_corpus(spark, data_dir), _read_tracked_queries(spark, data_dir)
    )


PHRASE_SEARCH_SQL = f"""
    WITH {CORPUS_VIEWS}, {TRACKED_VIEWS},
    words AS (
        SELECT query_id, len(terms) AS n, unnest(range(len(terms))) AS place, unnest(terms) AS term
        FROM tracked WHERE len(terms) >= 2),
    starts AS (
        SELECT query_id, doc_id, pos - place AS start FROM words JOIN tokens USING (term)
        GROUP BY query_id, doc_id, start, n HAVING count(*) = n)
    SELECT query_id, doc_id, count(*) AS matches, min(start) AS first_pos
    FROM starts GROUP BY ALL"""


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each tracked query."""
    return search.bm25_top_documents(
        read_corpus(spark, data_dir), _read_tracked_queries(spark, data_dir)
    )


BM25_SEARCH_SQL = f"""
    WITH {CORPUS_VIEWS}, {TRACKED_VIEWS},
    lengths AS (
        SELECT doc_id, count(*) * (FROM corpus) / sum(count(*)) OVER () AS relative_length
        FROM tokens GROUP BY doc_id),
    scores AS (
        SELECT query_id, doc_id,
               sum(ln(1 + ((FROM corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
                   * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))) AS score
        FROM wanted JOIN postings USING (term) JOIN frequencies USING (term)
        JOIN lengths USING (doc_id) GROUP BY query_id, doc_id)
    SELECT query_id, row_number() OVER best_first::INT AS rank, doc_id, score
    FROM scores WINDOW best_first AS (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id)
    QUALIFY rank <= 10"""


def ranking_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate BM25 on the full click log. Low ``ndcg`` means the ranking disagrees with clicks."""
    docs_df = read_table(spark, data_dir, "web_docs")
    return evaluation.evaluate_ranking(read_clicks(spark, data_dir), docs_df)


RANKING_EVALUATION_JOB_SQL = f"""
    WITH latest AS (
        FROM web_docs WHERE url IS NOT NULL AND text IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) = 1),
    {corpus_views("latest")},
    lengths AS (
        SELECT doc_id, count(*) * (FROM corpus) / sum(count(*)) OVER () AS relative_length
        FROM tokens GROUP BY doc_id),
    weights AS (
        SELECT doc_id, term,
               ln(1 + ((FROM corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
                   * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length)) AS weight
        FROM postings JOIN frequencies USING (term) JOIN lengths USING (doc_id)),
    clicked AS (
        SELECT query, url, doc_id, count(*) AS n
        FROM search_clicks JOIN latest USING (url) WHERE query IS NOT NULL GROUP BY ALL),
    scores AS (
        SELECT query, url, n, round(coalesce(sum(weight), 0), 9) AS score
        FROM (SELECT *, unnest(list_distinct({terms_sql("query")})) AS term FROM clicked)
        LEFT JOIN weights USING (doc_id, term) GROUP BY query, url, n),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, url) AS rank,
               row_number() OVER (PARTITION BY query ORDER BY n DESC) AS ideal_rank
        FROM scores)
    SELECT query, count(*) AS pages, sum(n)::BIGINT AS clicks, arg_min(url, rank) AS top_url,
           sum(n / log2(rank + 1)) / sum(n / log2(ideal_rank + 1)) AS ndcg
    FROM ranked GROUP BY query HAVING count(*) >= 2"""


def term_demand_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find content gaps by comparing each query term's click count with its document frequency."""
    return coverage.term_demand_gap(
        read_clicks(spark, data_dir), read_corpus(spark, data_dir)
    )


TERM_DEMAND_GAP_SQL = f"""
    WITH {CORPUS_VIEWS}, {CLICK_VIEWS}, {DEMAND_VIEW}
    SELECT demand.*, coalesce(f.doc_freq, 0) AS doc_freq,
           clicks / (coalesce(f.doc_freq, 0) + 1) AS demand_ratio
    FROM demand LEFT JOIN frequencies f USING (term)"""


def best_query_landing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the landing page for each host's top query contains the query's terms."""
    docs_df = read_table(spark, data_dir, "web_docs")
    return coverage.best_query_landing_match(read_clicks(spark, data_dir), docs_df)


BEST_QUERY_LANDING_MATCH_SQL = f"""
    WITH {CLICK_VIEWS},
    landings AS (
        SELECT host, query, url FROM clicks SEMI JOIN winners USING (host, query)
        GROUP BY host, query, url
        QUALIFY row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, url) = 1),
    latest AS (
        SELECT url, doc_id, {terms_sql("coalesce(text, '')")} AS present FROM web_docs
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) = 1)
    SELECT host, query, url, doc_id,
           CASE WHEN doc_id IS NOT NULL THEN list_sort(
               [t FOR t IN list_distinct({terms_sql("query")}) IF NOT list_contains(present, t)])
           END AS missing_terms
    FROM landings LEFT JOIN latest USING (url)"""


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each host's crawl coverage of clicked pages and the next page to fetch."""
    docs_df = read_table(spark, data_dir, "web_docs")
    return coverage.crawl_coverage(read_clicks(spark, data_dir), docs_df)


CRAWL_COVERAGE_SQL = f"""
    WITH {CLICK_VIEWS},
    clicked AS (SELECT split_part(url, '#', 1) AS page, count(*) AS n FROM clicks GROUP BY page),
    crawled AS (
        SELECT DISTINCT split_part(url, '#', 1) AS page, true AS is_crawled
        FROM web_docs WHERE url IS NOT NULL)
    SELECT {host_sql("page")} AS host, count(n) AS clicked_pages,
           count(is_crawled) AS crawled_pages, count(n) FILTER (is_crawled) AS both_pages,
           coalesce(sum(n) FILTER (is_crawled IS NULL), 0)::BIGINT AS missed_clicks,
           first(page ORDER BY n DESC, page) FILTER (is_crawled IS NULL) AS next_page
    FROM clicked FULL JOIN crawled USING (page) GROUP BY host"""


def query_spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for query terms that do not occur in the corpus."""
    return spelling.suggest_spelling_corrections(
        read_clicks(spark, data_dir), read_corpus(spark, data_dir)
    )


QUERY_SPELLING_CORRECTIONS_SQL = f"""
    WITH {CORPUS_VIEWS}, {CLICK_VIEWS}, {DEMAND_VIEW},
    misspelled AS (FROM demand ANTI JOIN frequencies USING (term) WHERE length(term) >= 4),
    edits AS (
        SELECT term, clicks, unnest([term[:i] || term[i + 2:],
                                     term[:i] || '?' || term[i + 2:],
                                     term[:i] || '?' || term[i + 1:]]) AS pattern
        FROM (SELECT *, unnest(range(length(term) + 1)) AS i FROM misspelled)),
    words AS (
        SELECT term AS correction, doc_freq,
               unnest([term, term[:i] || '?' || term[i + 2:]]) AS pattern
        FROM (SELECT *, unnest(range(length(term))) AS i FROM frequencies))
    SELECT term, correction, doc_freq, clicks FROM edits JOIN words USING (pattern)
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY doc_freq DESC, correction) = 1"""
