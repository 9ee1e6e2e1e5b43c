"""Document and term statistics reports."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.operators import keywords, terms, vocabulary
from termtrail.plans.definitions import CORPUS_VIEWS, corpus_views, host_sql
from termtrail.sources.tables import read_corpus, read_table


def _read_legacy_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "term_tallies").withColumnRenamed(
        "n_docs", "doc_freq"
    )


def inflate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress each fetched payload to text and flag corrupt payloads."""
    fetches_df = read_table(spark, data_dir, "page_fetches")
    return terms.inflate_documents(fetches_df.select("fetch_id", "payload"))


def content_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a numeric hash of each document's text."""
    docs_df = read_table(spark, data_dir, "web_docs")
    return terms.with_content_key(docs_df).select("doc_id", "content_key")


CONTENT_KEY_SQL = """
    SELECT doc_id, ('0x' || substr(md5(text), 1, 15))::BIGINT AS content_key FROM web_docs"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into lowercase tokens with their positions."""
    return terms.tokenize(read_corpus(spark, data_dir).select("doc_id", "text"))


TOKENIZE_SQL = f"WITH {CORPUS_VIEWS} FROM tokens"


def distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct terms in each document."""
    return terms.distinct_terms(read_corpus(spark, data_dir).select("doc_id", "text"))


DISTINCT_TERMS_SQL = f"WITH {CORPUS_VIEWS} SELECT doc_id, term FROM postings"


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency in the ``documents`` table."""
    return terms.document_frequency(read_corpus(spark, data_dir, "documents"))


DOCUMENT_FREQUENCY_SQL = f"WITH {corpus_views('documents')} FROM frequencies"


def merge_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the document frequencies from legacy collections by term."""
    return terms.merge_frequencies(_read_legacy_frequencies(spark, data_dir))


MERGE_FREQUENCIES_SQL = """
    SELECT term, sum(n_docs)::BIGINT AS doc_freq
    FROM term_tallies WHERE term IS NOT NULL AND n_docs IS NOT NULL GROUP BY term"""


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-term frequency statistics and IDF used for ranking."""
    return vocabulary.term_statistics(read_corpus(spark, data_dir))


TERM_STATISTICS_SQL = f"""
    WITH {CORPUS_VIEWS}
    SELECT term, count(*) AS doc_freq, sum(tf)::BIGINT AS occurrences, max(tf) AS max_in_doc,
           ln((FROM corpus) / count(*)) AS idf
    FROM postings GROUP BY term"""


def ranked_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index vocabulary ranked by document frequency, with stop words flagged."""
    return vocabulary.ranked_vocabulary(read_corpus(spark, data_dir))


RANKED_VOCABULARY_SQL = f"""
    WITH {CORPUS_VIEWS}
    SELECT term, doc_freq, row_number() OVER in_order AS rank,
           sum(doc_freq) OVER in_order / sum(doc_freq) OVER () AS cumulative_share,
           10 * doc_freq >= (FROM corpus) AS is_stop
    FROM frequencies WINDOW in_order AS (ORDER BY doc_freq DESC, term)"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the new term count and cumulative vocabulary size for each crawl day."""
    return vocabulary.vocabulary_growth(read_corpus(spark, data_dir))


VOCABULARY_GROWTH_SQL = f"""
    WITH {CORPUS_VIEWS},
    dated AS (SELECT doc_id, timezone('UTC', fetched_at)::DATE AS day FROM web_docs),
    seen AS (SELECT DISTINCT day, term FROM postings JOIN dated USING (doc_id)),
    debuts AS (SELECT min(day) AS day FROM seen GROUP BY term)
    SELECT day, docs,
           (SELECT count(*) FROM seen WHERE seen.day = d.day) AS terms,
           (SELECT count(*) FROM debuts WHERE debuts.day = d.day) AS new_terms,
           (SELECT count(*) FROM debuts WHERE debuts.day <= d.day) AS vocabulary
    FROM (SELECT day, count(*) AS docs FROM dated GROUP BY day) d"""


def frequency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure document frequency drift between the legacy collections and the current crawl."""
    current_df = terms.document_frequency(read_corpus(spark, data_dir))
    return vocabulary.frequency_drift(
        _read_legacy_frequencies(spark, data_dir), current_df
    )


FREQUENCY_DRIFT_SQL = f"""
    WITH {CORPUS_VIEWS},
    older AS (
        SELECT term, sum(n_docs)::BIGINT AS n_docs
        FROM term_tallies WHERE term IS NOT NULL AND n_docs > 0 GROUP BY term),
    compared AS (
        SELECT term, coalesce(n_docs, 0) AS old_freq, coalesce(doc_freq, 0) AS new_freq
        FROM older FULL JOIN frequencies USING (term))
    SELECT *, ln(((new_freq + 1) / sum(new_freq + 1) OVER ())
                 / ((old_freq + 1) / sum(old_freq + 1) OVER ())) AS log_ratio
    FROM compared"""


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to the document frequencies of each language in ``documents``."""
    return vocabulary.zipf_fit(read_corpus(spark, data_dir, "documents"), "lang")


ZIPF_FIT_SQL = f"""
    WITH {corpus_views("documents")},
    points AS (
        SELECT lang, ln(count(*)) AS y,
               ln(row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC)) AS x
        FROM postings JOIN documents USING (doc_id) GROUP BY lang, term)
    SELECT lang, count(*) AS terms, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
    FROM points GROUP BY lang HAVING count(*) >= 2"""


def tfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by TF-IDF for each document."""
    return keywords.tfidf_keywords(read_table(spark, data_dir, "web_docs"))


TFIDF_KEYWORDS_SQL = f"""
    WITH {CORPUS_VIEWS}
    SELECT doc_id,
           row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, term)::INT AS rank,
           term, tf, score
    FROM (SELECT *, tf * ln((FROM corpus) / doc_freq) AS score
          FROM postings JOIN frequencies USING (term))
    QUALIFY rank <= 5"""


def host_signature_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's five most distinctive terms relative to the corpus."""
    return keywords.host_signature_terms(read_corpus(spark, data_dir))


HOST_SIGNATURE_TERMS_SQL = f"""
    WITH {CORPUS_VIEWS},
    scored AS (
        SELECT {host_sql("url")} AS host, term, count(*) AS host_docs,
               count(*) * ln((FROM corpus) / min(doc_freq)) AS score
        FROM postings JOIN web_docs USING (doc_id) JOIN frequencies USING (term)
        WHERE url IS NOT NULL GROUP BY host, term)
    SELECT host,
           row_number() OVER (PARTITION BY host ORDER BY round(score, 9) DESC, term)::INT AS rank,
           term, host_docs, score
    FROM scored QUALIFY rank <= 5"""


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent bigrams with their pointwise mutual information (PMI)."""
    return keywords.collocations(read_corpus(spark, data_dir))


COLLOCATIONS_SQL = f"""
    WITH {CORPUS_VIEWS},
    phrases AS (
        SELECT a.term AS first_term, b.term AS second_term, count(DISTINCT a.doc_id) AS doc_freq
        FROM tokens a JOIN tokens b ON a.doc_id = b.doc_id AND a.pos + 1 = b.pos GROUP BY ALL)
    SELECT p.*, ln((FROM corpus) * p.doc_freq / (a.doc_freq * b.doc_freq)) AS pmi
    FROM phrases p
    JOIN frequencies a ON a.term = first_term JOIN frequencies b ON b.term = second_term
    WHERE p.doc_freq >= 5"""
