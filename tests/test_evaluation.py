"""Tests for click-based evaluation of the text ranking, using hand-computed expected values."""

from math import log, log2

import pytest

from termtrail.operators.evaluation import evaluate_ranking, score_clicked_pages
from tests.support import assert_rows, at


@pytest.fixture
def docs(spark):
    """Four pages with 2, 2, 0 and 4 terms, plus superseded rows and rows with a null URL or text."""
    return spark.createDataFrame(
        [
            (9, "a", at(0), "older fish fish"),
            (1, "a", at(1), "same time smaller id"),
            (2, "a", at(1), "Red red"),
            (3, "a", at(2), None),
            (4, "b", at(0), "red fish"),
            (5, "c", at(0), ""),
            (6, "never clicked", at(0), "red w x y"),
            (7, None, at(0), "red"),
            (8, "no text", at(0), None),
        ],
        "doc_id long, url string, fetched_at timestamp, text string",
    )


def make_clicks_df(spark, clicks_by_query: dict[str, list[str]]):
    pairs = [(query, url) for query, urls in clicks_by_query.items() for url in urls]
    return spark.createDataFrame(pairs, "query string, url string")


def test_scores_use_corpus_statistics_from_all_latest_pages(spark, docs):
    query = "RED red fish unknown"
    red_idf = log(1 + 1.5 / 3.5)
    fish_idf = log(1 + 3.5 / 1.5)
    assert_rows(
        score_clicked_pages(
            make_clicks_df(spark, {query: ["a", "b", "b", "c", "no text"]}), docs
        ),
        [
            (query, "a", 1, red_idf * 4.4 / 3.2),
            (query, "b", 2, red_idf + fish_idf),
            (query, "c", 1, 0.0),
        ],
    )


def test_computes_ndcg_per_query_over_clicked_pages(spark, docs, as_if_large):
    clicks_by_query = {
        "red": ["a", "b", "b", "b", "c", "c", "not crawled"],
        "fish": ["a", "b", "b"],
        "unknown": ["c", "c", "b"],
        "123": ["a", "b"],
        "one page": ["b", "b", "no text"],
    }
    assert_rows(
        evaluate_ranking(make_clicks_df(spark, clicks_by_query), docs),
        [
            ("red", 3, 6, "a", (1 + 3 / log2(3) + 2 / 2) / (3 + 2 / log2(3) + 1 / 2)),
            ("fish", 2, 3, "b", 1.0),
            ("unknown", 2, 3, "b", (1 + 2 / log2(3)) / (2 + 1 / log2(3))),
        ],
    )


def test_pages_without_terms_have_equal_scores(spark, docs):
    no_terms_df = spark.createDataFrame(
        [(1, "b", at(), "1"), (2, "a", at(), "")], docs.schema
    )
    metrics_df = evaluate_ranking(
        make_clicks_df(spark, {"red": ["a", "b"]}), no_terms_df
    )
    assert_rows(metrics_df, [("red", 2, 2, "a", 1.0)])
