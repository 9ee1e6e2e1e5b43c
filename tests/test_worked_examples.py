"""Report tests on small inputs with hand-computed results, covering ties and thresholds."""

from math import log

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termtrail.cli import REPORTS
from termtrail.operators import search
from tests.support import assert_rows, at, day


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on tables given as lists of dictionaries."""

    def run(name: str, **tables: list[dict]):
        for table, records in tables.items():
            pq.write_table(pa.Table.from_pylist(records), tmp_path / f"{table}.parquet")
        return REPORTS[name](spark, str(tmp_path))

    return run


def make_doc(
    doc_id: int, text: str | None, url: str | None = "h/", days: float = 0
) -> dict:
    return {"doc_id": doc_id, "url": url, "fetched_at": at(days), "text": text}


def make_docs(*texts: str | None) -> list[dict]:
    return [make_doc(doc_id, text) for doc_id, text in enumerate(texts)]


def make_clicks(*entries: tuple) -> list[dict]:
    """Build click records from ``(query, url, count)`` or ``(query, url, count, day)`` tuples."""
    return [
        {"query": query, "url": url, "clicked_at": at(*days), "received_at": at(*days)}
        for query, url, count, *days in entries
        for _ in range(count)
    ]


def make_tracked_queries(*queries: str | None) -> list[dict]:
    return [
        {"query_id": query_id, "query": query} for query_id, query in enumerate(queries)
    ]


def test_term_statistics(report):
    result_df = report("term_statistics", web_docs=make_docs("a A b", "a", "", None))
    assert_rows(result_df, [("a", 2, 3, 2, log(3 / 2)), ("b", 1, 1, 1, log(3))])


def test_ranked_vocabulary(report):
    result_df = report(
        "ranked_vocabulary", web_docs=make_docs("z é", "z b", *[""] * 18, None)
    )
    assert_rows(
        result_df,
        [("z", 2, 1, 0.5, True), ("b", 1, 2, 0.75, False), ("é", 1, 3, 1.0, False)],
    )


def test_vocabulary_growth(report):
    docs = [
        make_doc(1, "a b"),
        make_doc(2, "a", days=0.99),
        make_doc(3, None, days=1),
        make_doc(4, "b c", days=3),
    ]
    result_df = report("vocabulary_growth", web_docs=docs)
    assert_rows(
        result_df, [(day(0), 2, 2, 2, 2), (day(1), 1, 0, 0, 2), (day(3), 1, 2, 1, 3)]
    )


def test_frequency_drift(report):
    baseline_counts = [
        ("a", 2),
        ("a", 2),
        ("A", 1),
        ("c", 0),
        ("a", -1),
        (None, 5),
        ("d", None),
    ]
    tallies = [
        {"batch_id": 1, "term": term, "n_docs": n} for term, n in baseline_counts
    ]
    result_df = report(
        "frequency_drift", web_docs=make_docs("a b", "b b"), term_tallies=tallies
    )
    assert_rows(
        result_df,
        [("a", 4, 1, log(8 / 15)), ("A", 1, 0, log(2 / 3)), ("b", 0, 2, log(4))],
    )


def test_zipf_fit(report):
    # The frequencies 6, 3 and 2 are exactly 6 / rank.
    texts = (
        [("x", "a b c")] * 2
        + [("x", "a b")]
        + [("x", "a")] * 3
        + [(None, "a b"), ("y", "a")]
    )
    docs = [
        {"doc_id": n, "lang": lang, "text": text}
        for n, (lang, text) in enumerate(texts)
    ]
    result_df = report("zipf_fit", documents=docs)
    assert_rows(result_df, [("x", 3, -1.0, log(6), 1.0), (None, 2, 0.0, 0.0, None)])


def test_tfidf_keywords(report):
    # The scores 2 * ln(4 / 2) and 1 * ln(4 / 1) are tied.
    result_df = report(
        "tfidf_keywords", web_docs=make_docs("f e d c b b z z a", "b a", "a", "", None)
    )
    top_terms = [
        ("z", 2, 2 * log(4)),
        ("b", 2, log(4)),
        *((term, 1, log(4)) for term in "cde"),
    ]
    assert_rows(
        result_df.filter("doc_id = 0"),
        [(0, rank, *row) for rank, row in enumerate(top_terms, 1)],
    )


def test_host_signature_terms(report):
    docs = [
        make_doc(1, "b b a c"),
        make_doc(2, "b"),
        make_doc(3, "c", None),
        make_doc(4, "", "g/"),
        make_doc(5, None),
    ]
    result_df = report("host_signature_terms", web_docs=docs)
    top_terms = [(1, "a", 1, log(4)), (2, "b", 2, log(4)), (3, "c", 1, log(2))]
    assert_rows(result_df, [("h", *row) for row in top_terms])


def test_collocations(report):
    result_df = report(
        "collocations", web_docs=make_docs(*["a, B a b c"] * 4, "a 1 b", "b", "", None)
    )
    assert_rows(result_df, [("a", "b", 5, log(7 * 5 / (5 * 6)))])


def test_inverted_index(report):
    result_df = report(
        "inverted_index", web_docs=make_docs(*["a"] * 128, "a b A")[::-1]
    )
    full_block = ("a", 0, [*range(128)], [1] * 128)
    assert_rows(result_df, [full_block, ("a", 1, [128], [2]), ("b", 0, [128], [1])])


@pytest.mark.parametrize("inline_terms", [search.MAX_INLINE_TERMS, 1])
def test_all_terms_search(report, monkeypatch, inline_terms):
    monkeypatch.setattr(search, "MAX_INLINE_TERMS", inline_terms)
    docs = make_docs("a b", "b a a", "a", "c", None)
    queries = make_tracked_queries("B a b", "a x", "42", None)
    result_df = report("all_terms_search", web_docs=docs, tracked_queries=queries)
    assert_rows(result_df, [(0, 2, 2, 3), (1, 2, 0, 3), (2, 0, 0, 0), (3, 0, 0, 0)])


def test_phrase_search(report):
    docs = make_docs("b a, A a b", "a x b")
    queries = make_tracked_queries("a a", "a b", "a", "a a a b")
    result_df = report("phrase_search", web_docs=docs, tracked_queries=queries)
    assert_rows(result_df, [(0, 0, 2, 1), (1, 0, 1, 3), (3, 0, 1, 1)])


@pytest.mark.parametrize("inline_terms", [search.MAX_INLINE_TERMS, 1])
def test_bm25_scores(report, monkeypatch, inline_terms):
    monkeypatch.setattr(search, "MAX_INLINE_TERMS", inline_terms)
    # N = 4 and avgdl = 2, so the length normalization term is 2.1 for four tokens and 0.75 for one.
    docs = make_docs("a a b c", "a", "c c c", "", None)
    result_df = report(
        "bm25_search", web_docs=docs, tracked_queries=make_tracked_queries("a b a", "x")
    )
    top_score = log(2) * 4.4 / 4.1 + log(1 + 3.5 / 1.5) * 2.2 / 3.1
    assert_rows(result_df, [(0, 1, 0, top_score), (0, 2, 1, log(2) * 2.2 / 1.75)])


def test_bm25_ties(report):
    result_df = report(
        "bm25_search",
        web_docs=make_docs(*["a"] * 11)[::-1],
        tracked_queries=make_tracked_queries("a"),
    )
    assert_rows(result_df, [(0, n + 1, n, log(1 + 0.5 / 11.5)) for n in range(10)])


def test_term_demand_gap(report):
    clicks = make_clicks(("a a b", "h", 2), ("A", "g", 1), ("a", None, 1))
    result_df = report(
        "term_demand_gap", search_clicks=clicks, web_docs=make_docs("a a", "c")
    )
    assert_rows(result_df, [("a", 3, 2, 1, 1.5), ("b", 2, 1, 0, 2.0)])


def test_best_query_landing_match(report):
    clicks = make_clicks(("c b a", "h/2", 1), ("c b a", "h/1", 1), ("d", "h/0", 2))
    clicks += make_clicks(("q", "g", 1), ("q", "f", 1))
    docs = [
        make_doc(1, "a", "h/1", 1),
        make_doc(2, "B", "h/1", 1),
        make_doc(3, "c", "h/1"),
        make_doc(4, None, "f"),
    ]
    assert_rows(
        report("best_query_landing_match", search_clicks=clicks, web_docs=docs),
        [
            ("h", "c b a", "h/1", 2, ["a", "c"]),
            ("g", "q", "g", None, None),
            ("f", "q", "f", 4, ["q"]),
        ],
    )


def test_crawl_coverage(report):
    clicks = make_clicks(
        ("q", "h/a#1", 5), ("q", "h/c", 2), ("q", "h/b", 1), ("r", "h/b#2", 1)
    )
    docs = [
        make_doc(1, None, "h/a#x"),
        make_doc(2, "", "h/a"),
        make_doc(3, "", "h/d"),
        make_doc(4, "", "g"),
    ]
    result_df = report("crawl_coverage", search_clicks=clicks, web_docs=docs)
    assert_rows(result_df, [("h", 3, 2, 1, 4, "h/b"), ("g", 0, 1, 0, 0, None)])


CLICK_CASES = {
    "min_clicks_sweep": (
        [("a", "h", 3), ("b", "h", 2), ("a", "g", 3), ("", "f", 1), ("b", "f", 1)],
        [(1, 3, 10, 1.0), (3, 2, 8, 0.8)],
    ),
    "top_queries_per_host": (
        [("z", "h", 2), *((query, "h", 1) for query in "jihgfedcba")],
        [
            ("h", 1, "z", 2, 2 / 12),
            *(("h", n, q, 1, 1 / 12) for n, q in enumerate("abcdefghi", 2)),
        ],
    ),
    "best_query_margin": (
        [
            ("a", "h", 12),
            ("b", "h", 4),
            ("a", "g", 3),
            ("b", "f", 2),
            ("c", "f", 2),
            ("a", "f", 2),
        ],
        [
            ("h", "a", 12, "b", 8, True),
            ("g", "a", 3, None, 3, False),
            ("f", "a", 2, "b", 0, False),
        ],
    ),
    "best_host_per_query": (
        [("a", "h", 9), ("a", "g", 1), ("b", "h", 9), ("c", "h", 5), ("c", "g", 5)],
        [
            ("a", "h", 9, 10, 2, True),
            ("b", "h", 9, 9, 1, False),
            ("c", "g", 5, 10, 2, False),
        ],
    ),
    "best_query_per_page": (
        [("b", "h/2#x", 1), ("a", "h/2", 1), ("c", "h/1", 2), ("c", "h/3", 3)],
        [
            ("h/3", "h", "c", 3, 3, 1),
            ("h/1", "h", "c", 2, 2, 2),
            ("h/2", "h", "a", 1, 2, 3),
        ],
    ),
    "best_query_normalized": (
        [("B  1!", "//u@WWW.H.:80", 1), ("b-1", "h", 1), ("c", "h", 2)]
        + [("?", "H", 9), ("a", "", 9)],
        [("h", "b 1", 2, 2)],
    ),
    "host_traffic_profile": (
        [("a", "h/1", 2), ("b", "h/1", 1), ("", "h/2", 1), ("a", "g", 3)],
        [("h", 4, 3, 2, 2, 0.5, 1.5), ("g", 3, 1, 1, 0, 1.0, 0.0)],
    ),
    "site_section_rollup": (
        [("b", "h/s/1", 2), ("a", "h/s?x", 1), ("a", "h?/t", 1), ("b", "g", 1)],
        [
            ("section", "h", "s", 3, 2, "b", 2),
            ("section", "h", "", 1, 1, "a", 1),
            ("section", "g", "", 1, 1, "b", 1),
            ("host", "h", None, 4, 2, "a", 2),
            ("host", "g", None, 1, 1, "b", 1),
            ("all", None, None, 5, 2, "b", 3),
        ],
    ),
    "query_head_tail": (
        [
            ("a", "h", 4),
            ("b", "h", 2),
            ("c", "g", 2),
            *((query, "h", 1) for query in "defg"),
        ],
        [("a", 4, 0, "head"), ("b", 2, 4, "torso"), ("c", 2, 4, "torso")]
        + [(query, 1, 8, "tail") for query in "defg"],
    ),
    "host_rivals": (
        [
            ("a", "h", 2),
            ("a", "g", 2),
            ("b", "h", 1),
            ("b", "g", 3),
            ("", "h", 9),
            ("", "g", 1),
        ],
        [("h", "g", 2, 3, 5)],
    ),
    "best_query_history": (
        [("a", "h", 1, 0), ("a", "h", 2, 1), ("b", "h", 2, 1.99)]
        + [("a", "h", 1, 3), ("b", "h", 1, 4)],
        [("h", day(0), day(1), "a", 3), ("h", day(3), day(3), "a", 1)]
        + [("h", day(4), day(4), "b", 1)],
    ),
    "rolling_best_query": (
        [("z", "h", 3, 0), ("b", "h", 2, 6), ("a", "h", 2, 7)],
        [("h", day(0), "z", 3, 3), ("h", day(6), "z", 3, 5), ("h", day(7), "a", 2, 4)],
    ),
    "trending_queries": (
        [
            ("even", "h", 5, 0),
            ("even", "h", 5, 7),
            ("old", "h", 9, 0),
            ("old", "h", 5, 8),
        ]
        + [
            ("early", "h", 9, 6),
            ("few", "h", 4, 7),
            ("up", "h", 5, 0),
            ("up", "h", 3, 7),
        ]
        + [("up", "g", 3, 7)],
        [("old", day(8), 5, 0, "h"), ("up", day(7), 6, 5, "g")],
    ),
}


@pytest.mark.parametrize("name", CLICK_CASES)
def test_click_reports(report, name):
    entries, expected = CLICK_CASES[name]
    assert_rows(report(name, search_clicks=make_clicks(*entries)), expected)


def test_competing_pages(report):
    click_counts = {"split": (5, 5), "few": (5, 4), "enough": (75, 25)}
    clicks = make_clicks(
        *(
            (q, f"h/{2 - n}#{q}", counts[n])
            for q, counts in click_counts.items()
            for n in (0, 1)
        )
    )
    assert_rows(
        report("competing_pages", search_clicks=clicks),
        [("h", "split", 10, 2, "h/1", 5)],
    )


def test_query_completions(report):
    clicks = make_clicks(("A,  bcdefghijk", "h", 1), ("a bcdefghijk", "g", 1))
    clicks += make_clicks(*((f"a{n}", "h", 1) for n in range(5)))
    long_query = "a bcdefghijk"
    expected = [
        (long_query[:prefix_len], 1, long_query, 2) for prefix_len in range(1, 11)
    ]
    expected += [("a", n + 2, f"a{n}", 1) for n in range(4)]
    expected += [(f"a{n}", 1, f"a{n}", 1) for n in range(5)]
    assert_rows(report("query_completions", search_clicks=clicks), expected)


def test_click_arrival_delays(report):
    [click] = make_clicks(("q", "h", 1))
    clicks = [
        click | {"received_at": at(seconds=delay)} for delay in (-5, 60, 600, 601)
    ]
    result_df = report("click_arrival_delays", search_clicks=clicks).filter(
        "max_delay_minutes <= 60"
    )
    assert_rows(
        result_df, [(day(0), 1, 2, 0.5), (day(0), 10, 1, 0.25), (day(0), 60, 0, 0.0)]
    )
