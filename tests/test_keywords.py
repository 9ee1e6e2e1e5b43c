"""Tests that keywords are ranked in bounded-size blocks, regardless of vocabulary size."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from termtrail.operators import joins, keywords
from tests.support import (
    collect_all_shuffle_metrics,
    assert_rows,
    rows,
    collect_shuffle_metrics,
)

PAGE_SCHEMA = "doc_id long, url string, text string"


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_keyword_block_count_scales_with_corpus_size(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    words = list(map("".join, product("abcdefgh", repeat=2)))
    doc_tokens = [rng.choices(words, k=60) for _ in range(400)]
    texts = [" ".join(tokens) for tokens in doc_tokens]
    docs = spark.createDataFrame(
        list(enumerate([*texts, "", None])), ["doc_id", "text"]
    )
    actual = keywords.tfidf_keywords(docs)

    doc_freqs = Counter(term for tokens in doc_tokens for term in set(tokens))
    shuffles = collect_shuffle_metrics(actual)
    assert any(
        shuffle.partitions >= sum(map(len, texts)) / 4000 for shuffle in shuffles
    )
    assert sum(shuffle.rows for shuffle in shuffles) < doc_freqs.total() / 4
    expected = []
    for doc_id, tokens in enumerate(doc_tokens):
        scored = [
            (t, tf, tf * math.log(401 / doc_freqs[t]))
            for t, tf in Counter(tokens).items()
        ]
        scored.sort(key=lambda row: (-round(row[2], 9), row[0]))
        expected += [(doc_id, rank, *row) for rank, row in enumerate(scored[:5], 1)]
    assert_rows(actual, expected)


def random_pages(hosts: list[str | None]) -> list[tuple]:
    rng = random.Random(0)
    words = list(map("".join, product("abcdefgh", repeat=2)))
    return [
        (
            doc_id,
            None if host is None else f"//{host}/{doc_id}",
            " ".join(rng.sample(words, 30)),
        )
        for doc_id, host in enumerate(hosts)
    ]


def compute_expected_signatures(pages: list[tuple]) -> list[tuple]:
    docs = [(url, set(text.split())) for _, url, text in pages if text is not None]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    host_term_counts = defaultdict(Counter)
    signatures = []
    for url, terms in docs:
        if url is not None:
            host_term_counts[url.split("/")[2]].update(terms)
    for host, counts in host_term_counts.items():
        scored = [
            (t, n, n * math.log(len(docs) / doc_freqs[t])) for t, n in counts.items()
        ]
        scored.sort(key=lambda row: (-round(row[2], 9), row[0]))
        signatures += [(host, rank, *row) for rank, row in enumerate(scored[:5], 1)]
    return signatures


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_small_host_term_counts_are_not_shuffled(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages = random_pages([f"h{n % 400}" for n in range(800)] + ["large"] * 200)
    docs = spark.createDataFrame(pages, PAGE_SCHEMA)
    shuffles = collect_all_shuffle_metrics(
        spark, lambda: keywords.host_signature_terms(docs)
    )
    assert sum(shuffle.rows for shuffle in shuffles) < 800 * 30 / 2
    assert_rows(keywords.host_signature_terms(docs), compute_expected_signatures(pages))


def test_large_hosts_are_split_out_and_block_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(keywords, "PAGES_PER_BLOCK", 50)
    pages = random_pages([f"h{n}" for n in range(600)] + ["large", None] * 200)
    small, large = keywords._split_by_host_size(
        spark.createDataFrame(pages, PAGE_SCHEMA)
    )
    assert rows(large.groupBy("host").count()) == [("large", 200)]
    assert max(size for _, size in rows(small.groupBy("block").count())) < 1.5 * 50


@pytest.mark.parametrize("together", [True, False])
def test_pages_colocated_by_host_are_aggregated_in_place(spark, together):
    host_expr = "id div 100" if together else "id % 100"
    docs = spark.range(10_000, numPartitions=4).selectExpr(
        "id AS doc_id", f"concat('//h', {host_expr}) AS url", "'aa' AS text"
    )
    _, large = keywords._split_by_host_size(docs)
    assert large.count() == (10_000 if together else 0)


@pytest.mark.parametrize(
    "hosts", [[*map(str, range(200)), *["", "h", None] * 20], [None], []]
)
def test_signatures_handle_null_empty_and_duplicate_pages(spark, as_if_large, hosts):
    pages = random_pages(hosts)
    if pages:
        pages += [
            *pages[::7],
            (None, None, "aa"),
            (None, "//0/", "aa"),
            (1, "//1/", None),
        ]
        pages += [(2, "//blank/", ""), (3, None, None)]
    actual = keywords.host_signature_terms(spark.createDataFrame(pages, PAGE_SCHEMA))
    assert_rows(actual, compute_expected_signatures(pages))
