"""Tests that the pruned similarity joins match a brute-force all-pairs comparison."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from termtrail.operators import similarity, spelling
from tests import brute_force
from tests.support import collect_all_shuffle_metrics, assert_rows, rows


def random_clicks(seed: int) -> list[tuple[str, str]]:
    """Generate (owner, item) clicks skewed on both keys, with many duplicate item sets."""
    rng = random.Random(seed)
    items = [f"i{n}" for n in range(40)]
    weights = [1 / (n + 1) ** 1.3 for n in range(40)]
    sizes = rng.choices([1, 2, 3, 4, 8, 60], [2, 8, 8, 4, 3, 1], k=160)
    return [
        (f"o{n}", item)
        for n, size in enumerate(sizes)
        for item in rng.choices(items, weights, k=size)
    ]


@pytest.fixture
def meetings(monkeypatch) -> list[int]:
    """Record the number of rows each candidate join produces before filtering."""
    counts, original_join = [], similarity._meetings

    def join_and_count(left, right):
        counts.append(original_join(left, right).count())
        return original_join(left, right)

    monkeypatch.setattr(similarity, "_meetings", join_and_count)
    return counts


@pytest.mark.parametrize(
    "min_shared, min_jaccard, crowded_reach",
    [(3, Fraction(1, 5), 30), (1, Fraction(2, 3), 30), (2, Fraction(1, 5), 8)],
)
def test_similar_hosts(
    spark, as_if_large, monkeypatch, min_shared, min_jaccard, crowded_reach
):
    monkeypatch.setattr(similarity, "MAX_PAIRED_ITEMS", 4)
    counts = Counter(random_clicks(min_shared))
    query_sets = {
        host: set(queries) for host, queries in brute_force.nest_counts(counts).items()
    }
    expected = [
        (a, b, shared, shared / len(query_sets[a] | query_sets[b]))
        for a, b in itertools.combinations(sorted(query_sets), 2)
        if (shared := len(query_sets[a] & query_sets[b])) >= min_shared
        and shared >= min_jaccard * len(query_sets[a] | query_sets[b])
    ]
    links = spark.createDataFrame(
        [(*pair, 1) for pair in counts], ["host", "query", "clicks"]
    )
    assert_rows(
        similarity.find_similar_hosts(links, min_shared, min_jaccard, crowded_reach),
        expected,
    )


@pytest.mark.parametrize(
    "crowded_reach, min_shared", [(0, 2), (25, 2), (12, 3), (1000, 2)]
)
def test_related_queries(spark, monkeypatch, crowded_reach, min_shared):
    monkeypatch.setattr(similarity, "SEED_PARTNERS", 6)
    clicks = random_clicks(crowded_reach)
    vectors = brute_force.nest_counts(Counter(clicks))
    expected = []
    for query, vec in vectors.items():
        candidates = [
            (
                other,
                len(shared),
                dot / (math.hypot(*vec.values()) * math.hypot(*other_vec.values())),
            )
            for other, other_vec in vectors.items()
            if other != query
            and len(shared := vec.keys() & other_vec.keys()) >= min_shared
            for dot in [sum(vec[url] * other_vec[url] for url in shared)]
        ]
        candidates.sort(key=lambda candidate: (-round(candidate[2], 9), candidate[0]))
        expected += [
            (query, rank, *candidate)
            for rank, candidate in enumerate(candidates[:3], 1)
        ]
    clicks_df = spark.createDataFrame(clicks, ["query", "url"])
    assert_rows(
        similarity.find_related_queries(clicks_df, 3, min_shared, crowded_reach),
        expected,
    )


def test_pairs_are_shuffled_without_query_or_url_strings(spark):
    clicks = [(f"q{query}", f"u{url}") for query in range(40) for url in range(4)]
    clicks_df = spark.createDataFrame(clicks, ["query", "url"])
    shuffles = collect_all_shuffle_metrics(
        spark, lambda: similarity.find_related_queries(clicks_df)
    )
    assert max(shuffle.rows for shuffle in shuffles) >= math.comb(40, 2)
    assert (
        max(shuffle.rows for shuffle in shuffles if "string" in shuffle.schema)
        <= 40 * 5
    )


@pytest.mark.parametrize("crowded_reach", [0, 100])
def test_ties_break_by_byte_order_and_incomplete_clicks_are_ignored(
    spark, as_if_large, crowded_reach
):
    queries = ["B", "a", "a ", "é", "\uffee", "𐐨"]
    clicks = [(query, url) for query in reversed(queries) for url in "xyy"]
    clicks += [(blank, url) for blank in (None, "") for url in "xyy"] + [
        ("a", None),
        ("a", ""),
    ]
    expected = [
        (query, rank, other, 2, 1.0)
        for query in queries
        for rank, other in enumerate(
            [other for other in queries if other != query][:4], 1
        )
    ]
    clicks_df = spark.createDataFrame(clicks, ["query", "url"])
    assert_rows(
        similarity.find_related_queries(clicks_df, 4, crowded_reach=crowded_reach),
        expected,
    )


def test_related_queries_on_empty_input(spark):
    actual = similarity.find_related_queries(
        spark.createDataFrame([], "query string, url string")
    )
    assert actual.columns == ["query", "rank", "related", "shared_urls", "cosine"]
    assert rows(actual) == []


def test_host_pairs_sharing_only_one_popular_query_are_pruned(spark, meetings):
    rng = random.Random(0)
    incidence = np.zeros((5000, 200), np.float32)
    for host in range(5000):
        incidence[host, rng.sample(range(200), 4)] = 1
    shared = np.triu(incidence @ incidence.T, 1)
    expected = [
        (f"{a:04d}", f"{b:04d}", int(shared[a, b])) for a, b in np.argwhere(shared >= 3)
    ]
    links = [(f"{host:04d}", str(query), 1) for host, query in np.argwhere(incidence)]
    actual = similarity.find_similar_hosts(
        spark.createDataFrame(links, ["host", "query", "clicks"])
    )
    assert_rows(actual.drop("jaccard"), expected)
    assert sum(meetings) < np.count_nonzero(shared) / 20


def test_distinct_vectors_over_two_urls_join_only_with_neighbours(spark, meetings):
    join_counts = []
    for size in (1000, 2000):
        pairs = random.Random(size).sample(
            list(itertools.product(range(1, 70), repeat=2)), size
        )
        counts = [
            (f"{n:04d}", str(url), pairs[n][url]) for n in range(size) for url in (0, 1)
        ]
        clicks = spark.createDataFrame(counts, ["query", "url", "n"]).selectExpr(
            "query", "url", "explode(sequence(1, n))"
        )
        unit_vecs = pairs / np.linalg.norm(pairs, axis=1, keepdims=True)
        nearest = np.argsort(
            -(unit_vecs @ unit_vecs.T - 2 * np.eye(size)).round(9), kind="stable"
        )
        expected = [
            (f"{n:04d}", r + 1, f"{nearest[n, r]:04d}")
            for n in range(size)
            for r in range(5)
        ]
        assert_rows(
            similarity.find_related_queries(clicks).select("query", "rank", "related"),
            expected,
        )
        join_counts.append(sum(meetings) - sum(join_counts))
    assert join_counts[1] <= 2.5 * join_counts[0] and join_counts[1] < 2000**2 / 10


def test_identical_click_vectors_avoid_all_pairs_join(spark):
    clicks = spark.range(200_000).selectExpr(
        "string(100000 + id div 2) AS query", "string(id % 2) AS url"
    )
    related = similarity.find_related_queries(clicks, k=2).groupBy("related").count()
    assert rows(related) == [("100000", 99_999), ("100001", 99_999), ("100002", 2)]


def test_queries_shared_by_all_hosts_produce_no_pairs(spark):
    links = spark.range(300_000).selectExpr(
        "string(id div 3) AS host",
        "string(if(id % 3 = 0, id, -(id % 3))) AS query",
        "1 AS clicks",
    )
    assert rows(similarity.find_similar_hosts(links)) == []


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("max_pieces", [3, spelling.MAX_PIECES])
def test_nearest_words(spark, monkeypatch, max_pieces):
    monkeypatch.setattr(spelling, "MAX_PIECES", max_pieces)
    rng = random.Random(3)
    words = sorted(
        {"".join(rng.choices("aя𐐨", k=rng.randint(1, 8))) for _ in range(900)}
    )
    known = {word: rng.randint(1, 3) for word in words[::4]}
    unknown = words[1::2]
    expected = [
        (word, *brute_force.top_entry(candidates))
        for word in unknown
        if (
            candidates := {
                other: n for other, n in known.items() if one_edit_apart(word, other)
            }
        )
    ]
    actual = spelling.find_nearest_words(
        spark.createDataFrame([(word,) for word in unknown], ["term"]),
        spark.createDataFrame(known.items(), ["term", "doc_freq"]),
    )
    assert_rows(actual, expected)
