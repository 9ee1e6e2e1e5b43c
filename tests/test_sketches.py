"""Tests that each sketch estimate stays within its documented error bound."""

from collections import Counter, defaultdict
from datetime import timedelta

from termtrail.operators import sketches
from termtrail.plans import estimates
from tests import brute_force
from tests.support import assert_rows, load, rows


def assert_distinct_counts(estimated: dict, exact_sets: dict) -> None:
    assert estimated.keys() == exact_sets.keys()
    for key, members in exact_sets.items():
        assert abs(estimated[key] - len(members)) <= max(1, 0.05 * len(members)), key


def assert_best_queries(result, counts: Counter) -> None:
    host_counts = brute_force.nest_counts(counts)
    actual = rows(result)
    assert sorted(row[0] for row in actual) == sorted(host_counts)
    for host, query, clicks, host_clicks in actual:
        assert host_clicks == sum(host_counts[host].values())
        assert (
            max(host_counts[host].values()) - host_counts[host][query]
            <= host_clicks / 100
        )
        assert abs(clicks - host_counts[host][query]) <= host_clicks / 100


def test_best_query(spark, data_dir):
    counts = brute_force.click_counts(load(data_dir, "search_clicks"))
    assert_best_queries(estimates.approx_best_query(spark, data_dir), counts)


def test_best_query_when_query_cardinality_exceeds_sketch_capacity(spark, as_if_large):
    clicks = spark.range(90_000).selectExpr(
        "stack(3, 'flat', string(id), 'level', string(id % 900), "
        "'peaked', if(id % 40 = 0, '', string(id))) AS (host, query)"
    )
    assert_best_queries(sketches.approx_best_query(clicks), Counter(rows(clicks)))


def assert_frequent_terms(result, texts: list[str]) -> None:
    exact = brute_force.count_doc_frequencies(texts)
    actual = dict(rows(result))
    assert actual.keys() >= {term for term in exact if exact[term] >= 0.02 * len(texts)}
    for term, estimate in actual.items():
        assert exact[term] >= 0.01 * len(texts)
        assert 0 <= exact[term] - estimate <= 0.01 * len(texts)


def test_frequent_terms(spark, data_dir):
    texts = [doc.text for doc in load(data_dir, "web_docs") if doc.text is not None]
    assert_frequent_terms(estimates.approx_frequent_terms(spark, data_dir), texts)


def test_finds_frequent_term_that_is_rare_in_most_batches(spark):
    docs = spark.range(0, 8000, 1, 8).selectExpr(
        "if(id < 97 OR id % 1000 < 9, 'uneven', if(id % 1000 > 990, 'thin', '')) AS text"
    )
    assert_frequent_terms(
        sketches.approx_frequent_terms(docs), [row[0] for row in rows(docs)]
    )


def test_document_frequency(spark, data_dir):
    exact = brute_force.count_doc_frequencies(
        doc.text for doc in load(data_dir, "web_docs")
    )
    query_terms = brute_force.count_doc_frequencies(
        row.query for row in load(data_dir, "tracked_queries")
    )
    actual = rows(estimates.approx_document_frequency(spark, data_dir))
    errors = [estimate - exact[term] for term, estimate in actual]
    assert sorted(term for term, _ in actual) == sorted(query_terms)
    assert min(errors) >= 0
    assert sum(error <= 0.00002 * exact.total() for error in errors) >= 0.98 * len(
        errors
    )


def test_frequency_sketches_are_bounded_and_merge_exactly(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/web_docs.parquet")
    sketch = sketches.FrequencySketch(error=0.1)
    partials = (
        sketch.summarize(docs.filter(cond))
        for cond in ("doc_id < 200", "doc_id >= 200")
    )
    full_summary = rows(sketch.summarize(docs))
    assert len(full_summary) <= 5 * 28
    assert_rows(sketch.merge(*partials), full_summary)


def test_host_vocabulary(spark, data_dir):
    vocabularies = defaultdict(set)
    doc_counts = Counter()
    for doc in load(data_dir, "web_docs"):
        for key in [None] if doc.url is None else [None, brute_force.host(doc.url)]:
            vocabularies[key].update(brute_force.terms(doc.text))
            doc_counts[key] += 1
    actual = rows(estimates.approx_host_vocabulary(spark, data_dir))
    assert_rows([row[:2] for row in actual], doc_counts.items())
    assert_distinct_counts({host: terms for host, _, terms in actual}, vocabularies)


def test_weekly_distinct_queries(spark, data_dir):
    weekly_queries = defaultdict(list)
    for click in brute_force.filter_complete_clicks(load(data_dir, "search_clicks")):
        if click.clicked_at:
            week_start = click.clicked_at.date() - timedelta(click.clicked_at.weekday())
            weekly_queries[brute_force.host(click.url), week_start].append(click.query)
    actual = rows(estimates.approx_weekly_distinct_queries(spark, data_dir))
    assert_rows(
        [row[:3] for row in actual],
        [(*key, len(weekly_queries[key])) for key in weekly_queries],
    )
    distinct = {key: set(queries) for key, queries in weekly_queries.items()}
    assert_distinct_counts({row[:2]: row[3] for row in actual}, distinct)


def test_record_size_quantiles(spark, data_dir):
    daily_sizes = defaultdict(list)
    for file in load(data_dir, "archive_files"):
        if file.path.endswith(".idx"):
            daily_sizes[file.landed_at.date()] += brute_force.record_lengths(
                file.content
            )
    actual = rows(estimates.approx_record_size_quantiles(spark, data_dir))
    expected = [
        (day, p, len(sizes))
        for day, sizes in daily_sizes.items()
        if sizes
        for p in (50, 90, 99)
    ]
    assert_rows([row[:3] for row in actual], expected)
    for day, percent, records, n_bytes in actual:
        assert n_bytes in daily_sizes[day]
        assert (
            100 * sum(size <= n_bytes for size in daily_sizes[day])
            >= (percent - 0.5) * records
        )
        assert (
            100 * sum(size < n_bytes for size in daily_sizes[day])
            <= (percent + 0.5) * records
        )
