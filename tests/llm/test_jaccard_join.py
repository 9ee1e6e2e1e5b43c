import itertools
import random

import pytest
from pyspark.sql import functions as F

from termtrail.llm import jaccard_join
from termtrail.llm.jaccard_join import (
    choose_prefix_boundary,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.llm.corpus import (
    ascii_lower,
    apply_random_edits,
    id_order,
    make_edge_case_rows,
    generate_text,
    make_docs_df,
    split_words,
)
from tests.support import assert_rows, rows


def brute_force(docs: list[tuple], width: int, percent: int) -> list[tuple]:
    shingle_sets = []
    for _, text, *_ in docs:
        words = split_words(ascii_lower(text or ""))
        starts = range(min(len(words), max(len(words) - width + 1, 1)))
        shingle_sets.append({tuple(words[n : n + width]) for n in starts})
    components = [{n} for n in range(len(docs))]
    degrees = [0] * len(docs)
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    return [
        (
            row[0],
            len(shingle_sets[n]),
            min((docs[m][0] for m in components[n]), key=id_order),
            degrees[n],
        )
        for n, row in enumerate(docs)
    ]


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate near-duplicates, transitive chains, nested texts and shared passages.

    Similarities vary so that many pairs fall close to any threshold.
    """
    rng, texts = random.Random(seed), []
    for cluster_id in range(8):
        text = generate_text(100 + cluster_id, rng.choice([9, 14, 30, 70, 150]))
        for n in range(rng.randint(4, 30)):
            words = apply_random_edits(
                text, rng.randrange(50), rng.choice([0, 0, 1, 2])
            ).split(" ")
            texts.append(
                " ".join(
                    words[rng.randrange(4) :] + [generate_text(n, rng.randrange(6))]
                )
            )
            text = texts[-1] if cluster_id % 2 else text
    return texts


@pytest.mark.parametrize(
    "width, percent, boundary",
    [(5, 80, None), (5, 80, 0), (5, 80, 6), (2, 51, 1000), (1, 100, 3)],
)
def test_matches_brute_force_at_any_prefix_boundary(
    spark, monkeypatch, request, width, percent, boundary
):
    if boundary is None:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    monkeypatch.setattr(jaccard_join, "TILE_COLUMNS", 16)
    monkeypatch.setattr(jaccard_join, "CORE_FAMILY_SETS", 1000 if boundary == 0 else 2)
    docs = make_edge_case_rows() + list(
        enumerate(generate_overlapping_texts(boundary or 1), 100)
    )
    marked_df = mark_near_duplicates(
        make_docs_df(spark, docs), width, percent, boundary
    )
    assert_rows(
        marked_df.drop("text", "lang", "source"), brute_force(docs, width, percent)
    )


def test_keeps_one_row_per_connected_component(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CORE_FAMILY_SETS", 2)
    docs = list(enumerate(generate_overlapping_texts(7)))
    expected = [
        (doc_id,)
        for doc_id, _, component_id, _ in brute_force(docs, 5, 80)
        if doc_id == component_id
    ]
    assert_rows(
        drop_near_duplicates(make_docs_df(spark, docs)).select("doc_id"), expected
    )


def test_dense_near_duplicate_cluster_skips_tile_verification(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_verify_tile", None)
    docs = [(n, apply_random_edits(generate_text(1, 400), n, 2)) for n in range(2000)]
    marked_df = mark_near_duplicates(make_docs_df(spark, docs))
    assert rows(marked_df.groupBy("component_id", "n_links").count()) == [
        (0, 1999, 2000)
    ]


def test_threshold_is_inclusive_and_deduplication_is_transitive(spark):
    words = "a b c d e f g h i j".split()
    docs = [(20 - length, " ".join(words[:length])) for length in (7, 8, 9, 10, 10)]
    deduplicated_df = drop_near_duplicates(
        make_docs_df(spark, docs + [(1, ""), (2, ""), (3, None)])
    )
    assert sorted(row[0] for row in rows(deduplicated_df)) == [1, 2, 3, 10, 13]


def test_shared_passage_does_not_cause_candidate_pair_explosion(spark):
    passages = F.lit([generate_text(1, 40), generate_text(2, 12)])
    text = F.concat_ws(" ", F.get(passages, (F.col("id") % 2).cast("int")), "id", "id")
    docs_df = spark.range(40_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    component_counts_df = (
        mark_near_duplicates(docs_df)
        .groupBy("n_links")
        .agg(F.count_distinct("component_id"))
    )
    assert rows(component_counts_df) == [(0, 20_000), (19_999, 1)]


def test_prefix_boundary_is_chosen_by_cost(spark):
    def compute_boundary(n_shared: int) -> int:
        short_sets = [
            (n, n, 3, [-n - 1, 0 if n < n_shared else 10**6 + n, -n - 999])
            for n in range(200)
        ]
        long_sets = [
            (n, n, 100, [0, *range(100 * n, 100 * n + 99)]) for n in range(200, 203)
        ]
        columns = ["set", "block", "length", "prefix"]
        return choose_prefix_boundary(
            spark.createDataFrame(short_sets + long_sets, columns)
        )

    assert (compute_boundary(n_shared=200), compute_boundary(n_shared=2)) == (3, 0)


def test_rejects_threshold_too_low_for_prefix_filtering(spark):
    with pytest.raises(ValueError, match="above 50"):
        mark_near_duplicates(make_docs_df(spark, []), percent=50)
