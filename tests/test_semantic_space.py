"""Tests that a semantic space too large to broadcast is joined without shuffling text entries."""

import random
from itertools import product

from termtrail.learning import semantic_space
from termtrail.operators import joins
from tests.support import assert_rows, rows, settings, collect_shuffle_metrics


def test_matrix_products_with_large_space_avoid_shuffling_entries(spark, monkeypatch):
    rng = random.Random(0)
    words = list(map("".join, product("abcdefgh", repeat=2)))
    texts = [(n, " ".join(rng.sample(words, 40))) for n in range(500)]
    entries = semantic_space.build_text_term_entries(
        spark.createDataFrame(texts, ["text_id", "text"])
    )
    space = semantic_space.fit_space(entries, 4, passes=0)

    def compute_term_sums():
        text_vectors = semantic_space.compute_text_vectors(entries, space, 4)
        term_vectors = semantic_space.compute_term_vectors(
            entries, text_vectors, "term", 4
        )
        return term_vectors.selectExpr("term", "texts", "posexplode(vector)")

    expected = rows(compute_term_sums())
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = compute_term_sums()
        assert (
            sum(shuffle.rows for shuffle in collect_shuffle_metrics(actual))
            < 500 * 40 / 5
        )
    assert_rows(actual, expected)
