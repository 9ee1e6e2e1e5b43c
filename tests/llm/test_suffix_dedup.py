import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termtrail.llm import suffix_dedup
from termtrail.llm.suffix_dedup import find_repeated_suffixes, remove_repeats
from tests.llm.corpus import (
    apply_random_edits,
    make_docs_df_from_texts,
    make_edge_case_rows,
    generate_text,
    make_docs_df,
)
from tests.support import assert_rows, rows


def brute_force(docs: list[tuple], window: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in docs]
    counts = Counter(
        data[n : n + window] for data in texts for n in range(len(data) - window + 1)
    )
    results = []
    for row, data in zip(docs, texts):
        duplicate_mask = bytearray(len(data))
        for n in range(len(data) - window + 1):
            if counts[data[n : n + window]] > 1:
                duplicate_mask[n : n + window] = b"x" * window
        spans = [
            dict(start=span.start(), end=span.end())
            for span in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                row[0],
                spans,
                bytes(
                    b
                    for b, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


@pytest.mark.parametrize(
    "window, bucket_runs", [(200, 1024), (200, 2), (21, 3), (1, 1)]
)
def test_remove_repeats_matches_brute_force(
    spark, monkeypatch, request, window, bucket_runs
):
    if bucket_runs == 2:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKET_RUNS", bucket_runs)
    monkeypatch.setattr(suffix_dedup, "SLICE_SUFFIXES", 1000)
    monkeypatch.setattr(suffix_dedup, "SORT_RUNS", 5)
    rng = random.Random(window)
    passage = generate_text(7, 90, "cc")
    texts = [
        generate_text(50 + n, rng.randrange(60))
        + apply_random_edits(passage, n, n % 3)[
            rng.randrange(200) : rng.randrange(250, 600)
        ]
        + generate_text(90 + n, rng.randrange(60))
        for n in range(40)
    ]
    periodic_texts = [
        "z" * window,
        "y" * (window + 1),
        (generate_text(8, 9) * 9)[: window + 70],
    ]
    docs = make_edge_case_rows() + list(enumerate(texts + periodic_texts, 100))
    deduplicated_df = remove_repeats(make_docs_df(spark, docs), window)
    assert_rows(
        deduplicated_df.select("doc_id", "spans", "kept_bytes"),
        brute_force(docs, window),
    )


def test_matches_stay_within_documents_and_split_characters_are_replaced(spark):
    docs_df = make_docs_df_from_texts(
        spark, ["..abc", "def,,", "abcdef", "wxyzé!", "wxyzè?", None]
    )
    texts = [
        text for _, text in rows(remove_repeats(docs_df, 4).select("doc_id", "text"))
    ]
    assert texts == ["..abc", "def,,", "abcdef", "\ufffd!", "\ufffd?", None]


@settings(deadline=None, database=None)
@given(st.text("ab\0", min_size=20, max_size=200), st.integers(1, 20))
def test_radix_sort_finds_exactly_the_repeated_windows(text, window):
    suffixes = np.arange(len(text) - window + 1)
    counts = Counter(text[n : n + window] for n in suffixes)
    expected = [n for n in suffixes if counts[text[n : n + window]] > 1]
    assert (
        sorted(find_repeated_suffixes(text.encode(), suffixes, suffixes * 0, window))
        == expected
    )
