"""Tests that posting lists are split into the correct blocks and shuffled only once."""

import random
from collections import Counter, defaultdict

import pytest

from termtrail.operators import search
from tests.support import collect_all_shuffle_metrics, assert_rows

SCHEMA = "doc_id long, text string"


def random_docs(ids: list[int | None]) -> list[tuple[int | None, str]]:
    """Generate documents in random ID order, with one term common to all and a few rarer ones."""
    rng = random.Random(0)
    words = "abcdefghijklmnopqrstuvwxyz"
    weights = [1 / n**2 for n in range(1, len(words) + 1)]
    return [
        (doc_id, " ".join(["all", *rng.choices(words, weights, k=6)]))
        for doc_id in rng.sample(ids, len(ids))
    ]


def compute_expected_blocks(docs: list[tuple], size: int) -> list[tuple]:
    postings_by_term, blocks = defaultdict(list), []
    for doc_id, text in docs:
        for term, tf in Counter((text or "").split()).items():
            postings_by_term[term].append((doc_id, tf))
    for term, postings in postings_by_term.items():
        postings.sort(key=lambda posting: (posting[0] is not None, *posting))
        for block_index, start in enumerate(range(0, len(postings), size)):
            blocks.append(
                (term, block_index, *map(list, zip(*postings[start : start + size])))
            )
    return blocks


@pytest.mark.parametrize(
    "docs",
    [
        random_docs([-(2**63), -5, *range(60), *range(2**62, 2**62 + 40), 2**63 - 1]),
        [
            *random_docs([None, None, *range(30), *range(30), *[7] * 40]),
            (31, None),
            (32, ""),
        ],
        [(None, "a b a")],
        [(1, None)],
        [],
    ],
    ids=["uneven ids", "null and repeated ids", "no id", "no text", "no rows"],
)
def test_blocks_match_globally_sorted_posting_lists(spark, as_if_large, docs):
    assert_rows(
        search.build_posting_blocks(spark.createDataFrame(docs, SCHEMA), 4),
        compute_expected_blocks(docs, 4),
    )


def test_postings_are_shuffled_once_and_shard_count_scales_with_corpus_size(
    spark, as_if_large
):
    docs = spark.createDataFrame(random_docs([n**3 for n in range(400)]), SCHEMA)
    shuffles = collect_all_shuffle_metrics(
        spark, lambda: search.build_posting_blocks(docs)
    )
    assert (
        sum(
            "array" in shuffle.schema or "binary" in shuffle.schema
            for shuffle in shuffles
        )
        == 1
    )
    (text_shuffle,) = [shuffle for shuffle in shuffles if "text" in shuffle.schema]
    assert text_shuffle.partitions >= 400 / search.DOCS_PER_SHARD
    shard_sizes = (
        search._partition_by_doc_id_range(docs).groupBy("block").count().collect()
    )
    assert max(size for _, size in shard_sizes) <= search.DOCS_PER_SHARD
