import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from termtrail.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    make_docs_df,
    split_words,
)
from tests.support import assert_rows, rows, settings


def compute_expected_targets(
    sizes: dict, weights: dict, total: float, max_repeats: float
) -> dict:
    capped = set()
    while True:
        remaining_budget = total * sum(sizes.values()) - sum(
            max_repeats * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: (
                max_repeats * size
                if source in capped
                else remaining_budget * weights[source] / uncapped_weight
            )
            for source, size in sizes.items()
        }
        if not (
            over_cap := {
                s for s in sizes.keys() - capped if targets[s] > max_repeats * sizes[s]
            }
        ):
            return targets
        capped |= over_cap


@pytest.mark.parametrize("total", [0.02, 1.5, 3])
def test_sampled_source_sizes_approximate_redistributed_targets(spark, total):
    docs = make_edge_case_rows() + [
        (n, generate_text(n, 5 + n % 90), "aa", f"s{n % 7 // 3}") for n in range(900)
    ]
    sizes = Counter()
    for _, text, _, source in docs:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = compute_expected_targets(sizes, weights, total, 2)

    docs_df = make_docs_df(spark, docs)
    plan = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), total).collect()
    assert_rows([row[:4] for row in plan], docs)
    rows_by_source = defaultdict(list)
    for row in plan:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        sampling_rate = row.target / row.source_size if row.size else 0
        assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 2
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - targets[source]) <= max(
            row.size for row in source_rows
        )


def test_mix_matches_plan_regardless_of_partitioning(spark, as_if_large):
    docs_df = make_docs_df(
        spark, [(n // 2, "a b", None, "xyz"[n % 5 // 2]) for n in range(200)]
    )
    weights_df = spark.createDataFrame(
        [("x", 2.0), ("x", 1.0), ("y", 1.0)], ["source", "weight"]
    )
    plan = plan_mix(docs_df, weights_df, total=0.7).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        mix = rows(mix_sources(docs_df.repartition(7), weights_df, total=0.7))
    assert_rows(mix, [row[:4] for row in plan for _ in range(row.copies)])
    assert Counter(row[3] for row in mix) == {"x": 105, "y": 35}


def test_duplicate_rows_are_sampled_individually_and_seed_changes_sample(spark):
    docs_df = make_docs_df(
        spark,
        [(1, "same", None, "x")] * 100 + [(n, "a", None, "y") for n in range(100)],
    )
    weights_df = docs_df.select("source", F.lit(1).alias("weight"))
    first_sample, second_sample = (
        rows(mix_sources(docs_df, weights_df, total=0.3, seed=seed)) for seed in (1, 2)
    )
    assert Counter(row[3] for row in first_sample) == {"x": 30, "y": 30}
    assert first_sample != second_sample
