"""Contract tests for all operators: empty input, passthrough columns and executor loss."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from termtrail.llm import recipe
from termtrail.llm.exact_dedup import mark_exact_duplicates
from termtrail.llm.jaccard_join import mark_near_duplicates
from termtrail.llm.language_id import identify_languages, train_language_model
from termtrail.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from termtrail.llm.mixing import plan_mix, assign_cyclic_weights
from termtrail.llm.quality import apply_quality_rules
from termtrail.llm.suffix_dedup import remove_repeats
from termtrail.llm.surrogates import replace_personal_data
from tests.llm.corpus import make_edge_case_rows, make_docs_df, with_conflicting_columns
from tests.support import assert_rows, simulate_executor_loss, physical_plan

OPERATORS = {
    "mixing": lambda df: plan_mix(df, assign_cyclic_weights(df, (5, 2, 1))),
    "line_dedup": lambda df: apply_bitmaps(df, build_keep_bitmaps(df)),
    "quality": apply_quality_rules,
    "surrogates": lambda df: replace_personal_data(df, b""),
    "jaccard_join": mark_near_duplicates,
    "exact_dedup": mark_exact_duplicates,
    "byte_bpe": recipe.round_trip,
    "language_id": lambda df: identify_languages(df, train_language_model(df)),
    "suffix_dedup": remove_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_column_collisions_executor_loss_and_empty_input(
    spark, monkeypatch, name
):
    operator = OPERATORS[name]
    docs_df = make_docs_df(spark, make_edge_case_rows())
    baseline_df = operator(docs_df)
    expected = baseline_df.toArrow()
    plans = [physical_plan(baseline_df)]
    original_write = DataFrameWriter.parquet
    empty_df = operator(make_docs_df(spark, []))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.isEmpty()

    def write_with_executor_loss(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    conflicting_df = with_conflicting_columns(docs_df)
    actual = operator(conflicting_df).toArrow()
    assert_rows(actual.select(baseline_df.columns), expected)
    if name != "byte_bpe":
        passthrough_cols = set(conflicting_df.columns) - set(baseline_df.columns)
        assert sorted(actual.column_names) == sorted(
            [*baseline_df.columns, *passthrough_cols]
        )
        assert all(
            actual[column].unique().to_pylist() == [column]
            for column in passthrough_cols
        )
    if name in ("mixing", "surrogates", "exact_dedup"):
        assert not re.search("Python|Arrow|Pandas", "".join(plans))
    assert not re.search("Cartesian|NestedLoop", "".join(plans))


def test_handles_string_ids_and_invalid_utf8(spark):
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    text = F.concat(
        F.lit(b"one two three four five \xff").cast("string"), F.col("id") % 2
    )
    docs_df = spark.range(4).select(
        F.concat(F.lit("d"), "id").alias("doc_id"), text.alias("text")
    )
    expected = [("d0", 0), ("d1", 0), ("d2", 1), ("d3", 1)]
    assert_rows(
        OPERATORS["line_dedup"](docs_df).select("doc_id", "n_dropped"), expected
    )
    assert recipe.round_trip(docs_df).select("ids_sha256").distinct().count() == 2
