"""Physical plan tests for scans, shuffles and Python execution, which results alone can't verify."""

import re

import pytest
from pyspark.sql import functions as F

from termtrail.cli import REPORTS
from termtrail.operators import keywords, search, terms, vocabulary
from termtrail.operators.joins import partition_by_block
from termtrail.sources.archives import read_indexed_documents
from termtrail.sources.tables import read_table
from termtrail.storage.scratch import partitioned_checkpoint
from tests.support import physical_plan, settings, write_archive


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (?:hash|range)partitioning", plan))


@pytest.mark.parametrize(
    "operator, expected",
    [
        (terms.tokenize, 0),
        (terms.distinct_terms, 0),
        (terms.term_counts, 0),
        (terms.document_frequency, 1),
        (vocabulary.term_statistics, 1),
    ],
)
def test_texts_are_tokenized_once_in_the_jvm(spark, sample_dir, operator, expected):
    plan = physical_plan(operator(read_table(spark, sample_dir, "web_docs")))
    assert count_shuffles(plan) == expected
    assert plan.count("regexp_") == 1
    assert not re.search("Python|Arrow", plan)


def test_best_query_prunes_columns_and_applies_group_limit_before_shuffle(
    spark, sample_dir
):
    plan = physical_plan(REPORTS["best_query_min_clicks"](spark, sample_dir))
    assert "ReadSchema: struct<query:string,url:string>" in plan
    assert "PushedFilters: [IsNotNull(" in plan
    assert re.search(r"WindowGroupLimit.*Partial", plan)
    assert plan.count("regexp_extract") == 1


@pytest.mark.parametrize(
    "operator", [search.bm25_top_documents, search.count_matching_documents]
)
def test_documents_are_scored_in_the_jvm_without_doc_id_shuffle(
    spark, sample_dir, operator
):
    tables = (
        read_table(spark, sample_dir, name) for name in ("web_docs", "tracked_queries")
    )
    assert not re.search(
        r"Exchange \w+\(.*doc_id|Python|Arrow", physical_plan(operator(*tables))
    )


def test_keywords_derive_corpus_size_without_an_extra_scan(spark, sample_dir):
    plan = physical_plan(
        keywords.tfidf_keywords(read_table(spark, sample_dir, "web_docs"))
    )
    assert plan.count("FileScan") == 1


def test_partitioned_checkpoint_is_grouped_without_shuffle(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "true"}):
        checkpointed = partitioned_checkpoint(
            partition_by_block(spark.range(9), F.col("id").cast("int") % 3, 3)
        )
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        assert "Exchange" not in physical_plan(checkpointed.groupBy("block").count())


def test_archive_documents_are_not_auto_broadcast(spark, tmp_path):
    write_archive(tmp_path / "x", ["a"])
    docs = read_indexed_documents(spark, str(tmp_path))
    assert "Broadcast" not in physical_plan(docs.join(docs, "text", "left_semi"))


@pytest.mark.parametrize(
    "name",
    [
        "best_query_mode_diff",
        "best_query_normalized",
        "best_query_per_page",
        "host_rivals",
        "host_traffic_profile",
        "query_head_tail",
        "rolling_best_query",
        "site_section_rollup",
        "top_queries_per_host",
        "trending_queries",
    ],
)
def test_click_table_is_scanned_once(spark, sample_dir, monkeypatch, name):
    clicks = read_table(spark, sample_dir, "search_clicks")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_clicks = clicks.mapInArrow(count_rows, clicks.schema)
    monkeypatch.setattr(
        "termtrail.sources.tables.read_table", lambda *_: instrumented_clicks
    )
    REPORTS[name](spark, sample_dir).toArrow()
    assert rows_read.value == clicks.count()
