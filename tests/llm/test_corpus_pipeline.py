from collections import Counter
from hashlib import sha256

import corpus_pipeline
from tests.llm.corpus import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import assert_rows


def test_each_stage_takes_effect_and_preserves_schema(spark, tmp_path):
    clean_docs = [
        (n, generate_text(n, 90, lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 20, 100)
    ]
    docs_to_drop = [
        (200, "完全不同的文字 " * 30, None, "web"),
        (201, clean_docs[0][1].replace(" ", ""), "aa", "web"),
        (202, apply_random_edits(clean_docs[1][1], 0, 1), "bb", "web"),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, make_edge_case_rows() + clean_docs + docs_to_drop)
    )
    expected_dtypes, retained_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == expected_dtypes
            and docs_df.filter("kept != 'kept'").isEmpty()
        )
        doc_counts = Counter((row.doc_id, row.text) for row in docs_df.collect())
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        retained_ids[name] = {row.doc_id for row in docs_df.collect()} & set(
            range(100, 300)
        )

    assert retained_ids["language_id"] == {*range(100, 140), 201, 202}
    assert retained_ids["exact_dedup"] == {*range(100, 140), 202}
    assert retained_ids["jaccard_join"] == set(range(100, 140))
    assert max(doc_counts.values()) == 2
    digests = [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in doc_counts.elements()
    ]
    assert_rows(docs_df.select("doc_id", "decoded_sha256"), digests)


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_docs_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "id_bytes",
    ]
    assert result_df.isEmpty()
