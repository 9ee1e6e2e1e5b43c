import zlib

import numpy as np
import pytest

from termtrail.llm import language_id, queries
from termtrail.llm.language_id import (
    drop_rejected,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    make_docs_df_from_texts,
    make_edge_case_rows,
    generate_text,
    make_docs_df,
)
from tests.support import assert_rows, load, rows

# The language "xx" is written in two scripts.
LABELS = {"aa": "xx", "cc": "xx", "bb": "yy"}
EXAMPLES = [
    (n, generate_text(n, 60, script), lang)
    for script, lang in LABELS.items()
    for n in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_docs_df(spark, EXAMPLES), centroids_per_language=2)


def test_each_script_of_a_language_gets_its_own_centroid(spark, model):
    docs = [
        (n, generate_text(500 + n, 300, script), lang)
        for script, lang in LABELS.items()
        for n in range(5)
    ]
    for row in identify_languages(make_docs_df(spark, docs), model).collect():
        assert row.lang_pred == row.lang and 0.9 < row.score <= 1 and not row.rejected


def test_rejects_outliers_but_keeps_short_texts(spark, model):
    outliers = [
        "the quick brown fox jumps over the lazy dog " * 5,
        "完全不同的文字",
        None,
        "",
        "12 ?",
    ]
    short_texts = [generate_text(600 + n, 3, "bb") for n in range(20)]
    docs_df = make_docs_df_from_texts(spark, outliers + short_texts)
    predictions = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions[1:]] == ["xx"] + ["und"] * 3 + [
        "yy"
    ] * 20
    assert [row.score for row in predictions[1:5]] == [0] * 4
    assert_rows(
        drop_rejected(docs_df, model).select("text"), [(text,) for text in short_texts]
    )


def test_model_depends_only_on_distinct_sampled_texts(spark):
    rekeyed_docs = [
        (-doc_id, text, lang) for doc_id, text, lang in reversed(EXAMPLES * 2)
    ]
    first_model, second_model = (
        train_language_model(make_docs_df(spark, docs), examples_per_language=5)
        for docs in (
            EXAMPLES,
            rekeyed_docs + [(1, "unlabelled", None), (2, "123", "zz")],
        )
    )
    assert first_model.languages == second_model.languages
    assert np.array_equal(first_model.centroids, second_model.centroids)
    assert first_model.idf.max() == pytest.approx(np.log(1 + 10) + 1)


def test_handles_edge_case_rows_and_empty_training_set(spark):
    docs_df = make_docs_df(spark, make_edge_case_rows())
    predictions = identify_languages(docs_df, train_language_model(docs_df)).collect()
    assert_rows([row[:4] for row in predictions], make_edge_case_rows())
    rows_with_letters = [
        row for row in predictions if any(map(str.isalpha, row.text or ""))
    ]
    assert {row.lang_pred for row in rows_with_letters} == {"aa", "bb", "cc"}
    untrained_model = train_language_model(docs_df.filter("lang IS NULL"))
    assert len(rows(drop_rejected(docs_df, untrained_model))) == len(rows_with_letters)


def test_ngram_counts_are_independent_of_slice_size(monkeypatch):
    expected = language_id._count_ngrams(generate_text(1, 500))
    monkeypatch.setattr(language_id, "SLICE_CHARS", 7)
    assert np.array_equal(language_id._count_ngrams(generate_text(1, 500)), expected)


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {doc.doc_id: doc.lang for doc in load(sample_dir, "documents")}
    predictions = queries.language_id(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.01
