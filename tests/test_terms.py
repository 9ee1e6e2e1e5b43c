import gzip
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termtrail.functions import compression
from termtrail.operators import terms
from tests import brute_force
from tests.support import assert_rows, compress_text, rows

TEXTS = [
    "The cat and the CAT.",
    "cat-dog 42dog x_y don't",
    "Привет, МИР! мир",
    "",
    "123 ... 456",
    "The cat and the CAT.",
    "Straße STRASSE café 中文",
    None,
]
text_lists = st.lists(
    st.none() | st.text("aAbΣσΟİıßǅʰ𐐀中 .'7́\0\n", max_size=20), max_size=30
)


def make_docs_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_document_frequency_counts_documents_not_occurrences(spark):
    single_doc_terms = "dog x y don t привет мир straße strasse café 中文".split()
    expected = {"cat": 3, "and": 2, "the": 2} | dict.fromkeys(single_doc_terms, 1)
    assert_rows(terms.document_frequency(make_docs_df(spark, TEXTS)), expected.items())


def test_tokens_are_lowercased_after_matching(spark):
    docs_df = make_docs_df(spark, ["İstanbul", "ΟΔΟΣ.Α Σ", "cafés", "𐐀x"])
    assert rows(terms.tokenize(docs_df)) == [
        (0, 0, "i̇stanbul"),
        (1, 0, "οδος"),
        (1, 1, "α"),
        (1, 2, "σ"),
        (2, 0, "cafe"),
        (2, 1, "s"),
        (3, 0, "𐐨x"),
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(text_lists)
def test_term_operators_match_python_reference(spark, texts):
    docs_df = make_docs_df(spark, texts)
    doc_tokens = list(enumerate(map(brute_force.terms, texts)))
    assert_rows(
        terms.tokenize(docs_df),
        [(n, *token) for n, tokens in doc_tokens for token in enumerate(tokens)],
    )
    assert_rows(
        terms.distinct_terms(docs_df),
        [(n, term) for n, tokens in doc_tokens for term in set(tokens)],
    )
    assert_rows(
        terms.term_counts(docs_df),
        [
            (n, term, tf, len(tokens))
            for n, tokens in doc_tokens
            for term, tf in Counter(tokens).items()
        ],
    )


def test_term_counts_does_not_truncate_long_documents(spark):
    words = [
        "".join(chr(ord("a") + int(digit)) for digit in str(n)) for n in range(100_000)
    ]
    counts_df = terms.term_counts(make_docs_df(spark, [" ".join(words * 2)]))
    assert rows(counts_df.groupBy("tf", "doc_length").count()) == [
        (2, 200_000, 100_000)
    ]


@pytest.mark.parametrize("cuts", [(0, 8), (0, 1, 8), (0, 3, 3, 6, 8)])
def test_merged_partial_frequencies_match_full_corpus(spark, cuts):
    split_dfs = [
        make_docs_df(spark, TEXTS[start:end]) for start, end in zip(cuts, cuts[1:])
    ]
    merged_df = terms.merge_frequencies(*map(terms.document_frequency, split_dfs))
    assert_rows(merged_df, brute_force.count_doc_frequencies(TEXTS).items())


def test_merge_frequencies_requires_at_least_one_input():
    with pytest.raises(ValueError, match="at least one"):
        terms.merge_frequencies()


def test_content_key_depends_only_on_the_text(spark):
    keyed_df = terms.with_content_key(make_docs_df(spark, ["a", "a", "", None]))
    assert rows(keyed_df.drop("text")) == [
        (0, 0x0CC175B9C0F1B6A),
        (1, 0x0CC175B9C0F1B6A),
        (2, 0xD41D8CD98F00B20),
        (3, None),
    ]


@pytest.mark.parametrize("batch_chars", [2, compression.BATCH_CHARS])
def test_corrupt_and_incomplete_payloads_are_flagged(spark, monkeypatch, batch_chars):
    monkeypatch.setattr(compression, "BATCH_CHARS", batch_chars)
    # The corrupt and incomplete payloads are synthetic test data.
    valid_payload = compress_text("b c")
    cases = [
        (valid_payload, "b c", None),
        (valid_payload + b"padding", "b c", None),
        (compress_text(""), "", None),
        (zlib.compress(b"a\xffb\xe2\x82"), "a�b�", None),
        (b"\0\1\2\3", "", "corrupt"),
        (gzip.compress(b"b c"), "", "corrupt"),
        (valid_payload[:-1] + b"\0", "", "corrupt"),
        (valid_payload[:-4], "b c", "incomplete"),
        (b"", "", "incomplete"),
        (None, None, None),
    ]
    payloads_df = spark.createDataFrame(
        [(case_id, case[0]) for case_id, case in enumerate(cases)],
        "id long, payload binary",
    )
    expected = [
        (case_id, text, error) for case_id, (_, text, error) in enumerate(cases)
    ]
    assert_rows(terms.inflate_documents(payloads_df), expected)
