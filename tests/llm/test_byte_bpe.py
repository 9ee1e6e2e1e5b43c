import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termtrail.llm import byte_bpe, recipe
from termtrail.llm.byte_bpe import Vocabulary, decode, encode, encode_word
from tests import support
from tests.llm.corpus import make_docs_df_from_texts, make_edge_case_rows, make_docs_df
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(recipe.VOCABULARY_FILE)


def make_encoder(vocabulary: Vocabulary, pattern: str) -> tiktoken.Encoding:
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def one_word_encoder(vocabulary) -> tiktoken.Encoding:
    return make_encoder(vocabulary, r"(?s).+")


@settings(deadline=None, database=None, max_examples=300)
@given(st.text(min_size=1) | st.text("ae =-.", min_size=1, max_size=300))
def test_encode_word_matches_tiktoken(vocabulary, one_word_encoder, word):
    assert encode_word(
        word.encode(), vocabulary.ranks
    ) == one_word_encoder.encode_ordinary(word)


@pytest.mark.parametrize("page_chars, waves", [(200, 3), (byte_bpe.PAGE_CHARS, 1)])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, vocabulary, monkeypatch, page_chars, waves
):
    monkeypatch.setattr(byte_bpe, "PAGE_CHARS", page_chars)
    monkeypatch.setattr(byte_bpe, "BLOCK_PAGES", 2)
    whitespace_text = (
        "I'll  it's IT'S\x1c \x1f\x85 \u200b\u3000 x \n\n  12½ Ⅷ <|endoftext|>   "
    )
    docs = make_edge_case_rows() + [
        (20, whitespace_text),
        (21, "ab" * 50_000),
        (22, "".join(map(chr, range(0x530)))),
    ]
    reference_encoder = make_encoder(vocabulary, vocabulary.pattern)
    expected = [
        (row[0], struct.pack(f"<{len(ids)}I", *ids), ids, (row[1] or "").encode())
        for row in docs
        for ids in [reference_encoder.encode_ordinary(row[1] or "")]
    ]
    encoded_df = encode(make_docs_df(spark, docs), vocabulary, waves).withColumn(
        "tokens", F.col("ids")
    )
    assert_rows(decode(encoded_df, vocabulary), expected)
    single_pass_df = byte_bpe.encode_and_decode(
        make_docs_df(spark, docs), vocabulary, waves
    )
    assert_rows(
        single_pass_df, [(doc_id, packed, text) for doc_id, packed, _, text in expected]
    )


def test_each_distinct_word_is_encoded_once(spark, vocabulary, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    def mock_encode_word(word, ranks):
        call_count.add(1)
        return [0]

    monkeypatch.setattr(byte_bpe, "encode_word", mock_encode_word)
    assert (
        len(
            rows(
                encode(
                    make_docs_df_from_texts(spark, [" one two one three"] * 50),
                    vocabulary,
                )
            )
        )
        == 50
    )
    assert call_count.value == 3


@pytest.mark.parametrize("batch_rows", ["1", "3"])
def test_decode_handles_null_empty_and_invalid_ids(spark, vocabulary, batch_rows):
    a = vocabulary.ranks[b"a"]
    b = vocabulary.ranks[b"\xc3"]
    id_lists = [None, [], [a, b, a, a, a], [a, None, -1, 10**6], [], [a]]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        decoded = [row.decoded for row in decode(encoded_df, vocabulary).collect()]
    assert decoded == [b"", b"", b"a\xc3aaa", "a\ufffd\ufffd\ufffd".encode(), b"", b"a"]


def test_vocabulary_must_cover_all_bytes_and_fit_broadcast_limit(
    vocabulary, monkeypatch
):
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    monkeypatch.setattr(byte_bpe, "MAX_VOCABULARY_BYTES", 1000)
    with pytest.raises(ValueError, match="at most"):
        Vocabulary(vocabulary.ranks)
