import random
import zlib

from termtrail.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpus import (
    ascii_lower,
    id_order,
    make_docs_df_from_texts,
    make_edge_case_rows,
    make_docs_df,
)
from tests.support import assert_rows, rows, settings


def brute_force(docs: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    first_doc_ids, results = {}, []
    for doc_id, text, *_ in sorted(docs, key=lambda row: id_order(row[0])):
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if len(normalize(x)) < 10
            or first_doc_ids.setdefault(normalize(x), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def test_matches_brute_force_when_frequent_lines_span_ranges_and_batches(
    spark, as_if_large
):
    rng = random.Random(0)
    line_pool = [
        "the commonest line",
        " The Commonest LINE\r",
        "é" * 9,
        "é" * 10,
        "É" * 10,
        "",
    ]
    line_pool += [f"a rarer line {n}" for n in range(30)]
    weights = [20, 20, 2, 2, 2, 2] + [1] * 30
    docs = make_edge_case_rows() + [
        (
            rng.choice([None, *range(20, 150)]),
            "\n".join(rng.choices(line_pool, weights, k=n % 9)),
        )
        for n in range(200)
    ]
    docs_df = make_docs_df(spark, docs)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        bitmaps_df = build_keep_bitmaps(docs_df)
    assert_rows(
        apply_bitmaps(docs_df, bitmaps_df).drop("lang", "source"), brute_force(docs)
    )


def test_compressed_bitmaps_store_one_bit_per_line_and_no_text(spark):
    docs_df = make_docs_df_from_texts(
        spark, ["0123456789\n0123456789", "x\n0123456789\ny", "0123456789\n" * 80_000]
    )
    bitmaps_df = build_keep_bitmaps(docs_df)
    assert bitmaps_df.columns == ["doc_id", "text_key", "n_lines", "n_dropped", "keep"]
    (_, first_bitmap), (_, second_bitmap), (_, long_bitmap) = rows(
        bitmaps_df.select("doc_id", "keep")
    )
    assert (zlib.decompress(first_bitmap), zlib.decompress(second_bitmap)) == (
        b"\xc0",
        b"\xa0",
    )
    assert (
        zlib.decompress(long_bitmap) == bytes(10_000) + b"\x80"
        and len(long_bitmap) < 100
    )
