from collections import Counter

from termtrail.llm.quality import SIGNALS, QualityRules, apply_quality_rules
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    make_docs_df,
    split_words,
)
from tests.support import assert_rows


def compute_expected_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + i for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:n] for n, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_signals_match_brute_force(spark):
    def make_text_with_repeat(n_words: int) -> str:
        return f"a b c d e {' '.join(f'w{n}' for n in range(n_words - 10))} a b c d e"

    docs = make_edge_case_rows() + [
        (20, make_text_with_repeat(50)),
        (21, make_text_with_repeat(49)),
        (22, "x\n \nx\n \nx \n<|>"),
    ]
    result_df = apply_quality_rules(make_docs_df(spark, docs))
    expected = [
        (*row[:2], *(signals := compute_expected_signals(row[1])), not signals[-1])
        for row in docs
    ]
    assert_rows(
        result_df.select("doc_id", "text", *SIGNALS, "base_failed", "kept"), expected
    )


def evaluate_quality(spark, docs: list[tuple], **thresholds) -> dict:
    results = apply_quality_rules(
        make_docs_df(spark, docs), rules=QualityRules(**thresholds)
    ).collect()
    assert len(results) == len(docs)
    return {row.doc_id: row for row in results}


def test_removes_boilerplate_only_when_repeated_across_distinct_docs_of_same_host(
    spark, as_if_large
):
    footers = ["Page 1 of 9", "PAGE 22  OF 30 ", "page 3 of 9"]
    docs = [
        (n, f"{generate_text(n, 20)}\n\n{footers[n]}", None, None) for n in range(3)
    ]
    docs += [
        (n, f"{generate_text(n, 20)}\n\n{footers[0]}\n{footers[0]}", None, "b")
        for n in (3, 4, 4, 4)
    ]
    results = evaluate_quality(spark, docs + docs[:1], free_line_docs=2)
    assert [results[n].n_removed_words for n in range(5)] == [4, 4, 4, 0, 0]
    assert (results[1].text, results[3].text) == (
        f"{generate_text(1, 20)}\n",
        docs[3][1],
    )
    assert all(row.kept for row in results.values())


def test_removes_line_only_when_either_threshold_is_exceeded(spark):
    hosts = {
        "at share": (12, 3),
        "over share": (11, 3),
        "at count": (40, 5),
        "over count": (40, 6),
    }
    docs = [
        (
            100 * host_index + n,
            generate_text(n, 12) + "\nmenu" * (n < n_docs_with_line),
            None,
            host,
        )
        for host_index, (host, (n_docs, n_docs_with_line)) in enumerate(hosts.items())
        for n in range(n_docs)
    ]
    results = evaluate_quality(
        spark, docs, free_line_docs=1, max_line_percent=25, max_line_docs=5
    )
    assert [results[100 * host_index].n_removed_lines for host_index in range(4)] == [
        0,
        1,
        0,
        1,
    ]


def test_rejects_documents_with_too_little_text_after_boilerplate_removal(spark):
    long_line = generate_text(100, 20)
    short_line = "a menu"
    cases = [(long_line, 20), (long_line, 19), (short_line, 10), (short_line, 9)]
    docs = [
        (n, f"{line}\n{generate_text(n, n_body_words)}", None, "h")
        for n, (line, n_body_words) in enumerate(cases)
    ]
    results = evaluate_quality(spark, docs, free_line_docs=1, max_lost_percent=50)
    assert [results[n].depleted for n in range(4)] == [False, True, False, True]
    assert all(
        row.kept != row.depleted and not row.base_failed for row in results.values()
    )
