"""Tests for reading click logs. All log lines and corruption here are synthetic."""

import gzip
import random

import pytest
from pyspark.errors import PySparkException

from termtrail.sources.click_logs import (
    locate_malformed_lines,
    read_click_log,
    read_log_lines,
)
from tests import brute_force
from tests.support import assert_rows, rows, settings, write_file


def test_line_endings_encodings_and_compression(spark, tmp_path):
    files = {
        "endings.log": b"a\tu\nb\tu\r\nc\tu\rd\tu",
        "sub folder/mark+%41.log": b"\xef\xbb\xbfa\tu\n\xef\xbb\xbfb\tu\n",
        "bytes-é.log": b"\xff\xe2\x82\tu\n" + "a \x85\x0cb\tu\n".encode(),
        "members.log.gz": gzip.compress(b"\xef\xbb\xbfa\tu\nb")
        + gzip.compress(b"c\tu\n"),
        "day=1/repeats.log": b'"a\\\tu\n"a\\\tu\n',
        "empty.log": b"",
        "empty.log.gz": gzip.compress(b""),
    }
    for name, content in files.items():
        write_file(tmp_path / "the logs" / name, content)
    queries = [list("abcd"), ["a", "﻿b"], ["��", "a \x85\x0cb"], ["a", "bc"]]
    queries.append(['"a\\'] * 2)
    expected = [
        (name, query, "u")
        for name, file_queries in zip(files, queries)
        for query in file_queries
    ]
    assert_rows(read_click_log(spark, f"{tmp_path}/the logs"), expected)


@pytest.mark.parametrize(
    "pattern, paths", [("d1/a.log", ["a.log"]), ("d*/a.log", ["d1/a.log", "d2/a.log"])]
)
def test_accepts_file_or_glob_input(spark, tmp_path, pattern, paths):
    for path in ("d1/a.log", "d1/b.log", "d2/a.log"):
        write_file(tmp_path / path, b"q\tu\n")
    assert [
        row[0] for row in rows(read_click_log(spark, f"{tmp_path}/{pattern}"))
    ] == paths


def test_malformed_line_raises_with_file_name_unless_dropped(spark, tmp_path):
    write_file(tmp_path / "broken.log", b"q\tu\nno url\n")
    with pytest.raises(PySparkException, match="broken.log.*no url"):
        read_click_log(spark, str(tmp_path)).count()
    assert rows(read_click_log(spark, str(tmp_path), "drop")) == [
        ("broken.log", "q", "u")
    ]


@pytest.mark.parametrize(
    "content",
    [b"q\tu and no gzip at all\n", gzip.compress(b"q\tu\n" * 999)[:25]],
    ids=len,
)
def test_corrupt_gzip_file_fails_read(spark, tmp_path, content):
    write_file(tmp_path / "a.log.gz", content)
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read_click_log(spark, str(tmp_path), "drop").count()


def test_line_numbers_are_continuous_across_splits(spark, tmp_path):
    lines = [f"bad {n}" if n % 37 == 1 else f"query {n}\tu" for n in range(1, 600)]
    for name in ("a.log", "b.log"):
        write_file(tmp_path / name, "\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_log_lines(spark, str(tmp_path))
        assert lines_df.select("split_start").distinct().count() > 5
        malformed_df = locate_malformed_lines(lines_df).drop("landed_at")
    expected = [
        (name, n, f"bad {n}") for name in ("a.log", "b.log") for n in range(1, 600, 37)
    ]
    assert_rows(malformed_df, expected)


def test_parsing_random_bytes_matches_python_reference(spark, tmp_path):
    content = bytes(
        random.Random(1).choices(b"\t\t\n\ra\x80\xa0\xc2\xe2\xed\xf0\xff", k=40_000)
    )
    write_file(tmp_path / "a.log", content)
    lines = list(enumerate(brute_force.log_lines("a.log", content), 1))
    assert_rows(
        read_click_log(spark, str(tmp_path), "drop").drop("path"),
        [
            fields
            for _, line in lines
            if (fields := brute_force.parse_click_fields(line))
        ],
    )
    assert_rows(
        locate_malformed_lines(read_log_lines(spark, str(tmp_path))).select(
            "line_no", "line"
        ),
        [
            (line_no, line)
            for line_no, line in lines
            if not brute_force.parse_click_fields(line)
        ],
    )


def test_reads_file_names_containing_colons_or_wildcards(spark, tmp_path):
    names = ["a[1]*.log", "day 1/front-10:00.log", "{b}\\%41.log"]
    for name in [*names, "a1.log"]:
        write_file(tmp_path / name, b"q\tu\n")
    assert len(rows(read_click_log(spark, str(tmp_path)))) == 4
    selected_df = read_log_lines(spark, str(tmp_path), only=names)
    assert rows(selected_df.select("path")) == [(name,) for name in names]
