"""Tests for reading and writing indexed archives. All file corruption here is synthetic."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from termtrail.functions import compression
from termtrail.sinks.archives import read_packed_documents, write_archives
from termtrail.sources import archives
from termtrail.sources.files import list_files
from tests import brute_force
from tests.support import (
    assert_rows,
    at,
    encode_index,
    compress_text,
    rows,
    settings,
    write_archive,
    write_file,
)

TEXTS = [f"document number {number} " + "word " * (number % 7) for number in range(300)]


def test_list_files_includes_empty_and_nested_files_and_skips_hidden(spark, tmp_path):
    for name in (
        "top",
        "a b/c%20d/deep+er",
        "_SUCCESS",
        "a b/.x.crc",
        "_temporary/0/part",
    ):
        write_file(tmp_path / name, b"" if name == "top" else b"123", at(2))
    (tmp_path / "empty folder").mkdir()
    files_df = list_files(spark, str(tmp_path)).drop("folder")
    assert_rows(files_df, [("top", 0, at(2)), ("a b/c%20d/deep+er", 3, at(2))])


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        list_files(spark, str(tmp_path / "nowhere"))


def test_lengths_are_unsigned_little_endian(spark, tmp_path):
    write_file(
        tmp_path / "x.idx",
        bytes.fromhex("0a000000 2c010000 c3a90100 ffffffff 00000000 07"),
    )
    write_file(tmp_path / "empty.idx", b"")
    assert rows(archives.read_record_index(spark, str(tmp_path))) == [
        ("x", 0, 0, 10),
        ("x", 1, 10, 300),
        ("x", 2, 310, 108995),
        ("x", 3, 109305, 2**32 - 1),
        ("x", 4, 109305 + 2**32 - 1, 0),
    ]


@pytest.mark.parametrize("bytes_per_split", [5, 700, archives.DEFAULT_SPLIT_BYTES])
def test_archive_is_split_across_tasks_and_each_record_is_read_once(
    spark, tmp_path, monkeypatch, bytes_per_split
):
    monkeypatch.setattr(archives, "ENTRIES_PER_SLICE", 128)
    monkeypatch.setattr(compression, "BATCH_CHARS", 200)
    write_archive(tmp_path / "x", TEXTS)
    docs_df = archives.read_indexed_documents(spark, str(tmp_path), bytes_per_split)
    actual = rows(docs_df.withColumn("task", F.spark_partition_id()))
    assert_rows(
        [row[:-1] for row in actual], [("x", *doc, None) for doc in enumerate(TEXTS)]
    )
    assert len({row[-1] for row in actual}) > 1


@pytest.mark.parametrize(
    "pattern, paths",
    [
        ("", ["d1/a.pack", "d1/b c", "d2/a.pack"]),
        ("d1", ["a.pack", "b c"]),
        ("d1/b c", ["b c"]),
        ("d1/*", ["a.pack", "b c"]),
        ("d?/*.pack", ["d1/a.pack", "d2/a.pack"]),
        ("{d2,d3}", ["d2/a.pack"]),
        ("d1/*.idx", []),
    ],
)
def test_accepts_file_directory_or_glob_input(spark, tmp_path, pattern, paths):
    for path in ("d1/a.pack", "d1/b c", "d2/a.pack"):
        write_archive(tmp_path / "in put" / path, ["text"])
    docs_df = archives.read_indexed_documents(spark, f"{tmp_path}/in put/{pattern}")
    assert [row[0] for row in rows(docs_df)] == paths


def test_corrupt_records_are_flagged_without_failing_read(spark, tmp_path):
    long_text = "a " * 50_000 + "tail"
    write_archive(
        tmp_path / "mixed.gz",
        [b"junk", "fine", b"", compress_text("cut")[:-4], long_text],
    )
    write_file(tmp_path / "short", compress_text("a") + b"abc")
    write_file(tmp_path / "short.idx", encode_index(9, 11, 0, 2**32 - 1))
    write_file(tmp_path / "long", compress_text("a") + compress_text("never indexed"))
    write_file(tmp_path / "long.idx", encode_index(9) + b"\1")
    write_archive(tmp_path / "nothing", [])
    write_file(tmp_path / "hollow", b"")
    write_file(tmp_path / "hollow.idx", encode_index(9))
    write_file(tmp_path / "lone.idx", encode_index(9))
    assert rows(archives.read_indexed_documents(spark, str(tmp_path))) == [
        ("hollow", 0, "", "short_read"),
        ("long", 0, "a", None),
        ("mixed.gz", 0, "", "corrupt"),
        ("mixed.gz", 1, "fine", None),
        ("mixed.gz", 2, "", "incomplete"),
        ("mixed.gz", 3, "cut", "incomplete"),
        ("mixed.gz", 4, long_text, None),
        ("short", 0, "a", None),
        ("short", 1, "", "short_read"),
        ("short", 2, "", "incomplete"),
        ("short", 3, "", "short_read"),
    ]


def test_unindexed_data_file_raises_with_path_unless_skipped(spark, tmp_path):
    write_archive(tmp_path / "fine", ["a"])
    write_file(tmp_path / "orphan", b"")
    with pytest.raises(FileNotFoundError, match="orphan has no index"):
        archives.read_indexed_documents(spark, str(tmp_path))
    docs_df = archives.read_indexed_documents(spark, str(tmp_path), skip_unindexed=True)
    assert rows(docs_df) == [("fine", 0, "a", None)]


def test_audit_distinguishes_empty_from_missing_files(spark, tmp_path):
    archive_contents = {
        "a": (b"12345", encode_index(2, 3)),
        "b": (b"", b""),
        "c": (b"", None),
        "d": (None, b""),
        "e": (b"1", encode_index(2) + b"\0"),
        "f": (b"1", b"\0\0"),
        "g": (b"12", encode_index(2) + b"\0\0\0"),
    }
    for name, contents in archive_contents.items():
        for path, content in zip((name, f"{name}.idx"), contents):
            if content is not None:
                write_file(tmp_path / path, content)
    assert rows(archives.audit_archives(spark, str(tmp_path))) == [
        ("a", 5, 2, 5, 0, "ok"),
        ("b", 0, 0, 0, 0, "ok"),
        ("c", 0, None, None, None, "missing_index"),
        ("d", None, 0, 0, 0, "missing_data"),
        ("e", 1, 1, 2, 1, "short_data"),
        ("f", 1, 0, 0, 2, "unindexed_data"),
        ("g", 2, 1, 2, 3, "stray_bytes"),
    ]


def test_sampling_is_independent_of_split_size(spark, tmp_path):
    write_archive(tmp_path / "x", TEXTS)
    archives_df = archives.list_archives(spark, str(tmp_path))
    small_split_rows, large_split_rows = (
        rows(archives.read_archives(archives_df, size, 0.2)) for size in (40, 10**6)
    )
    assert small_split_rows == large_split_rows
    assert 30 < len(small_split_rows) < 90
    assert all(
        text == TEXTS[record_no] for _, _, record_no, text, _ in small_split_rows
    )


def test_dataframe_indexes_are_decoded_across_slices(spark):
    lengths = [0xA9C3 + i for i in range(300_000)]
    files_df = spark.createDataFrame(
        [("x.idx", encode_index(*lengths) + b"\1")], ["path", "content"]
    )
    assert (
        sorted(archives.decode_indexes(files_df).toArrow()["n_bytes"].to_pylist())
        == lengths
    )


def test_write_archives_round_trips_within_size_limit(spark, tmp_path):
    oversized_text = random.Random(1).randbytes(2000).hex()
    texts = dict(enumerate([*TEXTS, "", "", "\0\r\n﻿😀", oversized_text, None]))
    output_dir = tmp_path / "out"
    docs_df = spark.createDataFrame(texts.items(), "doc_id long, text string")
    write_archives(docs_df, str(output_dir), max_bytes=500)

    stored_rows = rows(read_packed_documents(spark, str(output_dir)))
    assert_rows([(row[0], row[3]) for row in stored_rows], list(texts.items())[:-1])
    for doc_id, path, record_no, _ in stored_rows:
        data, index = (
            (output_dir / "archives" / name).read_bytes()
            for name in (path, f"{path}.idx")
        )
        assert sum(brute_force.record_lengths(index)) == len(data)
        assert len(data) <= 500 or len(index) == 4
        assert brute_force.archive_records(data, index)[record_no] == (
            texts[doc_id],
            None,
        )
    assert sorted(entry.name for entry in output_dir.iterdir()) == [
        "archives",
        "catalog",
    ]


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 40 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is lost")
            yield batch

    docs_df = spark.range(0, 10_000, 1, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        flaky_df = docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema)
        write_archives(flaky_df, f"{tmp_path}/out", max_bytes=20_000)
    published_df = archives.read_indexed_documents(spark, f"{tmp_path}/out/archives")
    assert_rows(published_df.select("text"), docs_df.select("text"))


def test_hidden_archives_are_audited_and_readable_with_include_hidden(spark, tmp_path):
    names = [".c.pack", "_b.pack", "_d/e.pack", "a.pack"]
    for name in names:
        write_archive(tmp_path / name, [name])
    audit_df = archives.audit_archives(spark, str(tmp_path))
    assert rows(audit_df.select("path", "status")) == [(name, "ok") for name in names]
    docs_df = archives.read_indexed_documents(spark, str(tmp_path), include_hidden=True)
    assert rows(docs_df.select("path", "text")) == [(name, name) for name in names]
