"""Tests for archive index repair. All file corruption here is synthetic."""

import random
import zlib
from pathlib import Path
from unittest import mock

import pytest

from termtrail.jobs import archive_repair
from termtrail.jobs.archive_repair import (
    read_repair_list,
    read_repaired_index,
    repair_archives,
)
from termtrail.sinks.files import write_files
from termtrail.sources import recovery
from termtrail.sources.archives import read_indexed_documents
from tests import brute_force
from tests.support import assert_rows, encode_index, compress_text, rows, write_file

ONE = compress_text("one")
TWO = compress_text("two")
BAD_CHECKSUM = ONE[:-1] + b"\0"

FILES = {
    "whole": ONE + b"junk",
    "whole.idx": encode_index(11, 4, 0) + b"\1\2",
    "a b/no index": b"??" + ONE + BAD_CHECKSUM + TWO + TWO[:5],
    "short": ONE + TWO,
    "short.idx": encode_index(11, 0, 2**32 - 1, 0),
    "_hidden.gz": ONE + TWO,
    "_hidden.gz.idx": encode_index(11),
    "empty": b"",
    "lone.idx": encode_index(5),
}
ENTRIES = [
    ("whole", 0, 0, 11, "indexed"),
    ("whole", 1, 11, 4, "indexed"),
    ("whole", 2, 15, 0, "indexed"),
    ("a b/no index", 0, 0, 2, "filler"),
    ("a b/no index", 1, 2, 11, "recovered"),
    ("a b/no index", 2, 13, 11, "filler"),
    ("a b/no index", 3, 24, 11, "recovered"),
    ("a b/no index", 4, 35, 5, "filler"),
    ("short", 0, 0, 11, "indexed"),
    ("short", 1, 11, 0, "indexed"),
    ("short", 2, 11, 11, "recovered"),
    ("_hidden.gz", 0, 0, 11, "indexed"),
    ("_hidden.gz", 1, 11, 11, "recovered"),
]


@pytest.fixture(params=["mounted", "custom scheme"])
def root(request, tmp_path) -> str:
    return (
        str(tmp_path)
        if request.param == "mounted"
        else request.getfixturevalue("custom_root")
    )


def write_file_tree(base_dir: Path, files: dict[str, bytes]) -> None:
    for path, content in files.items():
        write_file(base_dir / path, content)


def read_file_tree(base_dir: Path) -> dict[str, bytes]:
    return {
        str(file.relative_to(base_dir)): file.read_bytes()
        for file in base_dir.rglob("*")
        if file.is_file() and file.suffix != ".crc" and "_repair" not in file.parts
    }


def test_repair_keeps_in_bounds_entries_and_recovers_unindexed_records(
    spark, tmp_path, root
):
    write_file_tree(tmp_path / "in", FILES)
    repair_archives(spark, f"{root}/in", f"{root}/out")

    assert_rows(read_repaired_index(spark, f"{root}/out"), ENTRIES)
    assert read_file_tree(tmp_path / "in") == FILES
    data_files = {
        path: content for path, content in FILES.items() if not path.endswith(".idx")
    }
    index_files = {
        f"{path}.idx": encode_index(
            *(entry[3] for entry in ENTRIES if entry[0] == path)
        )
        for path in data_files
    }
    assert read_file_tree(tmp_path / "out") == data_files | index_files
    orphan_indexes_df = read_repair_list(
        spark, f"{root}/out", archive_repair.LONE_INDEXES
    )
    assert rows(orphan_indexes_df) == [("lone.idx", 4)]
    dropped_entries_df = read_repair_list(
        spark, f"{root}/out", archive_repair.DROPPED_ENTRIES
    )
    assert rows(dropped_entries_df) == [
        ("short", 2, 11, 2**32 - 1),
        ("short", 3, 2**32 + 10, 0),
    ]
    texts_df = (
        read_indexed_documents(spark, f"{root}/out")
        .filter("error IS NULL")
        .select("text")
    )
    assert rows(texts_df) == [("one",)] * 3 + [("two",)] * 2

    repair_archives(spark, f"{root}/out", str(tmp_path / "again"))
    assert read_file_tree(tmp_path / "again") == data_files | index_files
    assert read_repair_list(
        spark, str(tmp_path / "again"), archive_repair.ADDED_ENTRIES
    ).isEmpty()


@pytest.mark.parametrize("chunk_bytes", [7, 150])
def test_chunked_recovery_matches_sequential_scan(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(recovery, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(archive_repair, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(recovery, "FIRST_REACH", 40)
    monkeypatch.setattr(recovery, "TRIAL_BYTES", 16)
    rng = random.Random(chunk_bytes)
    # Compression level 0 stores content verbatim, so these streams contain other valid streams.
    nested = zlib.compress(ONE * 20 + zlib.compress(TWO * 9, 0), 0)
    small_window = zlib.compress(b"three", wbits=9)
    parts = [
        ONE,
        compress_text(""),
        small_window,
        nested,
        nested[:-1],
        BAD_CHECKSUM,
        b"\x78",
        bytes(200),
    ]
    files = {name: b"".join(rng.choices(parts, k=40)) for name in "abc"}
    write_file_tree(tmp_path / "in", files)
    repair_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    repaired_df = read_repaired_index(spark, str(tmp_path / "out"))
    assert_rows(repaired_df, brute_force.repaired_indexes(files))


def test_overlapping_streams_are_resolved_left_to_right(spark):
    chunks_df = spark.createDataFrame(
        [("x", 0, chunk, [(chunk + 5, chunk + 18)]) for chunk in range(0, 50, 10)],
        "path string, indexed_bytes long, chunk long, streams array<struct<start:long,end:long>>",
    )
    offsets_df = recovery._with_resume_offsets(chunks_df).select("chunk", "resume")
    assert rows(offsets_df) == [(0, 0), (10, 18), (20, 18), (30, 38), (40, 38)]


def test_oversized_filler_is_split_into_multiple_entries():
    assert recovery._make_filler_entries(1, 2**32 + 3) == [
        (1, 2**32 - 1, "filler"),
        (2**32, 3, "filler"),
    ]


def test_empty_input_directory_produces_empty_index(spark, tmp_path):
    (tmp_path / "in").mkdir()
    repair_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert rows(read_repaired_index(spark, str(tmp_path / "out"))) == []


def test_repair_rejects_existing_output_and_cleans_up_on_failure(
    spark, tmp_path, custom_root
):
    def write_and_fail(*args) -> None:
        write_files(*args)
        raise OSError("the disk is full")

    write_file_tree(tmp_path / "in", FILES)
    with pytest.raises(FileExistsError):
        repair_archives(spark, f"{custom_root}/in", f"{custom_root}/in")
    with mock.patch.object(archive_repair, "write_files", write_and_fail):
        with pytest.raises(OSError, match="disk is full"):
            repair_archives(spark, f"{custom_root}/in", f"{custom_root}/out")
    assert [path.name for path in tmp_path.iterdir()] == ["in"]
    assert read_file_tree(tmp_path / "in") == FILES


def test_write_files_is_idempotent(spark, tmp_path, root):
    write_file(tmp_path / "source", b"abcdef")
    segments_df = spark.createDataFrame(
        [("d/x", 2, None, None, b"!"), ("d/x", 1, f"file:{tmp_path}/source", 3, b"-")],
        "path string, position int, source string, source_bytes long, content binary",
    )
    for _ in range(2):
        write_files(segments_df, f"{root}/out", 5)
    assert read_file_tree(tmp_path / "out") == {"d/x": b"abc-!"}
