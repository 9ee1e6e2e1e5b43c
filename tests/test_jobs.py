"""End-to-end tests for the batch jobs. Corrupt records and malformed lines are synthetic."""

import gzip
import random

import pytest

from termtrail.jobs import archive_load, best_query, click_log_load, document_frequency
from termtrail.storage.store import Store
from tests import brute_force
from tests.support import (
    assert_rows,
    at,
    day,
    encode_index,
    read_output_files,
    compress_text,
    rows,
    stopping_at_commit,
    write_archive,
    write_file,
)


@pytest.fixture
def source(tmp_path):
    return tmp_path / "in"


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "out")


def encode_click_log(pairs) -> bytes:
    return "".join(f"{query}\thttp://{host}/page\n" for host, query in pairs).encode()


def test_document_frequency(spark, source, target, tmp_path):
    write_archive(
        source / "a", ["b A a", "b A a", b"junk", compress_text("cut é")[:-4]]
    )
    write_archive(source / "more/b", ["B"])
    document_frequency.run_document_frequency(
        spark, str(source), target, 5, num_files=1
    )
    [lines] = read_output_files(tmp_path / "out")
    assert b"".join(lines).decode() == "a\t2\nb\t3\ncut\t1\né\t1\n"
    with pytest.raises(FileExistsError):
        document_frequency.run_document_frequency(spark, str(source), target)


def test_preview_estimates_common_terms_within_tolerance(spark, source):
    write_archive(source / "a", ["all half", "all"] * 2000)
    preview = rows(document_frequency.preview_document_frequency(spark, str(source)))
    for (_, sample_docs, estimate), exact in zip(preview, (4000, 2000), strict=True):
        assert estimate == 10 * sample_docs
        assert abs(estimate - exact) <= 12 * exact**0.5


@pytest.mark.parametrize(
    "mode, min_clicks, expected",
    [
        ("exact", 1, b"a\tapple\t3\nc\tonly\t4\n"),
        ("exact", 4, b"c\tonly\t4\n"),
        ("legacy", 1, b"a\tapple\t2\n"),
        ("legacy", 0, b"a\tapple\t2\nc\t\t0\n"),
        ("exact", 9, b""),
    ],
)
def test_best_query(spark, source, target, tmp_path, mode, min_clicks, expected):
    write_file(
        source / "1.log",
        encode_click_log([("a", "apple"), ("a", "pear"), ("c", "only")] * 2),
    )
    write_file(
        source / "2.log.gz",
        gzip.compress(encode_click_log([("a", "apple"), *[("c", "only")] * 2])),
    )
    best_query.run_best_query(spark, str(source), target, min_clicks, mode, num_files=1)
    assert read_output_files(tmp_path / "out") == [expected.splitlines(keepends=True)]


def test_malformed_line_fails_job_without_publishing_output(
    spark, source, target, tmp_path
):
    write_file(source / "1.log", b"q\tu\n\n")
    with pytest.raises(Exception, match="malformed click line"):
        best_query.run_best_query(spark, str(source), target)
    assert list(tmp_path.iterdir()) == [source]


def test_archives_are_loaded_and_reported_exactly_once(spark, source, target):
    write_archive(
        source / "a", ["é😀", b"junk", compress_text("cut")[:-4], "xyz"], at(1)
    )
    write_archive(source / "empty", [], at(1))
    write_file(source / "waiting", compress_text("a"), at(2))
    write_file(source / "lone.idx", b"")
    with stopping_at_commit():
        archive_load.load_archives(spark, str(source), target)
    archive_load.load_archives(spark, str(source), target)
    unpaired_files = Store(spark, target).read(archive_load.UNPAIRED_FILES)
    assert rows(unpaired_files) == [("lone.idx", "data"), ("waiting", "index")]

    write_file(source / "waiting.idx", encode_index(9, 9), at(3))
    archive_load.load_archives(spark, str(source), target)
    store = Store(spark, target)
    assert rows(store.read(archive_load.UNPAIRED_FILES)) == [("lone.idx", "data")]
    assert rows(archive_load.read_documents(store)) == [
        ("a", 0, "é😀"),
        ("a", 3, "xyz"),
        ("waiting", 0, "a"),
    ]
    assert rows(archive_load.read_quarantine(store)) == [
        ("a", 1, "corrupt", ""),
        ("a", 2, "incomplete", "cut"),
        ("waiting", 1, "short_read", ""),
    ]
    assert rows(archive_load.build_load_report(store)) == [
        ("a", at(1), 4, 2, 1, 1, 0, 5),
        ("empty", at(1), 0, 0, 0, 0, 0, 0),
        ("waiting", at(3), 2, 1, 0, 0, 1, 1),
    ]


def test_reloading_a_day_replaces_only_its_partition(spark, source, target):
    write_file(
        source / "a.log",
        b"q\tx.test\n\nq\ty.test\nbad\nq\tx.test\n",
        at(0, hours=23.99),
    )
    write_file(source / "b.log", b"bad\nq\tx.test", at(1))
    write_file(source / "empty.log", b"", at(1))
    click_log_load.load_click_logs(spark, str(source), target)
    first_day = ("a.log", day(0), 3, 2, 2, 2)
    empty = ("empty.log", day(1), 0, 0, None, 0)
    report = click_log_load.load_report(Store(spark, target))
    assert rows(report) == [first_day, ("b.log", day(1), 1, 1, 1, 1), empty]

    write_file(source / "a.log", b"changed, but not loaded again", at(0))
    write_file(source / "b.log", b"mended\ty.test\nq\tx.test", at(1))
    click_log_load.load_click_logs(spark, str(source), target, [day(1)])
    store = Store(spark, target)
    corrected = ("b.log", day(1), 2, 0, None, 2)
    assert rows(click_log_load.load_report(store)) == [first_day, corrected, empty]
    assert rows(store.read(click_log_load.QUARANTINE)) == [
        ("a.log", 2, "", day(0)),
        ("a.log", 4, "bad", day(0)),
    ]


def test_frequencies_are_updated_from_new_archives_only(spark, source, target):
    def update_frequencies() -> list[tuple]:
        document_frequency.update_document_frequency(spark, str(source), target)
        return rows(Store(spark, target).read(document_frequency.FREQUENCIES))

    write_archive(source / "first", ["old both", "both"], at(0))
    write_file(source / "second", compress_text("both new"), at(0))
    after_first = [("both", 2, day(0), day(0)), ("old", 1, day(0), day(0))]
    assert update_frequencies() == after_first

    write_archive(source / "first", ["never read"], at(0))
    write_file(
        source / "second.idx", encode_index(len(compress_text("both new"))), at(3)
    )
    with stopping_at_commit():
        update_frequencies()
    assert (
        rows(Store(spark, target).read(document_frequency.FREQUENCIES)) == after_first
    )
    expected = [
        ("both", 3, day(0), day(3)),
        ("new", 1, day(3), day(3)),
        ("old", 1, day(0), day(0)),
    ]
    assert update_frequencies() == expected
    assert update_frequencies() == expected


@pytest.mark.parametrize("run_days", [[7], [0, 1, 4, 4, 7]])
def test_best_queries_are_independent_of_run_schedule(spark, source, target, run_days):
    rng = random.Random(2)
    daily_clicks = {
        day(n): [
            (f"h{rng.randrange(40)}", rng.choice(["", "a", "b"])) for _ in range(50)
        ]
        for n in range(8)
    }
    for n, pairs in enumerate(daily_clicks.values()):
        write_file(
            source / f"part {n}.log", encode_click_log(pairs) + b"malformed\n", at(n)
        )
    write_file(
        source / "unfinished day.log.gz", b"would fail the job if it were opened", at(8)
    )

    with stopping_at_commit():
        best_query.update_best_queries(spark, str(source), target, through=day(2))
    for n in run_days:
        best_query.update_best_queries(spark, str(source), target, through=day(n))
    assert_rows(
        Store(spark, target).read(best_query.BEST_QUERIES),
        brute_force.track_best_queries(daily_clicks),
    )


def test_late_file_is_counted_once_without_rewriting_history(spark, source, target):
    write_file(source / "0.log", encode_click_log([("h", "a")]), at(0))
    write_file(source / "2.log", encode_click_log([("h", "a")]), at(2))
    best_query.update_best_queries(spark, str(source), target)
    write_file(source / "late.log", encode_click_log([("h", "b")] * 3), at(0))
    best_query.update_best_queries(spark, str(source), target)
    store = Store(spark, target)
    assert rows(store.read(best_query.COUNTS)) == [("h", "a", 2), ("h", "b", 3)]
    assert rows(store.read(best_query.BEST_QUERIES)) == [("h", "b", 3, day(2))]


def test_late_file_does_not_trigger_reprocessing_of_same_day_files(
    spark, source, target
):
    write_file(
        source / "counted.log.gz", gzip.compress(encode_click_log([("h", "a")])), at(0)
    )
    best_query.update_best_queries(spark, str(source), target)
    write_file(source / "counted.log.gz", b"no longer gzip", at(0))
    write_file(source / "late.log", encode_click_log([("h", "a")] * 2), at(0))
    best_query.update_best_queries(spark, str(source), target)
    assert rows(Store(spark, target).read(best_query.COUNTS)) == [("h", "a", 3)]


def test_load_reads_each_log_once(spark, source, target, monkeypatch):
    write_file(source / "a.log.gz", gzip.compress(b"q\tu\nmalformed\n"), at(0))
    original_replace = Store.replace

    def replace_then_corrupt_source(*args):
        original_replace(*args)
        write_file(source / "a.log.gz", b"no longer gzip", at(0))

    monkeypatch.setattr(Store, "replace", replace_then_corrupt_source)
    click_log_load.load_click_logs(spark, str(source), target)
    report = click_log_load.load_report(Store(spark, target))
    assert rows(report) == [("a.log.gz", day(0), 1, 1, 2, 1)]
