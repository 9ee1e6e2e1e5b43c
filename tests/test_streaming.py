"""Tests for the streaming jobs, including recovery from crashes before and after a commit.

Malformed lines and corrupt records are synthetic test data.
"""

import random
from datetime import timedelta

import pytest

from termtrail.functions.times import DAY, HOUR
from termtrail.jobs import archive_load
from termtrail.sources.files import FILE_SCHEMA
from termtrail.storage.store import Store
from termtrail.streaming import (
    alerts,
    archive_pairing,
    bursts,
    click_lines,
    document_frequency,
    feeds,
    fetch_clicks,
    hourly,
)
from tests.support import (
    assert_rows,
    at,
    day,
    encode_index,
    compress_text,
    rows,
    settings,
    stopping_at_commit,
    write_archive,
    write_file,
)


class StreamingJobHarness:
    """Appends rows to a streaming job's input feeds and runs the job to completion."""

    def __init__(self, spark, folder, job, *schemas, **options):
        self._spark = spark
        self._job = job
        self._options = options
        self._store_path = str(folder / "store")
        self._feeds = [
            (folder / f"feed{index}", schema) for index, schema in enumerate(schemas)
        ]

    def deliver(self, *batches: list[tuple], crashing: bool = False) -> Store:
        for (path, schema), batch in zip(self._feeds, batches, strict=True):
            batch_df = self._spark.createDataFrame(batch, schema).coalesce(2)
            batch_df.write.mode("append").parquet(str(path))
        for committed in (False, True) if crashing else ():
            with stopping_at_commit(committed):
                self._run()
        self._run()
        return Store(self._spark, self._store_path)

    def _run(self) -> None:
        streams = (
            feeds.read_feed(self._spark, str(path), schema)
            for path, schema in self._feeds
        )
        self._job(*streams, self._store_path, **self._options).awaitTermination()


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    """Use two shuffle partitions, since every restart opens one state store per partition."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_click(query, minute, delay=0, url="http://h/"):
    clicked_at = None if minute is None else at(minutes=minute)
    return query, url, clicked_at, at(minutes=(minute or 0) + delay)


def make_line(line_id, text, received_day=0):
    return line_id, text, at(received_day), at(received_day)


def test_document_frequency(spark, tmp_path):
    job = document_frequency.track_document_frequency
    harness = StreamingJobHarness(spark, tmp_path, job, feeds.DOCUMENT_FEED_SCHEMA)
    harness.deliver([(1, None, at(5), "a B b"), (2, None, at(9), None)])
    harness.deliver([(3, None, at(1), "b c")], crashing=True)
    store = harness.deliver([(4, None, at(7), "c"), (5, None, at(2), "c")])
    expected = [("a", 1, at(5)), ("b", 2, at(5)), ("c", 3, at(7))]
    assert rows(store.read(document_frequency.FREQUENCIES)) == expected


def test_running_stream_writes_to_store_with_existing_commits(spark, tmp_path):
    def append_document(text: str) -> None:
        docs_df = spark.createDataFrame(
            [(1, None, at(0), text)], feeds.DOCUMENT_FEED_SCHEMA
        )
        docs_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")

    store_path = f"{tmp_path}/store"
    Store(spark, store_path).commit()
    append_document("a")
    docs_stream = feeds.read_feed(spark, f"{tmp_path}/feed", feeds.DOCUMENT_FEED_SCHEMA)
    query = document_frequency.track_document_frequency(
        docs_stream, store_path, interval="1 second"
    )
    try:
        query.processAllAvailable()
        append_document("a b")
        query.processAllAvailable()
    finally:
        query.stop()
    frequencies_df = Store(spark, store_path).read(document_frequency.FREQUENCIES)
    assert rows(frequencies_df) == [("a", 2, at(0)), ("b", 1, at(0))]


def test_rejects_checkpoint_older_than_store(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    store.batch_id = 5
    store.commit()
    harness = StreamingJobHarness(
        spark, tmp_path, bursts.detect_query_bursts, feeds.CLICK_FEED_SCHEMA
    )
    with pytest.raises(Exception, match="does not belong with its checkpoint"):
        harness.deliver([make_click("q", 0)])


def test_messages_are_loaded_exactly_once(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, click_lines.load_click_lines, feeds.LINE_FEED_SCHEMA
    )
    first_batch = [
        make_line(1, "q\th/x"),
        make_line(1, "q\th/x"),
        make_line(2, "bad"),
        make_line(3, None),
    ]
    harness.deliver(first_batch)
    harness.deliver(
        [make_line(4, "q\th/x", 300), (5, "\t\tz", None, at(2))], crashing=True
    )
    store = harness.deliver(
        [*first_batch, make_line(4, "q\th/x", 300), (6, "q\th/x", at(-9), at(0))]
    )
    assert rows(store.read(click_lines.CLICKS)) == [
        (1, day(0), "q", "h/x", "h"),
        (4, day(300), "q", "h/x", "h"),
        (5, day(2), "", "", ""),
        (6, day(-9), "q", "h/x", "h"),
    ]
    assert rows(store.read(click_lines.QUARANTINE)) == [
        (2, "bad", at(0)),
        (3, None, at(0)),
    ]


@pytest.mark.parametrize("horizon", [None, "2 days"])
def test_best_query(spark, tmp_path, horizon):
    job = click_lines.track_best_queries
    harness = StreamingJobHarness(
        spark, tmp_path, job, feeds.LINE_FEED_SCHEMA, horizon=horizon
    )
    store = harness.deliver(
        [
            make_line(1, "b\tx"),
            make_line(2, "b\tx"),
            make_line(3, "a\tx"),
            make_line(4, "b\ty"),
        ]
    )
    assert rows(store.read(click_lines.BEST_QUERIES)) == [("x", "b", 2), ("y", "b", 1)]
    harness.deliver(
        [make_line(5, "a\tx", 9), make_line(6, "c\ty", 9), make_line(7, None, 9)],
        crashing=True,
    )
    store = harness.deliver(
        [make_line(1, "b\tx"), make_line(6, "c\ty", 9), make_line(8, "\tz", 20)]
    )
    expected = [("x", "a", 2), ("y", "b", 1), ("z", "", 1)]
    assert rows(store.read(click_lines.BEST_QUERIES)) == expected


def test_updates_hourly_results_and_quarantines_late_clicks(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, hourly.publish_hourly_best_queries, feeds.CLICK_FEED_SCHEMA
    )
    future_click = make_click("future", 60_000, delay=-60_000)
    store = harness.deliver([make_click("b", 0), make_click(None, 1), future_click])
    assert ("h", at(0), 1, "b", 1) in rows(hourly.read_hours(store))

    quarantined = [make_click("late", 10, delay=60.1), make_click("undated", None)]
    harness.deliver(
        [make_click("a", 59, delay=60), make_click("c", 60), *quarantined],
        crashing=True,
    )
    store = harness.deliver([make_click("future", 60_001)])
    assert rows(hourly.read_hours(store)) == [
        ("h", at(0), 2, "a", 1),
        ("h", at(hours=1), 1, "c", 1),
        ("h", at(hours=1000), 2, "future", 2),
    ]
    assert_rows(store.read(hourly.QUARANTINED_CLICKS), quarantined)


def test_alert_is_raised_once_in_batch_that_reaches_threshold(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        alerts.raise_min_clicks_alerts,
        feeds.CLICK_FEED_SCHEMA,
        min_clicks=3,
    )
    store = harness.deliver(
        [make_click("slow", 0), *(make_click("fast", m) for m in (4, 1, 2, 2, 3))]
    )
    fast_alert = ("h", "fast", at(minutes=1), at(minutes=2))
    assert rows(store.read(alerts.ALERTS)) == [fast_alert]
    second_batch = [
        make_click("slow", None, delay=5),
        make_click("never", 5),
        make_click("never", 6),
    ]
    harness.deliver(second_batch, crashing=True)
    store = harness.deliver(
        [make_click("slow", 8), make_click("slow", 7), *[make_click("fast", 9)] * 3]
    )
    assert rows(store.read(alerts.ALERTS)) == [
        fast_alert,
        ("h", "slow", at(0), at(minutes=7)),
    ]


def test_out_of_order_click_merges_two_bursts(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, bursts.detect_query_bursts, feeds.CLICK_FEED_SCHEMA
    )
    store = harness.deliver(
        [make_click("q", minute) for minute in (1400, 1410, 1470, 1470, 1500.1)]
    )
    assert [row[-1] for row in rows(bursts.read_bursts(store, 2))] == [2, 2]
    harness.deliver([make_click("q", 1490, delay=61), make_click("q", None)])
    store = harness.deliver([make_click("q", 1440, delay=60)], crashing=True)
    assert rows(bursts.read_bursts(store, 2)) == [
        ("q", at(minutes=1400), at(minutes=1470), 5)
    ]


def test_bursts_are_independent_of_arrival_order(spark, tmp_path):
    rng = random.Random(6)
    clicks = [
        make_click(rng.choice("aaaaaabbc"), 10 * rng.randrange(450)) for _ in range(600)
    ]
    harness = StreamingJobHarness(
        spark, tmp_path, bursts.detect_query_bursts, feeds.CLICK_FEED_SCHEMA
    )
    for start in range(3):
        store = harness.deliver(clicks[start::3])

    expected = []
    for query, _, clicked_at, _ in sorted(clicks):
        if (
            expected
            and expected[-1][0] == query
            and clicked_at - expected[-1][2] <= HOUR / 2
        ):
            expected[-1][2:] = clicked_at, expected[-1][3] + 1
        else:
            expected.append([query, clicked_at, clicked_at, 1])
    assert_rows(bursts.read_bursts(store, 1), expected)


def test_joins_fetches_to_clicks_regardless_of_arrival_order(spark, tmp_path):
    rng = random.Random(7)

    def generate_url_and_timestamps() -> tuple:
        event_time = at(hours=6 * rng.randrange(16, 36))
        delay = rng.choice([0, 0, 0, 60, 61, -9000])
        return (
            rng.choice([*"aaabc", None]),
            event_time,
            event_time + timedelta(minutes=delay),
        )

    clicks = [
        (rng.choice(["q", "", None]), *generate_url_and_timestamps())
        for _ in range(150)
    ]
    fetches = [(n, 1, *generate_url_and_timestamps(), n < 9, None) for n in range(60)]
    job = fetch_clicks.match_clicks_to_fetches
    harness = StreamingJobHarness(
        spark, tmp_path, job, feeds.FETCH_FEED_SCHEMA, feeds.CLICK_FEED_SCHEMA
    )
    harness.deliver(fetches[:20], [])
    harness.deliver(fetches[15:40] * 2, clicks[:140], crashing=True)
    harness.deliver(fetches[35:], [])
    store = harness.deliver([], [*clicks[140:], make_click("q", None, url="a")])

    valid_clicks = [
        (url, clicked_at)
        for query, url, clicked_at, received_at in clicks
        if query is not None and url and received_at - clicked_at <= HOUR
    ]
    expected = []
    for fetch_id, _, url, fetched_at, received_at, gone, _ in fetches:
        click_times = [
            ts
            for click_url, ts in valid_clicks
            if click_url == url and fetched_at <= ts < fetched_at + DAY
        ]
        if received_at - fetched_at <= HOUR:
            expected.append(
                (fetch_id, gone, len(click_times), min(click_times, default=None))
            )
    assert_rows(fetch_clicks.read_fetch_clicks(store), expected)


def test_archive_is_loaded_when_both_data_and_index_files_have_arrived(spark, tmp_path):
    folder = tmp_path / "in"
    feed_path = str(tmp_path / "feed")
    store_path = str(tmp_path / "store")

    def run() -> list[tuple]:
        archive_pairing.announce_new_files(spark, str(folder), feed_path)
        notifications_stream = feeds.read_feed(spark, feed_path, FILE_SCHEMA)
        archive_pairing.load_arriving_archives(
            notifications_stream, store_path
        ).awaitTermination()
        return rows(archive_pairing.arrival_report(Store(spark, store_path)))

    write_file(folder / "data first", compress_text("a") + b"junk", at(0))
    write_file(folder / "index first.idx", encode_index(9), at(0))
    write_file(folder / "alone", compress_text("b"), at(0))
    write_archive(folder / "empty", [], at(1))
    assert run() == [("empty", at(1), 0, 0, 0)]

    write_file(folder / "data first.idx", encode_index(9, 4, 5), at(4))
    write_file(folder / "index first", compress_text("c"), at(5))
    for committed in (False, True):
        with stopping_at_commit(committed):
            run()
    assert run() == [
        ("data first", at(4), 3, 1, 2),
        ("empty", at(1), 0, 0, 0),
        ("index first", at(5), 1, 1, 0),
    ]
    docs_df = archive_load.read_documents(Store(spark, store_path))
    assert rows(docs_df) == [("data first", 0, "a"), ("index first", 0, "c")]
