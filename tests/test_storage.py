import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from termtrail.storage.folders import published
from termtrail.storage.scratch import materialize_parquet, get_checkpoint_dir
from termtrail.storage.store import Store, Table
from tests.support import day, physical_plan, rows, count_scanned_rows

TOTALS = Table(
    "totals", "name string, n long", key=("name",), live="n > 0", max_parts=3
)
EVENTS = Table("events", "name string, day date", partition_by="day")


def make_df(spark, table, *values):
    return spark.createDataFrame(list(values), table.schema)


def test_output_is_published_only_when_complete(spark, tmp_path):
    with published(spark, f"{tmp_path}/new/out") as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        assert not (tmp_path / "new/out").exists()
    assert spark.read.parquet(f"{tmp_path}/new/out").count() == 3


def test_staging_dir_is_cleaned_up_on_failure(spark, tmp_path):
    with pytest.raises(KeyError), published(spark, f"{tmp_path}/out") as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        raise KeyError
    assert list(tmp_path.iterdir()) == []


def test_concurrently_created_output_is_not_overwritten(spark, tmp_path):
    with pytest.raises(FileExistsError), published(
        spark, f"{tmp_path}/out"
    ) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        (tmp_path / "out").mkdir()
    assert list(tmp_path.rglob("*")) == [tmp_path / "out"]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in file
        for file in materialize_parquet(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_writes_become_visible_atomically_on_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.upsert(TOTALS, make_df(spark, TOTALS, ("a", 1)))
    store.append(EVENTS, make_df(spark, EVENTS, ("a", day(0))))
    before = Store(spark, str(tmp_path))
    store.commit()
    after = Store(spark, str(tmp_path))
    assert (rows(before.read(TOTALS)), rows(before.read(EVENTS))) == ([], [])
    assert (rows(after.read(TOTALS)), rows(after.read(EVENTS))) == (
        [("a", 1)],
        [("a", day(0))],
    )


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_updates_and_deletes_survive_compaction(spark, tmp_path):
    changes = [
        [("a", 1), ("b", 2), ("c", 1)],
        [("a", 4)],
        [("b", -2)],
        [("d", 1)],
        [("b", 7), ("c", -1)],
    ]
    for change in changes:
        store = Store(spark, str(tmp_path))
        store.accumulate(TOTALS, make_df(spark, TOTALS, *change), n=F.sum)
        store.commit()
    assert rows(store.read(TOTALS)) == [("a", 5), ("b", 7), ("d", 1)]
    assert (
        len({file.rsplit("/", 1)[0] for file in store.read(TOTALS).inputFiles()}) == 2
    )
    assert rows(Store(spark, str(tmp_path), version=3).read(TOTALS)) == [
        ("a", 5),
        ("c", 1),
    ]


def test_partitions_are_read_and_replaced_independently(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.append(
        EVENTS, make_df(spark, EVENTS, ("a", day(0)), ("b", day(1)), ("c", day(2)))
    )
    store.replace(
        EVENTS, make_df(spark, EVENTS, ("d", day(1))), [str(day(1)), str(day(2))]
    )
    assert rows(store.read(EVENTS)) == [("a", day(0)), ("d", day(1))]
    assert rows(store.read(EVENTS, [str(day(1)), str(day(9))])) == [("d", day(1))]


def test_small_upserts_do_not_rewrite_shuffle_or_fully_scan_base_files(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace(
        TOTALS, spark.range(400_000).selectExpr("md5(string(id)) AS name", "1 AS n")
    )
    base_files = set(store.read(TOTALS).inputFiles())
    [(deleted_key,), (updated_key,)] = store.read(TOTALS).select("name").take(2)
    store.upsert(TOTALS, make_df(spark, TOTALS, (deleted_key, 0)))
    for batch in range(20):
        store.upsert(
            TOTALS, make_df(spark, TOTALS, (updated_key, batch + 2), (str(batch), 1))
        )

    current = store.read(TOTALS)
    assert base_files < set(current.inputFiles())
    assert (
        len({file.rsplit("/", 1)[0] for file in current.inputFiles()})
        <= TOTALS.max_parts
    )
    assert "Exchange hash" not in re.split("FileScan", physical_plan(current))[0]
    assert rows(current.select(F.count("*"), F.max("n"))) == [(400_019, 21)]
    lookup_keys = spark.createDataFrame([(deleted_key,), (updated_key,)], ["name"])
    assert rows(store.read(TOTALS, matching=lookup_keys)) == [(updated_key, 21)]
    assert 0 < count_scanned_rows(store.read(TOTALS, matching=lookup_keys)) < 50_000
