"""Tests that Hadoop configuration propagates to tasks. All endpoints and credentials are fake."""

from unittest import mock

import pytest
from pyarrow import fs

from termtrail.sinks.archives import write_archives
from termtrail.sources import archives, file_systems
from termtrail.sources.files import list_files
from tests.support import (
    assert_rows,
    at,
    encode_index,
    compress_text,
    write_archive,
    write_file,
)


@pytest.fixture
def configure(spark):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    modified_keys = []

    def set_hadoop_conf(values: dict[str, str]) -> None:
        for key, value in values.items():
            modified_keys.append(key)
            hadoop_conf.set(key, value)

    yield set_hadoop_conf
    for key in modified_keys:
        hadoop_conf.unset(key)


def test_s3_uses_bucket_endpoint_and_credentials(spark, configure):
    configure(
        {
            "fs.s3a.endpoint": "store.test:9000",
            "fs.s3a.endpoint.region": "test-1",
            "fs.s3a.access.key": "general",
            "fs.s3a.secret.key": "made=up",
            "fs.s3a.bucket.crawl.access.key": "special",
            "fs.s3a.bucket.crawl.connection.ssl.enabled": "false",
        }
    )
    subtree_fs = file_systems.make_folder_opener(spark)("s3a://crawl/2024 03")
    _, (options,) = subtree_fs.base_fs.__reduce__()
    assert subtree_fs.base_path == "crawl/2024 03/"
    assert options.items() >= {
        ("endpoint_override", "store.test:9000"),
        ("region", "test-1"),
        ("access_key", "special"),
        ("secret_key", "made=up"),
        ("scheme", "http"),
    }


def test_hdfs_uses_configured_nameservice(spark, configure):
    configure({"dfs.nameservices": "main"})
    with mock.patch.object(
        fs, "HadoopFileSystem", return_value=fs.LocalFileSystem()
    ) as mock_hdfs:
        assert (
            file_systems.make_folder_opener(spark)("hdfs://main/crawl").base_path
            == "/crawl/"
        )
    assert mock_hdfs.call_args.args == ("main", 0)
    assert mock_hdfs.call_args.kwargs["extra_conf"]["dfs.nameservices"] == "main"


def test_reads_archives_with_custom_scheme(spark, tmp_path, custom_root, monkeypatch):
    monkeypatch.setattr(archives, "MAX_FETCH_BYTES", 50)
    texts = [f"text {i}" for i in range(40)]
    write_archive(tmp_path / "a b/c%20d/x", texts)
    write_file(tmp_path / "short", compress_text("one") + b"..")
    write_file(tmp_path / "short.idx", encode_index(11, 2**32 - 1, 0, 1))
    truncated_file_records = [
        ("one", None),
        ("", "short_read"),
        ("", "incomplete"),
        ("", "short_read"),
    ]
    assert_rows(
        archives.read_indexed_documents(spark, custom_root),
        [("a b/c%20d/x", *doc, None) for doc in enumerate(texts)]
        + [
            ("short", record_no, *record)
            for record_no, record in enumerate(truncated_file_records)
        ],
    )


def test_list_files_with_custom_scheme_includes_empty_files_and_mtimes(
    spark, tmp_path, custom_root
):
    for name in ("top", "_hidden", "tree/a/b", "other"):
        write_file(tmp_path / name, b"" if name == "top" else b"123", at(2))
    files_df = list_files(spark, f"{custom_root}/[_t]*", companion=".idx").drop(
        "folder"
    )
    assert_rows(files_df, [("top", 0, at(2)), ("tree/a/b", 3, at(2))])


def test_write_archives_rejects_hadoop_only_scheme(spark, custom_root):
    docs_df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError, match="the scheme 'vault' is not one of file, hdfs"):
        write_archives(docs_df, f"{custom_root}/out")
