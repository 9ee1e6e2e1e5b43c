import inspect
import subprocess
import sys
from pathlib import Path

import pytest

from termtrail import cli
from termtrail.storage.store import Store
from termtrail.streaming.document_frequency import FREQUENCIES
from termtrail.streaming.feeds import DOCUMENT_FEED_SCHEMA
from tests.support import at, read_output_files, rows, write_archive, write_file


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_arguments_match_job_signature(command):
    job, arg_spec = cli.COMMANDS[command]
    param_names = [arg.lstrip("-").replace("-", "_") for arg in arg_spec.split()]
    inspect.signature(job).bind(**dict.fromkeys(["spark", *param_names]))


def test_best_query_options(run, tmp_path):
    write_file(tmp_path / "in.log", b"a\th\na\th\nb\th\nno url\nc\tg\n")
    options = [
        "--mode",
        "legacy",
        "--min-clicks",
        0,
        "--num-files",
        1,
        "--drop-malformed",
    ]
    assert run("best-query", tmp_path / "in.log", tmp_path / "out", *options) == 0
    assert read_output_files(tmp_path / "out") == [[b"g\t\t0\n", b"h\ta\t1\n"]]
    assert run("best-query", tmp_path / "in.log", tmp_path / "out", *options) == 1


def test_report_keep_option_retains_stored_table(spark, run, awkward_dir, tmp_path):
    output_dir = f"{tmp_path}/out"
    keep_dir = f"{tmp_path}/kept"
    assert (
        run("report", "inverted_index", awkward_dir, output_dir, "--keep", keep_dir)
        == 0
    )
    assert rows(spark.read.parquet(output_dir)) == rows(spark.read.parquet(keep_dir))
    assert (
        run(
            "report",
            "tokenize",
            awkward_dir,
            tmp_path / "other",
            "--keep",
            tmp_path / "x",
        )
        == 1
    )


def test_stream_command_processes_feed(spark, run, tmp_path):
    docs_df = spark.createDataFrame([(1, None, at(0), "word")], DOCUMENT_FEED_SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/feed")
    assert (
        run("stream", "document-frequency", tmp_path / "store", tmp_path / "feed") == 0
    )
    assert rows(Store(spark, f"{tmp_path}/store").read(FREQUENCIES)) == [
        ("word", 1, at(0))
    ]


def test_failed_run_exits_nonzero_and_reports_cause(tmp_path):
    write_archive(tmp_path / "in/fine", ["a"])
    write_file(tmp_path / "in/orphan", b"")
    args = ["document-frequency", tmp_path / "in", tmp_path / "out"]
    result = subprocess.run(
        [sys.executable, "-m", "termtrail", *args],
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "orphan has no index" in result.stderr
    assert not (tmp_path / "out").exists()
