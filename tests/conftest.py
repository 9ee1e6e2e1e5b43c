"""Fixtures for the shared Spark session and the input data directories used by reports."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from termtrail.functions import compression
from termtrail.operators import joins, search, sketches
from termtrail.session import default_settings
from tests import awkward_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    # Allow one task retry to mimic a cluster. The time zone has a half-hour offset and a DST
    # transition within the data's date range, which exposes time-zone-dependent behavior.
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "6g")
        .config("spark.default.parallelism", "4")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(output_dir)
    return str(output_dir)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths on small inputs: salting, many ranges and no broadcasts."""
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 4)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(search, "DOCS_PER_SHARD", 16)
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 2)
    monkeypatch.setattr(compression, "BATCH_CHARS", 200)
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_data_conf):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Return the sample directory, or the edge-case directory with large-data paths forced."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def custom_root(spark, tmp_path):
    """Mount ``tmp_path`` under a filesystem scheme defined only in the session config."""
    mount_table = uuid.uuid4().hex
    filesystem_conf = {
        "fs.vault.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
        f"fs.viewfs.mounttable.{mount_table}.link./root": tmp_path.as_uri(),
    }
    with default_settings(spark, filesystem_conf):
        yield f"vault://{mount_table}/root"
