"""Arrow file systems configured from Hadoop settings, for Python tasks that stream to new files."""

import functools
import re
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import SparkSession

# Matches the Hadoop configuration keys that are forwarded to tasks.
FS_SETTING_PATTERN = r"^(fs\.s3a|fs\.gs|fs\.azure\.account|dfs)\."
# Maps Arrow's S3 arguments to the equivalent Hadoop keys under ``fs.s3a.``.
S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "region": "endpoint.region",
    "endpoint_override": "endpoint",
}

Settings = dict[str, str]


def _connect_s3(bucket: str, settings: Settings) -> tuple[fs.FileSystem, str]:
    def get_setting(key: str) -> str | None:
        return settings.get(f"fs.s3a.bucket.{bucket}.{key}") or settings.get(
            f"fs.s3a.{key}"
        )

    options = {
        option: value
        for option, key in S3_OPTIONS.items()
        if (value := get_setting(key))
    }
    if get_setting("connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    return fs.S3FileSystem(**options), bucket


def _connect_gcs(bucket: str, settings: Settings) -> tuple[fs.FileSystem, str]:
    return fs.GcsFileSystem(project_id=settings.get("fs.gs.project.id")), bucket


def _connect_azure(authority: str, settings: Settings) -> tuple[fs.FileSystem, str]:
    container, _, host = authority.partition("@")
    key = settings.get(f"fs.azure.account.key.{host}")
    return fs.AzureFileSystem(host.partition(".")[0], account_key=key), container


def _connect_hdfs(authority: str, settings: Settings) -> tuple[fs.FileSystem, str]:
    host, _, port = authority.partition(":")
    return (
        fs.HadoopFileSystem(host or "default", int(port or 0), extra_conf=settings),
        "",
    )


# Maps each URI scheme to a factory: (authority, settings) -> (file system, path prefix).
CONNECTORS = {
    "file": lambda authority, settings: (fs.LocalFileSystem(), ""),
    "hdfs": _connect_hdfs,
    "gs": _connect_gcs,
    **dict.fromkeys(("s3", "s3a", "s3n"), _connect_s3),
    **dict.fromkeys(("abfs", "abfss"), _connect_azure),
}


def require_supported_scheme(folder: str) -> None:
    """Fail fast, rather than in every task, if the folder's URI scheme has no Arrow connector."""
    if (scheme := folder.partition(":")[0]) not in CONNECTORS:
        raise ValueError(
            f"cannot open {folder}: the scheme {scheme!r} is not one of {', '.join(CONNECTORS)}"
        )


def open_folder(folder: str, settings: Settings) -> fs.FileSystem:
    """Return an Arrow file system rooted at ``folder``, a path in ``Location`` format."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", folder
    ).groups("")
    filesystem, root = CONNECTORS[scheme](authority, settings)
    return fs.SubTreeFileSystem(root + path or "/", filesystem)


def make_folder_opener(spark: SparkSession) -> Callable[[str], fs.FileSystem]:
    """Bind ``open_folder`` to the session's endpoints and credentials for use in tasks."""
    sc = spark.sparkContext
    conf_entries = (
        sc._jsc.hadoopConfiguration()
        .getValByRegex(FS_SETTING_PATTERN)
        .entrySet()
        .toArray()
    )
    # Transferring one joined string over Py4J is much faster than one object per setting.
    serialized = (
        getattr(sc._jvm, "scala.Predef").genericWrapArray(conf_entries).mkString("\0")
    )
    settings = dict(entry.split("=", 1) for entry in serialized.split("\0") if entry)
    return functools.partial(open_folder, settings=settings)
