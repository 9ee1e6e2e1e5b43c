"""Command-line interface with one subcommand per job. Options map to the job's keyword arguments."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from termtrail.jobs.archive_load import load_archives
from termtrail.jobs.archive_repair import repair_archives
from termtrail.jobs.best_query import run_best_query, update_best_queries
from termtrail.jobs.click_log_load import load_click_logs
from termtrail.jobs.document_frequency import (
    preview_document_frequency,
    run_document_frequency,
    update_document_frequency,
)
from termtrail.operators.clicks import Mode
from termtrail.plans import corpus, estimates, exports, graph, learned, search, traffic
from termtrail.session import build_session
from termtrail.sources.archives import audit_archives
from termtrail.sources.files import FILE_SCHEMA
from termtrail.storage.folders import published
from termtrail.streaming import feeds
from termtrail.streaming.alerts import raise_min_clicks_alerts
from termtrail.streaming.archive_pairing import (
    announce_new_files,
    load_arriving_archives,
)
from termtrail.streaming.bursts import detect_query_bursts
from termtrail.streaming.click_lines import load_click_lines, track_best_queries
from termtrail.streaming.document_frequency import track_document_frequency
from termtrail.streaming.fetch_clicks import match_clicks_to_fetches
from termtrail.streaming.hourly import publish_hourly_best_queries

REPORTS = {
    name: function
    for module in (corpus, traffic, search, estimates, graph, learned, exports)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each stream name to its job function and input feed schemas, in argument order.
STREAMS = {
    "document-frequency": (track_document_frequency, [feeds.DOCUMENT_FEED_SCHEMA]),
    "archive-load": (load_arriving_archives, [FILE_SCHEMA]),
    "click-load": (load_click_lines, [feeds.LINE_FEED_SCHEMA]),
    "best-query": (track_best_queries, [feeds.LINE_FEED_SCHEMA]),
    "hourly-best-query": (publish_hourly_best_queries, [feeds.CLICK_FEED_SCHEMA]),
    "min-clicks-alerts": (raise_min_clicks_alerts, [feeds.CLICK_FEED_SCHEMA]),
    "query-bursts": (detect_query_bursts, [feeds.CLICK_FEED_SCHEMA]),
    "clicks-after-fetch": (
        match_clicks_to_fetches,
        [feeds.FETCH_FEED_SCHEMA, feeds.CLICK_FEED_SCHEMA],
    ),
}


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


ARGUMENTS = {
    "input_path": {"help": "a file, folder or glob"},
    "output_path": {"help": "a folder that does not exist yet"},
    "store_path": {"help": "the folder of the job's stored tables"},
    "feed_path": {"help": "the folder of Parquet notices"},
    "feed_paths": {
        "nargs": "+",
        "help": "the folders in which the feeds' Parquet files appear",
    },
    "data_dir": {"help": "the folder that holds the tables as NAME.parquet"},
    "report": {
        "choices": sorted(REPORTS),
        "metavar": "report",
        "help": "one of %(choices)s",
    },
    "stream": {
        "choices": list(STREAMS),
        "metavar": "stream",
        "help": "one of %(choices)s",
    },
    "--bytes-per-split": {
        "type": _positive,
        "help": "compressed bytes per task (104857600)",
    },
    "--num-files": {
        "type": _positive,
        "help": "number of output files (follows the data)",
    },
    "--skip-unindexed": {
        "action": "store_true",
        "help": "leave out data files without an index",
    },
    "--min-clicks": {"type": int, "help": "clicks that a best query must have (1)"},
    "--mode": {"choices": get_args(Mode), "help": "how clicks are counted (exact)"},
    "--drop-malformed": {
        "action": "store_true",
        "help": "skip malformed lines instead of failing",
    },
    "--one-in": {"type": _positive, "help": "read one record in this many (10)"},
    "--days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "UTC days to load (all)",
    },
    "--through": {
        "type": date.fromisoformat,
        "help": "last UTC day to count (yesterday)",
    },
    "--interval": {
        "help": "time between batches, such as '5 minutes' (catch up, then stop)"
    },
    "--keep": {
        "help": "folder in which to keep the model, index or export behind the report"
    },
}


def write_audit(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write a Parquet table that flags archives with a missing file or a mismatched index."""
    with published(spark, output_path) as staging_path:
        audit_archives(spark, input_path).write.parquet(staging_path)


def write_preview(
    spark: SparkSession, input_path: str, output_path: str, **options
) -> None:
    """Write a Parquet table of document frequencies estimated from a sample of the records."""
    with published(spark, output_path) as staging_path:
        preview_document_frequency(spark, input_path, **options).write.parquet(
            staging_path
        )


def write_report(
    spark: SparkSession,
    report: str,
    data_dir: str,
    output_path: str,
    keep: str | None = None,
) -> None:
    """Run a built-in report on a directory of tables and write the result as Parquet."""
    if keep and "output_path" not in inspect.signature(REPORTS[report]).parameters:
        raise ValueError(f"{report} stores nothing that could be kept")
    options = {"output_path": keep} if keep else {}
    with published(spark, output_path) as staging_path:
        REPORTS[report](spark, data_dir, **options).write.parquet(staging_path)


def run_stream(
    spark: SparkSession,
    stream: str,
    store_path: str,
    feed_paths: Sequence[str],
    **options,
) -> None:
    """Run a streaming job. Restarting with the same store resumes where it stopped."""
    job, schemas = STREAMS[stream]
    if len(feed_paths) != len(schemas):
        raise ValueError(
            f"{stream} takes {len(schemas)} feed(s), with the columns {schemas}"
        )
    sources = (feeds.read_feed(spark, *feed) for feed in zip(feed_paths, schemas))
    job(*sources, store_path, **options).awaitTermination()


# Maps each subcommand to its function and its space-separated ``ARGUMENTS`` keys.
COMMANDS: dict[str, tuple[Callable, str]] = {
    "document-frequency": (
        run_document_frequency,
        "input_path output_path --bytes-per-split --num-files --skip-unindexed",
    ),
    "best-query": (
        run_best_query,
        "input_path output_path --min-clicks --mode --num-files --drop-malformed",
    ),
    "update-frequencies": (
        update_document_frequency,
        "input_path store_path --bytes-per-split",
    ),
    "update-best-queries": (update_best_queries, "input_path store_path --through"),
    "load-archives": (load_archives, "input_path store_path --bytes-per-split"),
    "load-clicks": (load_click_logs, "input_path store_path --days"),
    "audit-archives": (write_audit, "input_path output_path"),
    "repair-archives": (repair_archives, "input_path output_path"),
    "preview-frequencies": (
        write_preview,
        "input_path output_path --one-in --bytes-per-split",
    ),
    "announce-files": (announce_new_files, "input_path feed_path"),
    "stream": (run_stream, "stream store_path feed_paths --interval"),
    "report": (write_report, "report data_dir output_path --keep"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Omitted options are suppressed, so the job's defaults apply."""
    parser = argparse.ArgumentParser(prog="termtrail")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        command = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        command.set_defaults(job=job)
        for argument in arguments.split():
            command.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    try:
        job(build_session(), **options)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"termtrail: {error}", file=sys.stderr)
        return 1
    return 0
