"""Tests that each report with a reference SQL statement matches that statement's output."""

import sys

import pytest

from termtrail.cli import REPORTS
from tests import awkward_tables
from tests.support import assert_rows, rows, run_sql

STATEMENTS = {
    name: statement
    for name, report in REPORTS.items()
    if (
        statement := getattr(
            sys.modules[report.__module__], f"{name.upper()}_SQL", None
        )
    )
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    awkward_tables.write(folder, empty=True)
    return str(folder)


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_reference_sql(spark, data_dir, name):
    result = REPORTS[name](spark, data_dir)
    expected = run_sql(data_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_rows(result, expected)


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_empty_tables(spark, empty_dir, name):
    corpus_total = [(None, 0, 0)] if name == "approx_host_vocabulary" else []
    assert rows(REPORTS[name](spark, empty_dir)) == corpus_total
