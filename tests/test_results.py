"""Compare exact job results with the brute-force reference warehouse and validate job output schemas."""

from pathlib import Path

import pytest

from tests.bruteforce import RESULTS, expected
from tests.compare import collect_dicts, assert_same_rows
from tiffinhouse.jobs import find_jobs
from tiffinhouse.sources.folder import Folder

JOBS = find_jobs()
EXPECTED_SCHEMAS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("job_columns.txt").read_text().splitlines()
)
SLOW_DATASETS = [
    pytest.param(name, marks=pytest.mark.slow) for name in ("empty", "odd", "sf0.01")
]


def run_job(spark, name, folder):
    """Run a job, validate its column names, order and types, and return the result."""
    result = JOBS[name](spark, folder)
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_SCHEMAS[name]
    return result


def assert_dense_ids(rows):
    """Assert that surrogate keys are consecutive from 1 and that newly inserted rows have the highest ones."""
    sorted_rows = sorted(rows, key=lambda row: row["id"])
    assert [row["id"] for row in sorted_rows] == list(range(1, len(rows) + 1))
    is_new = [row.get("row_state") == "inserted" for row in sorted_rows]
    assert is_new == sorted(is_new)


@pytest.mark.parametrize("name", ["settlement_report", "courier_payouts"])
def test_mart_loads_handle_nulls_and_duplicates(spark, dataset, name):
    inputs = dataset("odd")
    assert_same_rows(
        collect_dicts(run_job(spark, name, inputs.folder)), expected(name, inputs.data)
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - RESULTS.keys()))
def test_jobs_without_reference_results_match_expected_schema(spark, dataset, name):
    run_job(spark, name, Folder(spark, dataset("empty").folder).as_warehouse().root)
