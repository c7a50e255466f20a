"""Compare each job's output with its equivalent DuckDB SQL query, where one exists."""

from importlib import import_module

import duckdb
import pytest

from tests.compare import collect_dicts, assert_same_rows
from tests.datasets import TABLES
from tiffinhouse.jobs import find_jobs

JOBS = find_jobs()
STATEMENTS = {
    name.lower(): statement
    for package in (
        "sources",
        "staging",
        "detail",
        "marts",
        "quality",
        "analytics",
        "streaming",
    )
    for name, statement in vars(
        import_module(f"tiffinhouse.{package}.duckdb_sql")
    ).items()
    if name.lower() in JOBS
}


def run_statement(statement, folder):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(statement)
        return result.columns, [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_duckdb_query(spark, dataset, name):
    folder = dataset("sf0.01").folder
    expected_columns, expected_rows = run_statement(STATEMENTS[name], folder)
    result_df = JOBS[name](spark, folder)
    assert result_df.columns == expected_columns
    assert_same_rows(collect_dicts(result_df), expected_rows)
