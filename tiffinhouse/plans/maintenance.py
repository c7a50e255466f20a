"""Warehouse maintenance: audit table constraints and summarize quarantined rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import WAREHOUSE_TABLES, Table
from tiffinhouse.functions.sql import (
    create_literal_df,
    named_exprs,
    sum_columns,
    union_all,
)
from tiffinhouse.operators.constraints import (
    foreign_key_rules,
    row_rules,
    unique_rules,
    violations,
)
from tiffinhouse.plans.hourly import run_hourly
from tiffinhouse.sources.folder import open_tables
from tiffinhouse.storage.quarantine import get_quarantine_table
from tiffinhouse.storage.warehouse import Tables, Warehouse


def audit_constraints(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return one row per table and declared rule, with the number of stored rows or keys that violate it."""
    zero_counts = [
        (table.full_name, rule, 0)
        for table in tables
        for rule in (
            *row_rules(table, table.columns),
            *unique_rules(table),
            *foreign_key_rules(table),
        )
    ]
    snapshot = warehouse.snapshot()
    violation_dfs = (
        violations(table, snapshot.read(table), snapshot).selectExpr(
            f"'{table.full_name}' AS table_name", "rule AS rule_name", "violations"
        )
        for table in tables
    )
    schema = {"table_name": "string", "rule_name": "string", "violations": "bigint"}
    rules_df = create_literal_df(warehouse.spark, schema, zero_counts)
    return (
        union_all([rules_df, *violation_dfs])
        .groupBy("table_name", "rule_name")
        .agg(*sum_columns("violations"))
    )


def count_rejects_by_rule(
    warehouse: Tables, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Count quarantined rows by table and violated rule. A row may violate several rules."""
    rejects_df = union_all(
        warehouse.read(get_quarantine_table(table)).selectExpr(
            f"'{table.full_name}' AS table_name",
            "explode(split(reason, ',')) AS rule_name",
        )
        for table in tables
    )
    return rejects_df.groupBy("table_name", "rule_name").agg(
        *named_exprs(rejected_rows="count(*)")
    )


def _open_or_load_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open the warehouse at `folder`, or load the folder's tables into a scratch warehouse with one hourly run."""
    if isinstance(tables := open_tables(spark, folder), Warehouse):
        return tables
    warehouse = tables.as_warehouse()
    run_hourly(warehouse, tables)
    return warehouse


def warehouse_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check every declared constraint against the stored tables of all three layers to detect corrupt data.

    A folder of exports is first loaded into a scratch warehouse; its staging tables are imported without validation.
    """
    return audit_constraints(_open_or_load_warehouse(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count quarantined rows across all three layers, by table and violated rule.

    A folder of exports is first loaded into a scratch warehouse.
    """
    return count_rejects_by_rule(_open_or_load_warehouse(spark, folder))
