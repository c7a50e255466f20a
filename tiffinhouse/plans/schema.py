"""Initialize the warehouse schema by creating missing tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import WAREHOUSE_TABLES, Table
from tiffinhouse.functions.sql import create_literal_df, union_all
from tiffinhouse.sources.folder import Folder
from tiffinhouse.storage.warehouse import Warehouse


def create_missing_tables(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> list[Table]:
    """Create each missing table as an empty Parquet file with its schema, and return the created tables.

    Existing tables are never altered, so this is safe to run at any time.
    """
    missing_tables = [table for table in tables if not warehouse.exists(table)]
    with warehouse.transaction() as transaction:
        for table in missing_tables:
            # Write unpartitioned, because an empty table has no partition value to write the file under.
            transaction.write(
                replace(table, partition_by=None), transaction.read(table).limit(0)
            )
    return missing_tables


def row_counts(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> dict[Table, int]:
    """Count the stored rows of every table in a single job."""
    table_names_df = union_all(
        warehouse.read(table).selectExpr(f"'{table.full_name}' AS name")
        for table in tables
    )
    counts = dict(table_names_df.groupBy("name").count().collect())
    return {table: counts.get(table.full_name, 0) for table in tables}


def warehouse_schema_init(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize all three layers twice over a folder's staging tables, and report which tables each run created."""
    warehouse = Folder(spark, folder).as_warehouse()
    report_rows = []
    for run_number in (1, 2):
        created_tables = create_missing_tables(warehouse)
        counts = row_counts(warehouse)
        report_rows += [
            (run_number, table.layer, table.name, table in created_tables, row_count)
            for table, row_count in counts.items()
        ]
    schema = {
        "run_number": "int",
        "layer": "string",
        "table_name": "string",
        "created": "boolean",
        "row_count": "bigint",
    }
    return create_literal_df(spark, schema, report_rows)
