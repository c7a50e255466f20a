"""Store each table's rejected rows and rejection reasons in a quarantine table to prevent silent data loss."""

from pyspark.sql import DataFrame

from tiffinhouse.catalog import Table
from tiffinhouse.storage.warehouse import Transaction

REJECTION_COLUMN = "rejection"


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table that stores rows rejected from `table` as JSON records.

    `origin` identifies the source record, for loads that need to look it up and revalidate it.
    """
    columns = dict.fromkeys(("reason", "record", "origin"), "string")
    return Table(
        "quarantine",
        f"{table.layer}_{table.name}",
        columns,
        key=(),
        nullable=("origin",),
    )


def get_rejected_rows(flagged_df: DataFrame, origin_sql: str = "NULL") -> DataFrame:
    """Return the rows that failed validation, converted to the quarantine schema."""
    fields = ", ".join(
        f"`{name}`" for name in flagged_df.columns if name != REJECTION_COLUMN
    )
    options = "map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    return flagged_df.filter(f"{REJECTION_COLUMN} IS NOT NULL").selectExpr(
        f"{REJECTION_COLUMN} AS reason",
        f"to_json(struct({fields}), {options}) AS record",
        f"string({origin_sql}) AS origin",
    )


def append_rejects(
    transaction: Transaction, table: Table, flagged_df: DataFrame
) -> None:
    """Append rejected rows to the quarantine table, for loads that process each source row exactly once."""
    transaction.write(get_quarantine_table(table), get_rejected_rows(flagged_df))


def append_new_rejects(
    transaction: Transaction, table: Table, flagged_df: DataFrame
) -> None:
    """Append rejected rows that are not already quarantined, for loads that may reprocess source rows."""
    quarantine = get_quarantine_table(table)
    transaction.lock(quarantine)
    new_rejects_df = get_rejected_rows(flagged_df).join(
        transaction.read(quarantine).distinct(), ["reason", "record"], "left_anti"
    )
    if not transaction.version(quarantine).parts or not new_rejects_df.isEmpty():
        transaction.write(quarantine, new_rejects_df)
