"""Load exported payment lines with evolving schemas into a single table with a fixed schema."""

from collections.abc import Mapping

from pyspark.sql.functions import lit

from tiffinhouse.catalog import Table, dds
from tiffinhouse.catalog.table import AMOUNT_TYPE, non_negative_checks, zero_defaults
from tiffinhouse.functions.sql import union_all
from tiffinhouse.operators.constraints import (
    drop_rejected_rows,
    flag_invalid_rows,
    with_defaults,
)
from tiffinhouse.operators.merge import upsert
from tiffinhouse.staging.records import LINE_MEASURES
from tiffinhouse.storage.quarantine import append_new_rejects
from tiffinhouse.storage.warehouse import Warehouse

PAYMENT_LINES = Table(
    "stg",
    "payment_lines",
    {
        "event_id": "bigint",
        "position": "int",
        "layout": "string",
        "quantity": "int",
        **dict.fromkeys(dds.SALE_AMOUNTS, AMOUNT_TYPE),
    },
    key=("event_id", "position"),
    checks=non_negative_checks(*LINE_MEASURES),
    defaults=zero_defaults(*LINE_MEASURES),
)


def load_payment_files(
    warehouse: Warehouse, paths_by_layout: Mapping[str, str]
) -> None:
    """Upsert payment lines from one Parquet directory per layout. Each line must appear in only one directory.

    Each directory is read with its own schema so that missing columns get the table's defaults. Merging the
    schemas would fill those columns with nulls, causing the rows to be rejected.
    """
    layout_dfs = (
        with_defaults(
            PAYMENT_LINES,
            warehouse.spark.read.parquet(path).withColumn("layout", lit(layout)),
        )
        for layout, path in paths_by_layout.items()
    )
    flagged_df = flag_invalid_rows(PAYMENT_LINES, union_all(layout_dfs))
    with warehouse.transaction() as transaction:
        upsert(transaction, PAYMENT_LINES, drop_rejected_rows(flagged_df))
        append_new_rejects(transaction, PAYMENT_LINES, flagged_df)
