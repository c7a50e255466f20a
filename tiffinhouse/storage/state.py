"""Load cursors and progress metadata. State tables have one row per workflow, so they are read and written in full."""

import json
from collections.abc import Mapping

from tiffinhouse.catalog import Table, stg
from tiffinhouse.functions.json_fields import (
    RAW,
    TEXT,
    as_timestamp,
    as_exact_int,
    parse_json_fields,
)
from tiffinhouse.functions.sql import create_literal_df
from tiffinhouse.storage.warehouse import Tables, Transaction

INITIAL_TIME_CURSOR = "2022-01-01 00:00:00"
INITIAL_ID_CURSOR = -1


def workflow_key(workflow_prefix: str) -> str:
    """Return the state table key for a staging workflow's cursor."""
    return f"{workflow_prefix}_origin_to_stg_workflow"


class Cursors:
    """Snapshot of the staging cursors. Missing or unparsable values are treated as unset."""

    def __init__(self, tables: Tables) -> None:
        fields = {"last_loaded_ts": TEXT, "last_loaded_id": RAW}
        cursors_df = parse_json_fields(
            tables.read(stg.LOAD_STATE), "workflow_settings", fields
        ).selectExpr(
            "workflow_key",
            f"CAST({as_timestamp('doc.last_loaded_ts')} AS string)",
            as_exact_int("doc.last_loaded_id"),
        )
        rows = cursors_df.collect()
        self._times = {key: last_ts for key, last_ts, _ in rows if last_ts is not None}
        self._ids = {key: last_id for key, _, last_id in rows if last_id is not None}

    def has_time(self, workflow: str) -> bool:
        """Return whether the workflow has a stored timestamp cursor."""
        return workflow in self._times

    def time(self, workflow: str) -> str:
        """Return the workflow's last loaded timestamp as a string."""
        return self._times.get(workflow, INITIAL_TIME_CURSOR)

    def id(self, workflow: str, default: int | None = INITIAL_ID_CURSOR) -> int | None:
        """Return the workflow's last loaded ID."""
        return self._ids.get(workflow, default)


def save_state(
    transaction: Transaction,
    settings: Mapping[str, Mapping],
    table: Table = stg.LOAD_STATE,
) -> None:
    """Upsert the settings of the given workflows, leaving other workflows unchanged."""
    transaction.lock(table)
    existing_rows = {
        row.workflow_key: tuple(row) for row in transaction.read(table).collect()
    }
    rows = dict(existing_rows)
    for key, values in settings.items():
        row_id = (
            rows[key][0]
            if key in rows
            else max((row[0] for row in rows.values()), default=0) + 1
        )
        rows[key] = (row_id, key, json.dumps(values))
    if rows != existing_rows:
        transaction.overwrite(
            table, create_literal_df(transaction.spark, table.columns, rows.values())
        )
