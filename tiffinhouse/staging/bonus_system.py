"""Incrementally load the bonus system's ranks, accounts and outbox events into staging, each with its own id cursor."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import src, stg
from tiffinhouse.functions.sql import create_literal_df
from tiffinhouse.operators.constraints import (
    ConstraintViolation,
    drop_rejected_rows,
    count_rejections,
    flag_invalid_rows,
)
from tiffinhouse.operators.merge import insert, upsert, with_upsert_actions
from tiffinhouse.operators.ranking import keep_max_per_key
from tiffinhouse.sources.folder import Folder
from tiffinhouse.sources.increments import (
    ACCOUNTS_WORKFLOW,
    EVENTS_WORKFLOW,
    RANKS_WORKFLOW,
    rows_after_id,
)
from tiffinhouse.storage.quarantine import REJECTION_COLUMN, append_new_rejects
from tiffinhouse.storage.scratch import checkpoint
from tiffinhouse.storage.state import Cursors, save_state
from tiffinhouse.storage.warehouse import Tables, Transaction, Warehouse

log = logging.getLogger(__name__)

RANK_BATCH_SIZE = 1_000
# Deduplication keeps the latest read of each event; the other columns are deterministic tie-breakers.
READ_ORDER = ("read_ts", "event_value", "event_ts", "event_type")


def _get_max_id_and_reject_count(flagged: DataFrame) -> tuple[int | None, int]:
    """Return the maximum id among valid rows and the number of rejected rows."""
    return flagged.selectExpr(
        f"max(id) FILTER (WHERE {REJECTION_COLUMN} IS NULL)",
        f"count({REJECTION_COLUMN})",
    ).first()


def _save_cursor(transaction: Transaction, workflow: str, last_id: int | None) -> None:
    if last_id is not None:
        save_state(transaction, {workflow: {"last_loaded_id": last_id}})


def load_rank_batch(
    transaction: Transaction, ranks: DataFrame, batch_size: int
) -> int | None:
    """Upsert the next batch of ranks after the stored cursor and return the new cursor, or None if the batch is empty.

    Ranks determine every customer's bonus, so an invalid one raises `ConstraintViolation` and is not quarantined.
    """
    transaction.lock(stg.BONUS_RANKS)
    cursor = Cursors(transaction).id(RANKS_WORKFLOW)
    batch = checkpoint(
        flag_invalid_rows(stg.BONUS_RANKS, rows_after_id(ranks, cursor, batch_size))
    )
    last_id, reject_count = _get_max_id_and_reject_count(batch)
    if reject_count:
        raise ConstraintViolation(stg.BONUS_RANKS, count_rejections(batch)[1])
    if last_id is not None:
        upsert(transaction, stg.BONUS_RANKS, batch)
    _save_cursor(transaction, RANKS_WORKFLOW, last_id)
    return last_id


def load_rank_batches(
    warehouse: Warehouse, ranks: DataFrame, batch_size: int
) -> Iterator[int]:
    """Load all pending ranks in batches, yielding the cursor after each commit."""
    while True:
        with warehouse.transaction() as transaction:
            cursor = load_rank_batch(transaction, ranks, batch_size)
        if cursor is None:
            return
        yield cursor


def load_ranks(warehouse: Warehouse, ranks: DataFrame) -> None:
    """Load all new ranks. A failed batch is retried row by row so the cursor stops just before the invalid rank."""
    try:
        cursors = list(load_rank_batches(warehouse, ranks, RANK_BATCH_SIZE))
    except ConstraintViolation:
        cursors = list(load_rank_batches(warehouse, ranks, batch_size=1))
    log.info("Loaded %d batches of ranks", len(cursors))


def load_accounts(transaction: Transaction, accounts: DataFrame) -> None:
    """Append new accounts with surrogate ids. The table has no merge key, so only the cursor prevents duplicates."""
    transaction.lock(stg.BONUS_USERS)
    new_accounts = rows_after_id(accounts, Cursors(transaction).id(ACCOUNTS_WORKFLOW))
    last_id = new_accounts.selectExpr("max(id)").first()[0]
    if last_id is not None:
        insert(
            transaction,
            stg.BONUS_USERS,
            new_accounts.withColumnRenamed("id", "source_id"),
            id_order=["source_id"],
        )
    _save_cursor(transaction, ACCOUNTS_WORKFLOW, last_id)


def frozen_up_to(tables: Tables) -> int:
    """Return the id at or below which staged events are immutable."""
    return Cursors(tables).id(EVENTS_WORKFLOW, default=0)


def load_events(
    transaction: Transaction, outbox: DataFrame, strict: bool = False
) -> DataFrame:
    """Upsert outbox events into staging by id and return the changes.

    New events are always inserted, but existing events are updated only if their id is above the cursor. Incomplete
    rows are quarantined, or raise `ConstraintViolation` if `strict` is set.
    """
    table = stg.BONUS_EVENTS
    transaction.lock(table)
    flagged = checkpoint(flag_invalid_rows(table, outbox))
    last_id, reject_count = _get_max_id_and_reject_count(flagged)
    if reject_count and strict:
        raise ConstraintViolation(table, count_rejections(flagged)[1])
    if reject_count:
        append_new_rejects(transaction, table, flagged)
    batch = keep_max_per_key(drop_rejected_rows(flagged), ["id"], READ_ORDER)
    changes = upsert(
        transaction, table, batch, only_if=f"stored.id > {frozen_up_to(transaction)}"
    )
    _save_cursor(transaction, EVENTS_WORKFLOW, last_id)
    return changes


def load_outbox(
    warehouse: Warehouse, sources: Tables, strict: bool = False
) -> DataFrame:
    """Run `load_events` in a single transaction."""
    with warehouse.transaction() as transaction:
        return load_events(transaction, sources.read(src.OUTBOX_FEED), strict)


def load_bonus_system(warehouse: Warehouse, sources: Tables) -> None:
    """Load ranks, accounts and events in that order, stopping at the first failure."""
    load_ranks(warehouse, sources.read(src.BONUS_RANKS))
    with warehouse.transaction() as transaction:
        load_accounts(transaction, sources.read(src.BONUS_USERS))
    load_outbox(warehouse, sources)


def stg_ranks_load(spark: SparkSession, folder: str, batch_size: int = 1) -> DataFrame:
    """Load bonus ranks until a batch fails validation, and return each staged rank with its run number."""
    sources = Folder(spark, folder)
    warehouse = sources.as_warehouse()
    cursor_literals = []
    try:
        for cursor in load_rank_batches(
            warehouse, sources.read(src.BONUS_RANKS), batch_size
        ):
            cursor_literals.append(f"{cursor}L")
    except ConstraintViolation as violation:
        log.warning("Loading ranks ended early: %s", violation)
    run_number_sql = f"size(filter(array({', '.join(cursor_literals)}), reached -> reached < id)) + 1"
    return warehouse.read(stg.BONUS_RANKS).selectExpr(
        "*", f"{run_number_sql} AS run_number"
    )


def stg_bonus_users_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append new bonus accounts to staging, then rerun the load to show that the cursor makes it idempotent."""
    sources = Folder(spark, folder)
    warehouse = sources.as_warehouse()
    for _ in range(2):
        with warehouse.transaction() as transaction:
            load_accounts(transaction, sources.read(src.BONUS_USERS))
    return warehouse.read(stg.BONUS_USERS)


def stg_bonus_events_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the bonus outbox and label every staged event as 'inserted', 'updated', 'frozen' or 'kept'."""
    sources = Folder(spark, folder)
    warehouse = sources.as_warehouse()
    changes = load_outbox(warehouse, sources)
    events = warehouse.read(stg.BONUS_EVENTS).drop(*stg.BONUS_EVENTS.lineage)
    return with_upsert_actions(
        events, changes, "action", "kept", changed="updated", same="updated"
    )


def stg_bonus_system_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three bonus system loads and report the cursor and row count before and after for each."""
    sources = Folder(spark, folder)
    warehouse = sources.as_warehouse()
    steps = {
        RANKS_WORKFLOW: stg.BONUS_RANKS,
        ACCOUNTS_WORKFLOW: stg.BONUS_USERS,
        EVENTS_WORKFLOW: stg.BONUS_EVENTS,
    }
    cursors_before = Cursors(warehouse)
    rows_before = {table: warehouse.read(table).count() for table in steps.values()}
    try:
        load_bonus_system(warehouse, sources)
    except ConstraintViolation as violation:
        log.warning("The bonus system run ended early: %s", violation)
    cursors_after = Cursors(warehouse)
    metric_columns = dict.fromkeys(
        ("cursor_before", "cursor_after", "rows_before", "rows_after"), "bigint"
    )
    rows = [
        (
            step,
            workflow,
            cursors_before.id(workflow),
            cursors_after.id(workflow),
            rows_before[table],
            warehouse.read(table).count(),
        )
        for step, (workflow, table) in enumerate(steps.items(), start=1)
    ]
    return create_literal_df(
        spark, {"step": "int", "workflow_key": "string", **metric_columns}, rows
    )
