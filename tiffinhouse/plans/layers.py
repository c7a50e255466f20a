"""Run the detail layer and mart loads in dependency order."""

import logging
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import Table, dds, stg
from tiffinhouse.catalog.table import NOW
from tiffinhouse.concurrency import submit
from tiffinhouse.detail import deliveries, orders
from tiffinhouse.detail.increments import IncrementalLoader
from tiffinhouse.detail.load import LoadInputs, Load, Loader
from tiffinhouse.functions.json_fields import TEXT, as_timestamp, parse_json_fields
from tiffinhouse.functions.sql import union_all
from tiffinhouse.functions.times import round_to_second
from tiffinhouse.marts.payouts import PAYOUTS
from tiffinhouse.marts.settlement import SETTLEMENT
from tiffinhouse.memory import max_concurrent_loads, releasing_memory
from tiffinhouse.operators.constraints import enforce_constraints
from tiffinhouse.sources.folder import Folder
from tiffinhouse.storage.state import save_state
from tiffinhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

DETAIL_LOADS = (
    *deliveries.DELIVERY_LOADS,
    deliveries.DELIVERY_FACTS,
    *orders.SALES_LOADS,
)
MART_LOADS = (SETTLEMENT, PAYOUTS)

# Workflow keys that differ from their table name.
_PROGRESS_KEYS = {dds.DM_PRODUCTS: "dm_product"}


def run_loads(
    warehouse: Warehouse,
    loads: Sequence[Load],
    *,
    loader: Loader | None = None,
    audit: bool = False,
    run_id: str | None = None,
    afterwards: Callable[[Load], None] | None = None,
) -> dict[Table, DataFrame | None]:
    """Run each load in its own transaction once its dependencies in `loads` have committed.

    A failed load blocks only its downstream loads, and its exception is raised after the others have finished.
    Concurrency is limited by the session's heap size.

    Args:
        loader: Defaults to a full load from a snapshot of the staging layer taken at the start of the run.
        audit: Validate all constraints, including unique and foreign keys, on the written files before each commit.
        run_id: Identifies the run, so that a restart skips loads it has already committed.
        afterwards: Callback invoked after each load commits, without blocking downstream loads.

    Returns:
        The loader's result for each table, or None for a skipped load.
    """
    loader = loader or LoadInputs(warehouse, loads, staging=warehouse.snapshot())
    loads_by_table = {load.table: load for load in loads}
    dependencies = {
        table: load.needs & loads_by_table.keys()
        for table, load in loads_by_table.items()
    }
    load_futures: dict[Table, Future] = {}
    semaphore = threading.Semaphore(max_concurrent_loads(warehouse.spark))

    def run_load(load: Load) -> DataFrame | None:
        with semaphore:
            loader.prepare(load)
        for table in dependencies[load.table]:
            load_futures[table].result()
        with semaphore:
            return _commit_load(warehouse, load, loader, audit, run_id)

    def run_callback(load: Load) -> None:
        load_futures[load.table].result()
        afterwards(load)

    with releasing_memory(warehouse.spark), ThreadPoolExecutor(2 * len(loads)) as pool:
        for table in TopologicalSorter(dependencies).static_order():
            load_futures[table] = submit(
                pool, warehouse.spark, partial(run_load, loads_by_table[table])
            )
        callback_futures = [
            submit(pool, warehouse.spark, partial(run_callback, load))
            for load in loads
            if afterwards
        ]
    changes = {table: future.result() for table, future in load_futures.items()}
    for future in callback_futures:
        future.result()
    return changes


def _commit_load(
    warehouse: Warehouse, load: Load, loader: Loader, audit: bool, run_id: str | None
) -> DataFrame | None:
    table = load.table
    if run_id is not None and warehouse.mark(table.full_name) == run_id:
        log.info("Run %s has already loaded %s", run_id, table.full_name)
        return None
    with warehouse.transaction() as transaction:
        changes_df = loader.fill(transaction, load)
        if audit:
            enforce_constraints(transaction, table)
        if run_id is not None:
            transaction.set_mark(table.full_name, run_id)
    log.info("Loaded %s", table.full_name)
    return changes_df


def progress_key(table: Table) -> str:
    """Return a detail table's workflow key in the layer's state table."""
    return _PROGRESS_KEYS.get(table, table.name)


def record_progress(warehouse: Warehouse, run_id: str | None, load: Load) -> None:
    """Record a detail load's source freshness and run timestamp for monitoring."""
    marker_key = f"progress.{load.table.full_name}"
    if load.source is None or (
        run_id is not None and warehouse.mark(marker_key) == run_id
    ):
        return
    source_table = load.source.table
    freshness_df = warehouse.read(source_table).selectExpr(
        f"string({round_to_second(f'max({stg.get_timestamp_column(source_table)})')}) AS update_ts",
        f"string({round_to_second(NOW)}) AS `current_timestamp`",
    )
    settings = freshness_df.first().asDict()
    with warehouse.transaction() as transaction:
        save_state(transaction, {progress_key(load.table): settings}, dds.LOAD_STATE)
        transaction.set_mark(marker_key, run_id)


def run_incremental_loads(
    warehouse: Warehouse,
    loads: Sequence[Load],
    run_id: str | None = None,
    loader: Loader | None = None,
) -> None:
    """Run the loads incrementally, validating constraints and recording progress."""
    loader = loader or IncrementalLoader(warehouse)
    progress_callback = partial(record_progress, warehouse, run_id)
    run_loads(
        warehouse,
        loads,
        loader=loader,
        audit=True,
        run_id=run_id,
        afterwards=progress_callback,
    )


def detail_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build the detail layer from staging, and report each load's row count and recorded progress."""
    warehouse = Folder(spark, folder).as_warehouse()
    run_incremental_loads(warehouse, DETAIL_LOADS)
    workflow_keys_df = union_all(
        warehouse.read(load.table).selectExpr(
            f"'{progress_key(load.table)}' AS workflow_key"
        )
        for load in DETAIL_LOADS
    )
    progress_df = parse_json_fields(
        warehouse.read(dds.LOAD_STATE), "workflow_settings", {"update_ts": TEXT}
    )
    return progress_df.join(
        workflow_keys_df.groupBy("workflow_key").count(), "workflow_key", "left"
    ).selectExpr(
        "workflow_key",
        "coalesce(count, 0) AS row_count",
        f"{as_timestamp('doc.update_ts')} AS update_ts",
        "workflow_settings",
    )
