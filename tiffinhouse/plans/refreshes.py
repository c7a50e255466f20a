"""Preview the changes that the next load makes to a stored table.

Each function builds its table from a folder's staging tables, ingests its upstream sources, merges again, and
returns the stored rows with a `row_state`: 'inserted', 'changed', 'same', or 'stale' for a row that the second
load did not produce. Nothing is deleted, so stale rows keep their values.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import Table, cdm, dds, stg
from tiffinhouse.catalog.table import TOTAL_TYPE
from tiffinhouse.concurrency import run_concurrently
from tiffinhouse.detail import deliveries, listings, orders
from tiffinhouse.detail.load import Load
from tiffinhouse.detail.reloads import FullLoader
from tiffinhouse.marts.payouts import PAYOUT_LOADS
from tiffinhouse.marts.restatement import ADJUSTMENTS, restate_settlement
from tiffinhouse.marts.settlement import SETTLEMENT_LOADS
from tiffinhouse.operators.merge import with_upsert_actions
from tiffinhouse.plans.layers import run_loads
from tiffinhouse.sources.folder import Folder
from tiffinhouse.sources.increments import RESTAURANTS
from tiffinhouse.staging.bonus_system import load_outbox
from tiffinhouse.staging.courier_service import load_courier_service
from tiffinhouse.staging.order_system import load_order_system
from tiffinhouse.storage.warehouse import Tables, Warehouse

type StagingLoad = Callable[[Warehouse, Tables], Mapping[Table, DataFrame]]


def _load_events(warehouse: Warehouse, sources: Tables) -> dict[Table, DataFrame]:
    return {stg.BONUS_EVENTS: load_outbox(warehouse, sources)}


def _build_and_stage(
    spark: SparkSession,
    folder: str,
    loads: Sequence[Load],
    *staging_loads: StagingLoad,
    listed: Table | None = None,
) -> tuple[Warehouse, FullLoader]:
    """Run `loads` once and ingest the sources into staging. Return the warehouse and the loader for the next run.

    The initial run reads the folder's own staging tables, so the sources can be ingested concurrently.
    """
    sources = Folder(spark, folder)
    warehouse = sources.as_warehouse()
    loader = FullLoader.of(warehouse, sources)
    initial_run = partial(run_loads, warehouse, loads, loader=loader)
    _, *staging_results = run_concurrently(
        spark,
        [initial_run, *(partial(load, warehouse, sources) for load in staging_loads)],
    )
    return warehouse, loader.after(
        {
            table: changes_df
            for result in staging_results
            for table, changes_df in result.items()
        },
        listed,
    )


def _refresh(
    spark: SparkSession,
    folder: str,
    table: Table,
    loads: Sequence[Load],
    *staging_loads: StagingLoad,
) -> tuple[Warehouse, DataFrame]:
    """Build, ingest the sources and rerun `loads`. Return the warehouse and the second run's changes to `table`."""
    warehouse, loader = _build_and_stage(
        spark, folder, loads, *staging_loads, listed=table
    )
    return warehouse, run_loads(warehouse, loads, loader=loader)[table]


def _with_row_state(df: DataFrame, changes_df: DataFrame) -> DataFrame:
    return with_upsert_actions(df, changes_df, "row_state", untouched="stale")


def dm_products_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Show how pending menus change the stored products: prices are overwritten, and removed products become stale."""
    loads = (orders.RESTAURANTS, orders.PRODUCTS)
    load_menus = partial(load_order_system, collections=[RESTAURANTS])
    warehouse, changes_df = _refresh(spark, folder, dds.DM_PRODUCTS, loads, load_menus)
    return _with_row_state(warehouse.read(dds.DM_PRODUCTS), changes_df)


def dm_orders_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Show how pending documents and pages change the stored orders; rejected orders' foreign keys may now resolve."""
    loads = (*deliveries.DELIVERY_LOADS, *orders.ORDER_LOADS)
    warehouse, changes_df = _refresh(
        spark, folder, dds.DM_ORDERS, loads, load_order_system, load_courier_service
    )
    return _with_row_state(listings.list_orders(warehouse), changes_df)


def fct_product_sales_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Show how pending events and documents change the sales facts; a payment may now match a late-arriving order."""
    table = dds.FCT_PRODUCT_SALES
    warehouse, changes_df = _refresh(
        spark, folder, table, orders.SALES_LOADS, load_order_system, _load_events
    )
    return _with_row_state(listings.list_sales(warehouse), changes_df)


def dm_deliveries_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert corrected deliveries and renamed couriers. A delivery with a null key never matches and is reinserted."""
    warehouse, changes_df = _refresh(
        spark,
        folder,
        dds.DM_DELIVERIES,
        deliveries.DELIVERY_LOADS,
        load_courier_service,
    )
    return _with_row_state(
        listings.list_deliveries(warehouse).drop("source_id"), changes_df
    )


def dm_delivery_ts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Append new delivery timestamps with the next ids, and list each row with the number of the load that added it."""
    table = dds.DM_DELIVERY_TS
    warehouse, changes_df = _refresh(
        spark, folder, table, [deliveries.DELIVERY_TIMES], load_courier_service
    )
    timestamps_df = _with_row_state(warehouse.read(table), changes_df)
    return timestamps_df.selectExpr(
        "id", "delivery_ts", "IF(row_state = 'inserted', 2, 1) AS load_number"
    )


def settlement_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Show which settlement days are inserted, updated or left stale by pending order system and outbox changes."""
    table = cdm.SETTLEMENT_REPORT
    warehouse, changes_df = _refresh(
        spark, folder, table, SETTLEMENT_LOADS, load_order_system, _load_events
    )
    return _with_row_state(warehouse.read(table), changes_df).drop("id")


def courier_payouts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Show which payouts the courier service's pending pages insert or update, with each payout's `reward_change`."""
    table = cdm.COURIER_PAYOUTS
    warehouse, changes_df = _refresh(
        spark, folder, table, PAYOUT_LOADS, load_courier_service
    )
    reward_deltas_df = changes_df.selectExpr(
        "id",
        "after.courier_reward_sum - coalesce(before.courier_reward_sum, 0) AS raise",
    )
    payouts_df = _with_row_state(warehouse.read(table), changes_df).join(
        reward_deltas_df, "id", "left"
    )
    return payouts_df.selectExpr(
        "* EXCEPT (id, courier_id, raise)",
        f"CAST(coalesce(raise, 0) AS {TOTAL_TYPE}) AS reward_change",
    )


def settlement_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending data, restate the changed months, and return the adjustments owed to or by restaurants."""
    warehouse, loader = _build_and_stage(
        spark, folder, SETTLEMENT_LOADS, load_order_system, _load_events
    )
    run_loads(warehouse, orders.SALES_LOADS, loader=loader)
    restate_settlement(warehouse)
    return warehouse.read(ADJUSTMENTS)
