"""Build a single table and its dependencies in a scratch warehouse from a folder of staging tables.

Each function returns the stored table. Rejected rows are written to that warehouse's quarantine.
"""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import cdm, dds
from tiffinhouse.detail import deliveries, listings, orders
from tiffinhouse.detail.load import Load
from tiffinhouse.marts.payouts import PAYOUT_LOADS
from tiffinhouse.marts.settlement import SETTLEMENT_LOADS
from tiffinhouse.plans.layers import run_loads
from tiffinhouse.sources.folder import Folder
from tiffinhouse.storage.warehouse import Warehouse


def build_scratch_warehouse(
    spark: SparkSession, folder: str, *loads: Load
) -> Warehouse:
    """Create a scratch warehouse over the folder's staging tables and run the given loads in it."""
    warehouse = Folder(spark, folder).as_warehouse()
    run_loads(warehouse, loads)
    return warehouse


def dm_users(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user dimension: staged users that have an id, a login and a name, keyed by staging id."""
    return build_scratch_warehouse(spark, folder, orders.USERS).read(dds.DM_USERS)


def dm_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Build the restaurant dimension: staged restaurants that have an id and a name, valid from their last update."""
    return build_scratch_warehouse(spark, folder, orders.RESTAURANTS).read(
        dds.DM_RESTAURANTS
    )


def dm_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Build the time dimension: order dates within the allowed year range, split into calendar fields."""
    return build_scratch_warehouse(spark, folder, orders.TIMESTAMPS).read(
        dds.DM_TIMESTAMPS
    )


def dm_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension: one row per restaurant and menu item with a name and a valid price."""
    return build_scratch_warehouse(
        spark, folder, orders.RESTAURANTS, orders.PRODUCTS
    ).read(dds.DM_PRODUCTS)


def dm_courier(spark: SparkSession, folder: str) -> DataFrame:
    """Build the courier dimension: one row per courier, with the latest name."""
    return build_scratch_warehouse(spark, folder, deliveries.COURIERS).read(
        dds.DM_COURIER
    )


def dm_delivery_address(spark: SparkSession, folder: str) -> DataFrame:
    """Build the address dimension: one row per distinct delivery address string."""
    return build_scratch_warehouse(spark, folder, deliveries.ADDRESSES).read(
        dds.DM_DELIVERY_ADDRESS
    )


def dm_delivery_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the delivery time dimension: distinct timestamps with chronological ids, and a final row for unknowns."""
    return build_scratch_warehouse(spark, folder, deliveries.DELIVERY_TIMES).read(
        dds.DM_DELIVERY_TS
    )


def dm_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Build the delivery dimension: the latest version of each delivery, linked to courier, address and time."""
    return listings.list_deliveries(
        build_scratch_warehouse(spark, folder, *deliveries.DELIVERY_LOADS)
    ).drop("courier_name")


def dm_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order dimension: each order's latest status, linked to user, restaurant, time and delivery."""
    return listings.list_orders(
        build_scratch_warehouse(
            spark, folder, *deliveries.DELIVERY_LOADS, *orders.ORDER_LOADS
        )
    )


def fct_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact table: the latest valid payment line per order and product."""
    return listings.list_sales(
        build_scratch_warehouse(spark, folder, *orders.SALES_LOADS)
    )


def fct_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Build the delivery fact table: each delivery's order value, rating and tip, rounded to integers."""
    return listings.list_delivery_facts(
        build_scratch_warehouse(
            spark, folder, *deliveries.DELIVERY_LOADS, deliveries.DELIVERY_FACTS
        )
    )


def settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the settlement mart: sales, platform fee and payout per restaurant and day."""
    return (
        build_scratch_warehouse(spark, folder, *SETTLEMENT_LOADS)
        .read(cdm.SETTLEMENT_REPORT)
        .drop("id")
    )


def courier_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the payout mart: each courier's deliveries, rating, pay and tips per month."""
    return (
        build_scratch_warehouse(spark, folder, *PAYOUT_LOADS)
        .read(cdm.COURIER_PAYOUTS)
        .drop("id", "courier_id")
    )
