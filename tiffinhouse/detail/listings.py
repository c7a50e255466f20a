"""Human-readable listings of stored detail tables, with surrogate keys resolved to natural keys."""

from pyspark.sql import DataFrame

from tiffinhouse.catalog import dds
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.storage.warehouse import Tables


def list_deliveries(tables: Tables) -> DataFrame:
    """Return `dm_deliveries` joined to its courier, address and timestamp dimensions."""
    couriers = tables.read(dds.DM_COURIER).selectExpr(
        "id AS courier_id", "id_courier AS courier_key", "name AS courier_name"
    )
    df = lookup_join(tables.read(dds.DM_DELIVERIES), couriers, "courier_id")
    df = lookup_join(
        df,
        tables.read(dds.DM_DELIVERY_ADDRESS).withColumnRenamed("id", "address_id"),
        "address_id",
    )
    df = lookup_join(
        df,
        tables.read(dds.DM_DELIVERY_TS).withColumnRenamed("id", "delivery_ts_id"),
        "delivery_ts_id",
    )
    return df.selectExpr(
        "id",
        "source_id",
        "delivery_key",
        "courier_key",
        "courier_name",
        "address",
        "delivery_ts",
    )


def _with_delivery_key(tables: Tables, df: DataFrame) -> DataFrame:
    return lookup_join(
        df,
        tables.read(dds.DM_DELIVERIES).selectExpr("id AS delivery_id", "delivery_key"),
        "delivery_id",
    )


def list_orders(tables: Tables) -> DataFrame:
    """Return `dm_orders` with `delivery_id` resolved to `delivery_key`."""
    return _with_delivery_key(tables, tables.read(dds.DM_ORDERS)).drop("delivery_id")


def list_delivery_facts(tables: Tables) -> DataFrame:
    """Return `fct_delivery` with `delivery_id` resolved to `delivery_key`."""
    facts = _with_delivery_key(tables, tables.read(dds.FCT_DELIVERY))
    return facts.selectExpr("id", "delivery_key", *dds.DELIVERY_MEASURES)


def list_sales(tables: Tables) -> DataFrame:
    """Return `fct_product_sales` with the natural keys of each order and product."""
    orders = tables.read(dds.DM_ORDERS).selectExpr("id AS order_id", "order_key")
    products = tables.read(dds.DM_PRODUCTS).selectExpr(
        "id AS product_id", "restaurant_id", "product_id AS product_key"
    )
    sales = lookup_join(
        lookup_join(tables.read(dds.FCT_PRODUCT_SALES), orders, "order_id"),
        products,
        "product_id",
    )
    return sales.selectExpr(
        "id",
        "order_key",
        "restaurant_id",
        "product_key AS product_id",
        "count",
        *dds.SALE_AMOUNTS
    )
