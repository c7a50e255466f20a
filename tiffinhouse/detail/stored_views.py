"""Business entity views for reports, read from loaded warehouse tables to avoid parsing JSON."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import Table, cdm, dds
from tiffinhouse.detail.orders import IS_CLOSED
from tiffinhouse.detail.views import DetailViews
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.sources.folder import open_tables
from tiffinhouse.storage.warehouse import Warehouse


class StoredViews(DetailViews):
    """Views over the stored detail layer, falling back to staging only for fields it does not store."""

    def mart(self, table: Table) -> DataFrame:
        """Read the materialized mart."""
        return self.read(table)

    @cached_property
    def product_names(self) -> DataFrame:
        """Each product's `restaurant_id`, `product_id` and `product_name`."""
        return self.read(dds.DM_PRODUCTS).select(*dds.DM_PRODUCTS.key, "product_name")

    @cached_property
    def closed_orders(self) -> DataFrame:
        """The closed orders in `dm_orders`, with their `order_date`."""
        dates = self.read(dds.DM_TIMESTAMPS).selectExpr(
            "id AS timestamp_id", "date AS order_date"
        )
        return lookup_join(
            self.read(dds.DM_ORDERS).filter(IS_CLOSED), dates, "timestamp_id"
        )

    @cached_property
    def closed_sales(self) -> DataFrame:
        """The sales facts for closed orders, with the natural `product_id` and the product's `restaurant_id`."""
        products = self.read(dds.DM_PRODUCTS).selectExpr(
            "id AS product", "restaurant_id", "product_id"
        )
        sales = lookup_join(
            self.read(dds.FCT_PRODUCT_SALES).withColumnRenamed("product_id", "product"),
            products,
            "product",
        )
        orders = self.closed_orders.selectExpr(
            "id AS order_id", "user_id", "order_date"
        )
        return lookup_join(sales, orders, "order_id", "inner")

    def dated_delivery_facts(self) -> DataFrame:
        """Return all `fct_delivery` rows with their `delivery_key` and nullable `courier_id` and `delivery_ts`."""
        deliveries = self.read(dds.DM_DELIVERIES).selectExpr(
            "id AS delivery_id", "delivery_key", "courier_id", "delivery_ts_id"
        )
        timestamps = self.read(dds.DM_DELIVERY_TS).selectExpr(
            "id AS delivery_ts_id", "delivery_ts"
        )
        return lookup_join(
            self.read(dds.FCT_DELIVERY).join(deliveries, "delivery_id"),
            timestamps,
            "delivery_ts_id",
        )

    def payable_deliveries(self, *columns: str) -> DataFrame:
        """Return the delivery facts that have a matching courier and a delivery timestamp."""
        if columns:
            return super().payable_deliveries(*columns)
        couriers = self.read(dds.DM_COURIER).selectExpr(
            "id AS courier_id", "id_courier AS courier_key"
        )
        return lookup_join(
            self.dated_delivery_facts().filter("delivery_ts IS NOT NULL"),
            couriers,
            "courier_id",
            "inner",
        )


def open_views(spark: SparkSession, path: str) -> DetailViews:
    """Return stored views if `path` is a warehouse with both marts, otherwise views derived from its staging tables."""
    tables = open_tables(spark, path)
    if isinstance(tables, Warehouse) and all(map(tables.exists, cdm.TABLES)):
        return StoredViews(tables.snapshot())
    return DetailViews(tables)
