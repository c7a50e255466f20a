"""Business entity views for reports, derived directly from staging.

The views apply the detail layer's rules without writing tables or generating surrogate keys. Dimension attributes
needed by reports are retained from the first lookup instead of being joined back later.
"""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import Table, dds, stg
from tiffinhouse.detail import deliveries as courier_side
from tiffinhouse.detail import orders as order_side
from tiffinhouse.detail.load import LoadInputs, Load
from tiffinhouse.functions.sql import add_optimizer_barrier
from tiffinhouse.operators.constraints import filter_valid_rows
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.sources.folder import open_tables
from tiffinhouse.staging import records
from tiffinhouse.storage.warehouse import Tables


class DetailViews:
    """Views equivalent to an initial detail-layer load from the given staging tables."""

    def __init__(self, tables: Tables) -> None:
        self._inputs = LoadInputs(tables, order_side.ORDER_LOADS)

    @classmethod
    def of_staging(cls, spark: SparkSession, path: str) -> Self:
        """Create views over the staging tables in a warehouse or folder."""
        return cls(open_tables(spark, path))

    def read(self, table: Table) -> DataFrame:
        """Read an underlying table."""
        return self._inputs.read(table)

    def mart(self, table: Table) -> DataFrame | None:
        """Return the materialized mart, or None if it must be computed."""
        return None

    def _loaded(self, load: Load) -> DataFrame:
        return load.winners(
            filter_valid_rows(load.table, load.candidates(self._inputs))
        )

    @cached_property
    def users(self) -> DataFrame:
        """The rows of `dm_users`."""
        return self._loaded(order_side.USERS)

    @cached_property
    def restaurants(self) -> DataFrame:
        """The rows of `dm_restaurants`."""
        return self._loaded(order_side.RESTAURANTS)

    @cached_property
    def menu(self) -> DataFrame:
        """The valid menu items; a menu may contain duplicate products."""
        menu_items = filter_valid_rows(
            dds.DM_RESTAURANTS,
            records.restaurants_with_menus(self.read(stg.RESTAURANT_DOCS)),
        )
        products = menu_items.selectExpr(
            "source_id AS restaurant_id",
            "position",
            "product_id",
            "product_name",
            "product_price",
        )
        return filter_valid_rows(dds.DM_PRODUCTS, add_optimizer_barrier(products))

    @cached_property
    def product_keys(self) -> DataFrame:
        """The distinct (`restaurant_id`, `product_id`) pairs."""
        return self.menu.select(*dds.DM_PRODUCTS.key).distinct()

    @cached_property
    def product_names(self) -> DataFrame:
        """Each product's `restaurant_id`, `product_id` and `product_name`."""
        menu_items = self.menu.select(*dds.DM_PRODUCTS.key, "position", "product_name")
        return order_side.PRODUCTS.winners(menu_items).drop("position")

    @cached_property
    def couriers(self) -> DataFrame:
        """Each `courier_key` with its current `courier_name`."""
        return self._loaded(courier_side.COURIERS).selectExpr(
            "id_courier AS courier_key", "name AS courier_name"
        )

    @property
    def order_heads(self) -> DataFrame:
        """All staged order headers with their latest status, before dimension lookups."""
        return self._inputs.records(order_side.ORDER_HEADERS)

    @cached_property
    def orders(self) -> DataFrame:
        """The rows of `dm_orders`, with `order_date` and the source document's `source_id`, `object_id` and `cost`."""
        timestamps = filter_valid_rows(
            dds.DM_TIMESTAMPS,
            order_side.TIMESTAMPS.candidates(self._inputs).drop("time"),
        )
        joined = order_side.join_order_dimensions(
            self.order_heads, self.users, self.restaurants, timestamps
        )
        valid_orders = filter_valid_rows(dds.DM_ORDERS, joined).drop(
            "user_key", "restaurant_key", "status_ts", "timestamp_id"
        )
        return order_side.ORDERS.winners(valid_orders)

    @cached_property
    def closed_orders(self) -> DataFrame:
        """The orders with status `CLOSED`."""
        return self.orders.filter(order_side.IS_CLOSED)

    def sales_of(self, orders: DataFrame | None = None) -> DataFrame:
        """Return sales facts keyed by `order_key`, natural `product_id` and the product's `restaurant_id`.

        If `orders` is given, inner join to it and keep its columns. Otherwise, include sales for unknown orders too.
        """
        lines = filter_valid_rows(
            dds.FCT_PRODUCT_SALES,
            order_side.to_sale_lines(self._inputs.records(order_side.PAYMENT_LINES)),
        )
        if orders is not None:
            lines = lookup_join(lines, orders, "order_key", "inner")
        return order_side.get_latest_sales_by_natural_key(lines, self.product_keys)

    @cached_property
    def closed_sales(self) -> DataFrame:
        """The sales facts for closed orders, with the order's `user_id`, `order_date` and a numeric `order_id`."""
        return self.sales_of(
            self.closed_orders.selectExpr(
                "order_key", "source_id AS order_id", "user_id", "order_date"
            )
        )

    def deliveries(self, *columns: str) -> DataFrame:
        """Return the latest version for each non-null `delivery_key`, with `source_id` and the given columns."""
        versions = records.deliveries(self.read(stg.DELIVERY_DOCS))
        projected = versions.select(
            "delivery_key", *courier_side.VERSION_ORDER, *columns
        )
        return courier_side.get_latest_delivery_versions(
            add_optimizer_barrier(projected)
        )

    def delivery_facts(self, *columns: str) -> DataFrame:
        """Return the `deliveries` with non-null `sum`, `rate` and `tip_sum`."""
        return filter_valid_rows(
            dds.FCT_DELIVERY, self.deliveries(*dds.DELIVERY_MEASURES, *columns)
        )

    def payable_deliveries(self, *columns: str) -> DataFrame:
        """Return the `delivery_facts` eligible for payout: those with a known `courier_key` and a `delivery_ts`."""
        facts = self.delivery_facts("courier_key", "delivery_ts", *columns).filter(
            "delivery_ts IS NOT NULL"
        )
        return lookup_join(
            facts, self.couriers.select("courier_key"), "courier_key", "inner"
        )
