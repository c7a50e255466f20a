"""Customer reports: cohort retention, approximate distinct counts, and linked accounts."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.analytics.finance import rollup_by_restaurant_and_month
from tiffinhouse.catalog import Table, stg
from tiffinhouse.detail.stored_views import open_views
from tiffinhouse.functions.sql import named_exprs
from tiffinhouse.functions.times import month_start
from tiffinhouse.operators.components import connected_components
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.sources.folder import open_tables
from tiffinhouse.staging import records
from tiffinhouse.storage.scratch import checkpoint
from tiffinhouse.storage.warehouse import Warehouse

# 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_SKETCH_PRECISION = 14

CUSTOMER_SKETCHES = Table(
    "cdm",
    "customer_sketches",
    {
        "restaurant_id": "bigint",
        "month_start": "date",
        "orders_count": "bigint",
        "sketch": "binary",
    },
    key=("restaurant_id", "month_start"),
)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly customer retention for cohorts defined by the week of first purchase.

    Only closed orders are included. Both windows run on weekly aggregates, so a partition has at most one row per week.
    """
    orders = open_views(spark, folder).closed_orders
    weekly_orders = orders.groupBy(
        "user_id", *named_exprs(week="trunc(order_date, 'WEEK')")
    ).count()
    with_cohort = weekly_orders.selectExpr(
        "*", "min(week) OVER (PARTITION BY user_id) AS cohort_week"
    )
    cohort_activity = with_cohort.groupBy(
        "cohort_week",
        *named_exprs(week_number="int(datediff(week, cohort_week) DIV 7)"),
    ).agg(*named_exprs(active_users="count(*)", orders_count="sum(count)"))
    cohort_users = (
        "first(active_users) OVER (PARTITION BY cohort_week ORDER BY week_number)"
    )
    return cohort_activity.selectExpr(
        "cohort_week",
        "week_number",
        f"{cohort_users} AS cohort_users",
        "active_users",
        "orders_count",
        f"active_users / {cohort_users} AS retention",
    )


def approx_restaurant_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per restaurant and month from stored HyperLogLog sketches.

    Distinct counts are not additive, but sketches can be merged, so rollups do not need to rescan the orders.
    """
    orders = open_views(spark, folder).closed_orders
    sketches = orders.groupBy(
        "restaurant_id", *named_exprs(month_start=month_start("order_date"))
    ).agg(
        *named_exprs(
            orders_count="count(*)",
            sketch=f"hll_sketch_agg(user_id, {_SKETCH_PRECISION})",
        )
    )
    return rollup_by_restaurant_and_month(
        Warehouse.scratch(spark).publish(CUSTOMER_SKETCHES, sketches),
        orders_count="sum(orders_count)",
        customers="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def group_linked_accounts(users: DataFrame, user_addresses: DataFrame) -> DataFrame:
    """Group the distinct `user_key` values in `users` that are connected by a shared `address` in `user_addresses`.

    Linking each user to the address's minimum `user_key` connects them with one edge per user instead of one per pair.
    """
    distinct_pairs = checkpoint(user_addresses.select("user_key", "address").distinct())
    min_user_per_address = distinct_pairs.groupBy("address").agg(
        *named_exprs(a="min(user_key)")
    )
    components = connected_components(
        lookup_join(distinct_pairs, min_user_per_address, "address").selectExpr(
            "a", "user_key AS b"
        )
    )
    groups = components.groupBy("component").agg(
        *named_exprs(group_key="min(node)", group_size="count(*)")
    )
    linked_users = lookup_join(components, groups, "component").withColumnRenamed(
        "node", "user_key"
    )
    return users.join(linked_users, "user_key", "left").selectExpr(
        "user_key",
        "coalesce(group_key, user_key) AS group_key",
        "coalesce(group_size, 1) AS group_size",
    )


def linked_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers transitively linked by shared delivery addresses to detect households and possible bonus abuse.

    Addresses must match exactly. Each group is identified by its minimum customer key and may have a single member.
    """
    tables = open_tables(spark, folder)
    orders = records.orders(tables.read(stg.ORDER_DOCS)).selectExpr(
        "object_id AS order_key", "user_key"
    )
    order_users = checkpoint(orders.filter("user_key IS NOT NULL"))
    addresses = (
        records.deliveries(tables.read(stg.DELIVERY_DOCS))
        .filter("address != ''")
        .select("order_key", "address")
    )
    return group_linked_accounts(
        order_users.select("user_key").distinct(),
        lookup_join(addresses, order_users, "order_key", "inner"),
    )
