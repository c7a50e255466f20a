"""Reconcile order amounts across the three source systems."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog.table import TOTAL_TYPE
from tiffinhouse.detail.views import DetailViews
from tiffinhouse.functions.sql import named_exprs
from tiffinhouse.operators.joins import lookup_join

_RECONCILIATION_STATUS_SQL = """CASE
    WHEN cost IS NULL THEN 'no_cost'
    WHEN sales_total IS NULL THEN 'no_sales'
    WHEN delivery_sum IS NULL THEN 'no_delivery'
    WHEN sales_total != cost THEN 'sales_differ'
    WHEN delivery_sum != round(cost) THEN 'delivery_differs'
    ELSE 'agreed'
END"""


def order_amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each closed order's cost with its payment total and delivery amount to find which system disagrees.

    `verdict` identifies the first missing amount or, if none is missing, the first that differs from the order cost.
    """
    views = DetailViews.of_staging(spark, folder)
    sales = (
        views.sales_of()
        .groupBy("order_key")
        .agg(*named_exprs(sales_total=f"CAST(sum(total_sum) AS {TOTAL_TYPE})"))
    )
    # An order references its latest delivery even if that delivery's measures were rejected.
    stored_sum_sql = "IF(rate IS NULL OR tip_sum IS NULL, NULL, sum)"
    deliveries = (
        views.deliveries("order_key", "sum", "rate", "tip_sum")
        .groupBy(*named_exprs(object_id="order_key"))
        .agg(*named_exprs(delivery_sum=f"max_by({stored_sum_sql}, source_id)"))
    )
    joined = lookup_join(
        views.closed_orders.join(sales, "order_key", "left"), deliveries, "object_id"
    )
    return joined.selectExpr(
        "order_key",
        "cost AS order_cost",
        "sales_total",
        "delivery_sum",
        f"{_RECONCILIATION_STATUS_SQL} AS verdict",
    )
