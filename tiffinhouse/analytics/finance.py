"""Financial reports on the two marts. They sum the rounded daily and monthly values to reconcile with amounts paid."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog.table import TOTAL_TYPE
from tiffinhouse.detail.stored_views import open_views
from tiffinhouse.functions.sql import named_exprs, union_all
from tiffinhouse.functions.times import month_start
from tiffinhouse.marts.payouts import monthly_payouts
from tiffinhouse.marts.settlement import daily_settlements

_ROLLUP_LEVEL_SQL = (
    "array('restaurant_month', 'restaurant', 'month', 'all')[int(grouping_id())]"
)


def _sum_or_zero(amount_sql: str) -> str:
    return f"CAST(coalesce(sum({amount_sql}), 0) AS {TOTAL_TYPE})"


def rollup_by_restaurant_and_month(df: DataFrame, **measures: str) -> DataFrame:
    """Aggregate over the cube of `restaurant_id` and `month_start`, labeling each grouping set in `rollup_level`."""
    cube = df.cube("restaurant_id", "month_start").agg(
        *named_exprs(rollup_level=_ROLLUP_LEVEL_SQL, **measures)
    )
    return cube.select("rollup_level", "restaurant_id", "month_start", *measures)


def settlement_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the settlement mart by restaurant and month, with subtotals and a grand total for accounting."""
    settlements = daily_settlements(open_views(spark, folder))
    return rollup_by_restaurant_and_month(
        settlements.selectExpr("*", f"{month_start('settlement_date')} AS month_start"),
        mart_rows="count(*)",
        orders_count="sum(orders_count)",
        **{
            name: _sum_or_zero(name)
            for name in (
                "orders_total_sum",
                "order_processing_fee",
                "restaurant_reward_sum",
            )
        },
    )


def platform_margin_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly platform margin: restaurant fees minus courier order pay.

    Tips and bonuses are pass-through amounts, so they are excluded from the margin.
    """
    views = open_views(spark, folder)
    settlements = daily_settlements(views).selectExpr(
        "*",
        "year(settlement_date) AS settlement_year",
        "month(settlement_date) AS settlement_month",
    )
    payouts = monthly_payouts(views).select(
        "settlement_year",
        "settlement_month",
        "courier_key",
        "courier_order_sum",
        "courier_reward_sum",
    )
    grouped_by_month = union_all([settlements, payouts]).groupBy(
        "settlement_year", "settlement_month"
    )
    return grouped_by_month.agg(
        *named_exprs(
            restaurants="count(DISTINCT restaurant_id)",
            couriers="count(courier_key)",
            sales_sum=_sum_or_zero("orders_total_sum"),
            fee_sum=_sum_or_zero("order_processing_fee"),
            restaurant_reward_sum=_sum_or_zero("restaurant_reward_sum"),
            courier_order_sum=_sum_or_zero("courier_order_sum"),
            courier_reward_sum=_sum_or_zero("courier_reward_sum"),
            margin_sum=_sum_or_zero(
                "coalesce(order_processing_fee, -courier_order_sum)"
            ),
        )
    )
