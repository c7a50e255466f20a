"""Forecast each restaurant's settled orders per day.

A forecast is the restaurant's exponentially smoothed weekly level multiplied by the weekday's share of orders. Most
restaurants have too few orders to estimate day-of-week seasonality, so the weekday shares are computed across
the whole platform.
"""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import Table
from tiffinhouse.detail.stored_views import open_views
from tiffinhouse.functions.sql import named_exprs
from tiffinhouse.marts.settlement import daily_settlements
from tiffinhouse.models import HOLDOUT_START
from tiffinhouse.storage.scratch import checkpoint
from tiffinhouse.storage.warehouse import Warehouse

HORIZON_DAYS = 14
# Weight of each week relative to the following week.
WEEKLY_DECAY = 0.85

FORECASTS = Table(
    "cdm",
    "demand_forecasts",
    {"restaurant_id": "string", "forecast_date": "date", "forecast_orders": "double"},
    key=("restaurant_id", "forecast_date"),
)


def forecast_orders(daily_df: DataFrame, start_date: str) -> DataFrame:
    """Return `FORECASTS` rows starting at `start_date`, fitted on the daily settlements before that date."""
    orders_df = daily_df.selectExpr(
        "restaurant_id",
        "orders_count",
        f"datediff(settlement_date, DATE'{start_date}') AS day",
    )
    history_df = orders_df.filter("day < 0").selectExpr(
        "*", "(-day - 1) DIV 7 AS weeks_ago", "pmod(day, 7) AS weekday"
    )
    weighted_sum_sql = f"sum(orders_count * pow({WEEKLY_DECAY}, weeks_ago))"
    orders_by_weekday = dict(
        history_df.groupBy("weekday")
        .agg(*named_exprs(orders=weighted_sum_sql))
        .collect()
    )
    total = sum(orders_by_weekday.values()) or 1
    weekday_shares_sql = ", ".join(
        f"{orders_by_weekday.get(weekday, 0) / total!r}D" for weekday in range(7)
    )
    # Missing weeks count as zero orders, so normalize by the weights of all weeks since the restaurant's first row.
    total_weight_sql = (
        f"(1 - pow({WEEKLY_DECAY}, max(weeks_ago) + 1)) / (1 - {WEEKLY_DECAY})"
    )
    levels_df = history_df.groupBy("restaurant_id").agg(
        *named_exprs(level=f"{weighted_sum_sql} / ({total_weight_sql})")
    )
    return levels_df.selectExpr(
        "*", f"explode(sequence(0, {HORIZON_DAYS - 1})) AS day"
    ).selectExpr(
        "restaurant_id",
        f"date_add(DATE'{start_date}', day) AS forecast_date",
        f"level * array({weekday_shares_sql})[day % 7] AS forecast_orders",
    )


def restaurant_demand_forecast(
    spark: SparkSession, folder: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Forecast 14 days of settled orders per restaurant, alongside actuals and a seasonal naive baseline."""
    settlements_df = daily_settlements(open_views(spark, folder))
    daily_df = checkpoint(
        settlements_df.select("restaurant_id", "settlement_date", "orders_count")
    )
    forecasts_df = Warehouse.scratch(spark).publish(
        FORECASTS, forecast_orders(daily_df, holdout_start)
    )
    start_sql = f"DATE'{holdout_start}'"
    report_df = forecasts_df.selectExpr(
        "*",
        f"date_add({start_sql}, datediff(forecast_date, {start_sql}) % 7 - 7) AS naive_date",
    )
    for date_column, orders_column in (
        ("forecast_date", "actual"),
        ("naive_date", "naive"),
    ):
        report_df = report_df.join(
            daily_df.toDF("restaurant_id", date_column, orders_column),
            ["restaurant_id", date_column],
            "left",
        )
    return report_df.selectExpr(
        "restaurant_id",
        "forecast_date",
        "coalesce(actual, 0) AS actual_orders",
        "coalesce(naive, 0) AS naive_orders",
        "forecast_orders",
    )
