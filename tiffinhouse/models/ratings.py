"""Predict which completed deliveries will fall in the lowest pay tier, so pay can be accrued before ratings arrive."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import stg
from tiffinhouse.detail.stored_views import open_views
from tiffinhouse.functions.money import TIERS
from tiffinhouse.functions.sql import named_exprs
from tiffinhouse.functions.times import minutes_between
from tiffinhouse.models import HOLDOUT_START
from tiffinhouse.models.linear import LinearModel
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.staging import records
from tiffinhouse.storage.scratch import new_scratch_path


def _relative_wait(start_column: str, baseline_minutes: int) -> str:
    """Return a SQL expression for the log ratio of time until delivery to `baseline_minutes`.

    The ratio is clipped to [0.25, 4]. Non-positive durations yield null.
    """
    minutes_sql = minutes_between(start_column, "delivery_ts")
    return f"IF({minutes_sql} > 0, ln(least(greatest({minutes_sql} / {baseline_minutes}, 0.25), 4)), NULL)"


LOW_RATING_MODEL = LinearModel(
    "low_rating",
    {"courier": "courier_key", "restaurant": "restaurant_key"},
    {
        "wait": _relative_wait("opened_ts", 40),
        "ride": _relative_wait("picked_up_ts", 20),
    },
    shrinkage=10.0,
)


def low_rating_model(
    spark: SparkSession, folder: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Train a classifier for ratings below 4 on courier, restaurant and wait time, and score the holdout deliveries."""
    views = open_views(spark, folder)
    deliveries_df = views.delivery_facts("courier_key", "order_key", "delivery_ts")
    rated_df = deliveries_df.filter(
        "rate BETWEEN 1 AND 5 AND delivery_ts IS NOT NULL"
    ).selectExpr(
        "delivery_key",
        "delivery_ts",
        "courier_key",
        "order_key",
        f"rate < {TIERS[0].below} AS low_rating",
    )
    time_columns = named_exprs(
        opened_ts=records.first_status_time_sql("OPEN"),
        picked_up_ts=records.first_status_time_sql("DELIVERING"),
    )
    orders_df = records.orders(views.read(stg.ORDER_DOCS)).select(
        *named_exprs(order_key="object_id"), "restaurant_key", *time_columns
    )
    examples_df = lookup_join(rated_df, orders_df, "order_key")
    scored_df = LOW_RATING_MODEL.backtest(
        examples_df,
        "delivery_ts",
        holdout_start,
        new_scratch_path(spark, "low-rating-model"),
    )
    return scored_df.selectExpr(
        "delivery_key", "delivery_ts", "low_rating", "estimate AS low_probability"
    )
