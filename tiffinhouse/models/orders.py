"""Predict order closing time and cancellation from the features available when an order is opened."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import stg
from tiffinhouse.functions.sql import add_optimizer_barrier, named_exprs
from tiffinhouse.functions.times import minutes_between
from tiffinhouse.models import HOLDOUT_START
from tiffinhouse.models.linear import LinearModel
from tiffinhouse.sources.folder import open_tables
from tiffinhouse.staging import records
from tiffinhouse.storage.scratch import new_scratch_path

_CATEGORICAL_FEATURES = {
    "restaurant": "restaurant_key",
    "customer": "user_key",
    "channel": "channel",
    "hour": "string(hour(opened_ts))",
    "daypart": "string((hour(opened_ts) + 2) % 24 DIV 8)",
}
_COST_FEATURE = {"cost": "ln(1 + abs(cost)) - ln(1000)"}

# Log-transform the label so the fit targets the median and is not skewed by orders that stay open for hours.
CLOSING_TIME_MODEL = LinearModel(
    "ln(actual_minutes)", _CATEGORICAL_FEATURES, _COST_FEATURE, shrinkage=2.0
)
CANCELLATION_MODEL = LinearModel(
    "cancelled", _CATEGORICAL_FEATURES, _COST_FEATURE, shrinkage=20.0
)


def _get_opened_orders(spark: SparkSession, folder: str, **outcome: str) -> DataFrame:
    orders_df = records.orders(open_tables(spark, folder).read(stg.ORDER_DOCS))
    derived_columns = named_exprs(
        order_key="object_id",
        opened_ts=records.first_status_time_sql("OPEN"),
        **outcome,
    )
    projected_df = add_optimizer_barrier(
        orders_df.select(
            *derived_columns, "restaurant_key", "user_key", "channel", "cost"
        )
    )
    return projected_df.filter("opened_ts IS NOT NULL")


def delivery_time_model(
    spark: SparkSession, folder: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Train a model of the minutes from order opening to closing, and score the holdout orders."""
    orders_df = _get_opened_orders(
        spark, folder, closed_ts=records.first_status_time_sql("CLOSED")
    ).filter("closed_ts > opened_ts")
    examples_df = orders_df.selectExpr(
        "*", f"{minutes_between('opened_ts', 'closed_ts')} AS actual_minutes"
    )
    scored_df = CLOSING_TIME_MODEL.backtest(
        examples_df,
        "opened_ts",
        holdout_start,
        new_scratch_path(spark, "closing-time-model"),
    )
    return scored_df.selectExpr(
        "order_key", "opened_ts", "actual_minutes", "exp(estimate) AS predicted_minutes"
    )


def order_cancellation_model(
    spark: SparkSession, folder: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Train a classifier for whether a new order will be cancelled (and not settled), and score the holdout orders."""
    orders_df = _get_opened_orders(
        spark, folder, outcome=f"{records.latest_status_sql()}.status"
    )
    examples_df = orders_df.filter("outcome IN ('CLOSED', 'CANCELLED')").selectExpr(
        "*", "outcome = 'CANCELLED' AS cancelled"
    )
    scored_df = CANCELLATION_MODEL.backtest(
        examples_df,
        "opened_ts",
        holdout_start,
        new_scratch_path(spark, "cancellation-model"),
    )
    return scored_df.selectExpr(
        "order_key", "opened_ts", "cancelled", "estimate AS cancel_probability"
    )
