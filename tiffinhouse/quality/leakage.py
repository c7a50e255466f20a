"""Trace amounts from the sources to the marts and report where and why they are excluded."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import cdm, dds, stg
from tiffinhouse.catalog.table import TOTAL_TYPE
from tiffinhouse.detail.deliveries import VERSION_ORDER
from tiffinhouse.detail.orders import IS_CLOSED, LINE_VERSION_ORDER
from tiffinhouse.detail.views import DetailViews
from tiffinhouse.functions.money import order_pay, tip_pay
from tiffinhouse.functions.sql import named_exprs, sum_columns, union_all
from tiffinhouse.marts import payouts, settlement
from tiffinhouse.operators.constraints import flag_invalid_rows
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.ranking import keep_max_per_key
from tiffinhouse.staging import records
from tiffinhouse.storage.quarantine import REJECTION_COLUMN
from tiffinhouse.storage.scratch import checkpoint

_UNPAID_REASON_SQL = f"""CASE
    WHEN delivery_key IS NULL THEN 'no_key'
    WHEN length(delivery_key) > {dds.MAX_DELIVERY_KEY_LENGTH} THEN 'key_too_long'
    WHEN sum IS NULL OR rate IS NULL OR tip_sum IS NULL THEN 'bad_measure'
    WHEN courier_name IS NULL THEN 'unknown_courier'
    WHEN delivery_ts IS NULL THEN 'no_time'
    WHEN {REJECTION_COLUMN} IS NOT NULL THEN 'month_rejected'
END"""

_COUNTED_LINE_OUTCOME_SQL = f"""CASE
    WHEN order_status IS NULL THEN 'unknown_order'
    WHEN menus IS NULL THEN 'unknown_product'
    WHEN NOT {IS_CLOSED} THEN 'order_not_closed'
    ELSE 'on_several_menus'
END"""


def unpaid_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List deliveries excluded from courier payouts, with the first matching reason and the unpaid amount, if known.

    Superseded versions are omitted, and each record with a null key counts as a separate delivery. The last reason
    checked is that the mart rejects the courier's entire month, e.g. when an outlier rating invalidates the average.
    """
    views = DetailViews.of_staging(spark, folder)
    versions = records.deliveries(views.read(stg.DELIVERY_DOCS)).selectExpr(
        "* EXCEPT (address, order_key, raw_rate)",
        "IF(delivery_key IS NULL, source_id, NULL) AS keyless",
    )
    latest = lookup_join(
        keep_max_per_key(versions, ["delivery_key", "keyless"], VERSION_ORDER),
        views.couriers,
        "courier_key",
    )
    with_month = checkpoint(latest.select("*", *named_exprs(**payouts.MONTH)))
    payable = with_month.selectExpr("*", f"NULL AS {REJECTION_COLUMN}").filter(
        f"{_UNPAID_REASON_SQL} IS NULL"
    )
    monthly_payouts = flag_invalid_rows(
        cdm.COURIER_PAYOUTS,
        payouts.pay_out(payouts.monthly_totals(payable, "courier_key"), "courier_key"),
    )
    join_keys = ["courier_key", *payouts.MONTH]
    return (
        lookup_join(
            with_month,
            monthly_payouts.select(*join_keys, REJECTION_COLUMN).dropna(),
            join_keys,
        )
        .selectExpr(
            "source_id",
            "delivery_key",
            "courier_key",
            f"{_UNPAID_REASON_SQL} AS reason",
            f"CAST({order_pay('rate', 'sum')} + {tip_pay('tip_sum')} AS {TOTAL_TYPE}) AS pay_at_stake",
        )
        .filter("reason IS NOT NULL")
    )


def payment_settlement_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payment line counts and amounts by outcome to reconcile the paid and settled totals.

    A line is 'invalid' if a value is missing or negative, and 'superseded' if a later valid line has the same order
    and product. Remaining lines that are not 'unknown_order', 'unknown_product' or 'order_not_closed' fan out to one
    sale per menu listing the product. Sales are either 'settled' (the mart's total) or 'day_rejected' by the mart.
    'on_several_menus' is a negative adjustment that offsets the fan-out, so all outcomes sum to the amount paid.
    """
    views = DetailViews.of_staging(spark, folder)
    is_valid = " AND ".join(
        [
            "order_key IS NOT NULL",
            "product_id IS NOT NULL",
            *(f"{name} >= 0" for name in records.LINE_MEASURES),
        ]
    )
    lines = records.lines(views.read(stg.BONUS_EVENTS))
    latest_amounts_sql = f"max_by(struct({', '.join(records.LINE_SUMS)}), struct({', '.join(LINE_VERSION_ORDER)}))"
    line_groups = lines.groupBy(
        "order_key", "product_id", *named_exprs(is_valid=f"({is_valid}) IS TRUE")
    ).agg(
        *named_exprs(
            lines="count(*)", total="sum(total_sum)", newest=latest_amounts_sql
        )
    )
    orders = views.orders.selectExpr(
        "order_key", "order_status", "order_date AS settlement_date"
    )
    products = checkpoint(views.product_keys)
    menu_counts = products.groupBy("product_id").agg(*named_exprs(menus="count(*)"))
    enriched = lookup_join(
        lookup_join(line_groups, orders, "order_key"), menu_counts, "product_id"
    )
    classified = checkpoint(
        enriched.selectExpr(
            "*", f"IF(is_valid, {_COUNTED_LINE_OUTCOME_SQL}, 'invalid') AS fate"
        )
    )
    is_sold = "fate = 'on_several_menus'"
    adjustments = classified.selectExpr(
        "*", f"IF({is_sold}, int(1 - menus), 1) AS times"
    ).selectExpr(
        """stack(
            2,
            fate, IF(is_valid, times, lines), CAST(IF(is_valid, times * newest.total_sum, total) AS decimal(24,2)),
            'superseded', IF(is_valid, lines - 1, 0), CAST(total - newest.total_sum AS decimal(24,2))
        ) AS (outcome, lines, total)"""
    )
    sales = lookup_join(
        classified.filter(is_sold), products, "product_id", "inner"
    ).select(*settlement.DAY, "newest.*")
    agg_exprs = named_exprs(
        line_count="sum(lines)",
        total_sum=f"CAST(coalesce(sum(total), 0) AS {TOTAL_TYPE})",
    )
    return (
        union_all([adjustments, _sales_by_settlement_status(sales, views)])
        .filter("lines != 0")
        .groupBy("outcome")
        .agg(*agg_exprs)
    )


def _sales_by_settlement_status(sales: DataFrame, views: DetailViews) -> DataFrame:
    """Return the settlement outcome, line count and total amount for each restaurant and day."""
    daily_totals = sales.groupBy(*settlement.DAY).agg(
        *named_exprs(lines="count(*)", orders_count="0"),
        *sum_columns(*records.LINE_SUMS),
    )
    flagged = flag_invalid_rows(
        cdm.SETTLEMENT_REPORT,
        settlement.settle(daily_totals, views.restaurants, "lines", "total_sum"),
    )
    outcome = f"IF({REJECTION_COLUMN} IS NULL, 'settled', 'day_rejected')"
    return flagged.select(
        *named_exprs(outcome=outcome, lines="lines", total="total_sum")
    )
