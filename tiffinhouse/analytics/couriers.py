"""Reports on courier pay and performance."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import stg
from tiffinhouse.catalog.table import TOTAL_TYPE
from tiffinhouse.detail.stored_views import open_views
from tiffinhouse.functions.money import (
    TIERS,
    case_by_tier,
    order_pay,
    tier_pay,
    tier_share,
    tip_pay,
)
from tiffinhouse.functions.sql import named_exprs, sum_columns
from tiffinhouse.functions.times import period_index
from tiffinhouse.marts.payouts import MONTH, monthly_payouts
from tiffinhouse.operators.joins import broadcast_if_small, lookup_join
from tiffinhouse.operators.ordered import running_sum, scan_groups
from tiffinhouse.operators.ranking import top_n_per_group
from tiffinhouse.staging import records
from tiffinhouse.storage.scratch import checkpoint

SHIFT_BREAK_SECONDS = 2 * 3600
AUDIT_SAMPLE_SIZE = 3
RATING_ITERATIONS = 10
# Pseudo-count of zero-effect deliveries added to each estimate, to shrink small-sample effects towards zero.
RATING_SHRINKAGE = 5

_COURIER_MONTH_KEYS = ["courier_key", *MONTH]


def _tier_percent(rating_col: str) -> str:
    return case_by_tier(rating_col, lambda tier: tier.percent)


def _with_delivery_pay(deliveries: DataFrame) -> DataFrame:
    """Return each payable delivery with its tier, order pay and tip pay."""
    return deliveries.selectExpr(
        "delivery_key",
        "courier_key",
        "delivery_ts",
        "sum",
        "rate",
        "tip_sum",
        f"{_tier_percent('rate')} AS tier_percent",
        case_by_tier(
            "rate", lambda tier: f"{tier_share(tier, 'sum')} <= {tier.minimum}"
        )
        + " AS minimum_applied",
        f"CAST({order_pay('rate', 'sum')} AS {TOTAL_TYPE}) AS order_pay",
        f"CAST({tip_pay('tip_sum')} AS {TOTAL_TYPE}) AS tip_pay",
    )


def courier_payout_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Itemize courier payouts: one row per delivery, with its tier, pay, tip and month-to-date total.

    Each month's final running total equals the reward in the payout mart.
    """
    delivery_pay = _with_delivery_pay(open_views(spark, folder).payable_deliveries())
    running_totals = scan_groups(
        delivery_pay.select("*", *named_exprs(**MONTH)),
        _COURIER_MONTH_KEYS,
        ["delivery_ts", "delivery_key"],
        reward=running_sum("order_pay + tip_pay"),
    )
    return running_totals.selectExpr(
        *delivery_pay.columns, f"CAST(reward AS {TOTAL_TYPE}) AS reward_to_date"
    )


def courier_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each courier's deliveries into shifts at gaps of over two hours, and sum the earnings per shift.

    Deliveries are pre-aggregated into two-hour buckets, since such a gap cannot fall within one bucket. This limits
    the window's input to twelve rows per courier and day, regardless of delivery volume.
    """
    delivery_pay = _with_delivery_pay(open_views(spark, folder).payable_deliveries())
    time_buckets = delivery_pay.groupBy(
        "courier_key",
        *named_exprs(period=period_index("delivery_ts", SHIFT_BREAK_SECONDS)),
    ).agg(
        *named_exprs(
            first_ts="min(delivery_ts)",
            last_ts="max(delivery_ts)",
            deliveries="count(*)",
        ),
        *sum_columns("order_pay", "tip_pay"),
    )
    courier_window = "OVER (PARTITION BY courier_key ORDER BY period)"
    is_same_shift = f"first_ts - lag(last_ts) {courier_window} <= INTERVAL '{SHIFT_BREAK_SECONDS}' SECOND"
    with_start_flag = time_buckets.selectExpr(
        "*", f"IF({is_same_shift}, 0, 1) AS starts_shift"
    )
    with_shift_number = with_start_flag.selectExpr(
        "*", f"int(sum(starts_shift) {courier_window}) AS shift_number"
    )
    return with_shift_number.groupBy("courier_key", "shift_number").agg(
        *named_exprs(
            shift_start="min(first_ts)",
            shift_end="max(last_ts)",
            deliveries="sum(deliveries)",
            order_pay=f"CAST(sum(order_pay) AS {TOTAL_TYPE})",
            tip_pay=f"CAST(sum(tip_pay) AS {TOTAL_TYPE})",
        )
    )


def courier_tier_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare current courier pay, tiered by rounded ratings, with pay tiered by raw ratings or their monthly mean.

    Monthly pay is computed for all four tiers at once, so selecting a tier by mean rating needs no second pass.
    """
    monthly_totals = monthly_payouts(
        open_views(spark, folder),
        "raw_rate",
        raw_rate_sum="raw_rate",
        pay_raw_rate=order_pay("raw_rate", "sum"),
        moved_deliveries=f"int({_tier_percent('rate')} != {_tier_percent('raw_rate')})",
        **{f"pay_at_{tier.percent}": tier_pay(tier, "sum") for tier in TIERS},
    )
    pay_average_rate = case_by_tier(
        "raw_rate_sum", lambda tier: f"pay_at_{tier.percent}", count="orders_count"
    )
    return monthly_totals.selectExpr(
        *_COURIER_MONTH_KEYS,
        "courier_order_sum AS pay_stored_rate",
        f"CAST(pay_raw_rate AS {TOTAL_TYPE}) AS pay_raw_rate",
        f"CAST({pay_average_rate} AS {TOTAL_TYPE}) AS pay_average_rate",
        "moved_deliveries",
    )


def payout_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stratified sample of up to three deliveries per courier and month, with weights, for manual audits.

    Rows are selected by the SHA-256 hash of the delivery key, so the sample is reproducible and cannot be hand-picked.
    """
    deliveries = open_views(spark, folder).payable_deliveries()
    population = checkpoint(
        deliveries.select("delivery_key", "courier_key", *named_exprs(**MONTH), "sum")
    )
    sample = top_n_per_group(
        population,
        _COURIER_MONTH_KEYS,
        "sha2(delivery_key, 256)",
        AUDIT_SAMPLE_SIZE,
        "sample_rank",
    )
    stratum_counts = population.groupBy(*_COURIER_MONTH_KEYS).agg(
        *named_exprs(stratum_rows="count(*)")
    )
    return sample.join(stratum_counts, _COURIER_MONTH_KEYS).selectExpr(
        "delivery_key",
        *_COURIER_MONTH_KEYS,
        "sample_rank",
        "sum",
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {AUDIT_SAMPLE_SIZE}) AS sample_weight",
    )


def compute_adjusted_ratings(ratings: DataFrame) -> DataFrame:
    """Compute each courier's raw and restaurant-adjusted mean rating from `courier_key`, `restaurant_key` and `rate`.

    A rating is modelled as the global mean plus restaurant and courier effects, fitted by alternating least squares.
    Iterations run on one pre-aggregated row per courier-restaurant pair rather than on individual deliveries.
    """
    pair_totals = checkpoint(
        ratings.groupBy("courier_key", "restaurant_key").agg(
            *named_exprs(n="count(*)", rates="sum(rate)")
        )
    )
    keys = ("restaurant_key", "courier_key")
    effect_bytes = {
        key: f"count(DISTINCT {key}) * coalesce(max(octet_length({key})) + 32, 0)"
        for key in keys
    }
    global_stats = pair_totals.agg(
        *named_exprs(mean="coalesce(sum(rates) / sum(n), 0)", **effect_bytes)
    ).first()
    global_mean = f"{global_stats.mean!r}D"

    def fit_effects(key: str, with_other_effects: DataFrame) -> DataFrame:
        effect = (
            f"sum(rates - n * ({global_mean} + effect)) / (sum(n) + {RATING_SHRINKAGE})"
        )
        return with_other_effects.groupBy(key).agg(
            *named_exprs(
                effect=effect, deliveries="sum(n)", rate_avg="sum(rates) / sum(n)"
            )
        )

    def join_effects(key: str, effects: DataFrame) -> DataFrame:
        return lookup_join(
            pair_totals,
            broadcast_if_small(effects.select(key, "effect"), global_stats[key]),
            key,
        )

    with_courier_effects = pair_totals.selectExpr("*", "0D AS effect")
    for _ in range(RATING_ITERATIONS):
        with_restaurant_effects = join_effects(
            "restaurant_key", fit_effects("restaurant_key", with_courier_effects)
        )
        courier_effects = checkpoint(
            fit_effects("courier_key", with_restaurant_effects)
        )
        with_courier_effects = join_effects("courier_key", courier_effects)
    return courier_effects.selectExpr(
        "courier_key",
        "deliveries",
        "rate_avg",
        f"{global_mean} + effect AS adjusted_rating",
    )


def courier_adjusted_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return each courier's average rating and a rating adjusted for restaurant effects.

    Only ratings from 1 to 5 with a known courier and restaurant are included.
    """
    views = open_views(spark, folder)
    rated_deliveries = views.delivery_facts("courier_key", "order_key").filter(
        "rate BETWEEN 1 AND 5"
    )
    orders = records.orders(views.read(stg.ORDER_DOCS)).selectExpr(
        "object_id AS order_key", "restaurant_key"
    )
    with_restaurant = lookup_join(
        rated_deliveries,
        orders.filter("restaurant_key IS NOT NULL"),
        "order_key",
        "inner",
    )
    return compute_adjusted_ratings(
        lookup_join(
            with_restaurant,
            views.couriers.select("courier_key"),
            "courier_key",
            "inner",
        )
    )
