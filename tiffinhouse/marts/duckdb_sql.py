"""DuckDB SQL that reproduces the contents of the marts after an initial load."""

from tiffinhouse.detail.duckdb_sql import DETAIL_CTES


def rating_tier(rating: str) -> str:
    """Return a SQL expression for the 1-based pay tier of a rating."""
    return f"(1 + ({rating} >= 4)::INTEGER + ({rating} >= 4.5)::INTEGER + ({rating} >= 4.9)::INTEGER)"


def tier_payout(tier: str) -> str:
    """Return a SQL expression for the courier payout on a delivery's `sum` in the given tier."""
    return f"greatest(sum * [0.05, 0.07, 0.08, 0.10][{tier}], [100, 150, 175, 200][{tier}])"


MARTS = f"""{DETAIL_CTES}, settlements AS (
    SELECT id::VARCHAR AS restaurant_id, restaurant_name, order_date AS settlement_date,
        count(DISTINCT order_key) AS orders_count,
        TRY_CAST(sum(total_sum) AS DECIMAL(14,2)) AS orders_total_sum,
        TRY_CAST(sum(bonus_payment) AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
        TRY_CAST(sum(bonus_grant) AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
        TRY_CAST(sum(total_sum) * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
        TRY_CAST(sum(total_sum) * 0.75 - sum(bonus_payment) AS DECIMAL(14,2)) AS restaurant_reward_sum
    FROM sales JOIN restaurants ON id = sales.restaurant_id WHERE order_status = 'CLOSED'
    GROUP BY id, restaurant_name, order_date
    HAVING restaurant_reward_sum >= 0 AND orders_total_sum IS NOT NULL AND orders_bonus_granted_sum IS NOT NULL
), payable AS (
    SELECT *, year(delivery_ts)::INTEGER AS settlement_year, month(delivery_ts)::INTEGER AS settlement_month,
        {rating_tier("rate")} AS tier, {tier_payout("tier")}::DECIMAL(18,2) AS order_pay,
        (tip_sum * 0.95)::DECIMAL(18,2) AS tip_pay
    FROM delivery_facts WHERE courier_key IS NOT NULL AND delivery_ts IS NOT NULL
), payouts AS (
    SELECT courier_key, courier_name, settlement_year, settlement_month, count(*) AS orders_count,
        sum(sum)::DECIMAL(18,2) AS orders_total_sum,
        TRY_CAST((sign(sum(rate)) * ((200 * abs(sum(rate)) + count(*)) // (2 * count(*))))::BIGINT * 0.01
            AS DECIMAL(3,2)) AS rate_avg,
        sum(sum * 0.25)::DECIMAL(18,2) AS order_processing_fee, sum(order_pay)::DECIMAL(18,2) AS courier_order_sum,
        sum(tip_sum)::DECIMAL(18,2) AS courier_tips_sum, sum(order_pay + tip_pay)::DECIMAL(18,2) AS courier_reward_sum
    FROM payable GROUP BY ALL HAVING rate_avg IS NOT NULL
)"""

SETTLEMENT_REPORT = f"{MARTS} SELECT * FROM settlements"

COURIER_PAYOUTS = f"{MARTS} SELECT * FROM payouts"
