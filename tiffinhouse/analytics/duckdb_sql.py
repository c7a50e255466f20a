"""DuckDB SQL reference queries for the exact (non-approximate) analytics reports."""

from tiffinhouse.marts.duckdb_sql import MARTS, tier_payout, rating_tier
from tiffinhouse.staging.duckdb_sql import RECORDS

_COURIER_MONTH_KEYS = "courier_key, settlement_year, settlement_month"

COURIER_PAYOUT_STATEMENT = f"""{MARTS}
SELECT delivery_key, courier_key, delivery_ts, sum, rate, tip_sum, [5, 7, 8, 10][tier] AS tier_percent,
    order_pay = [100, 150, 175, 200][tier] AS minimum_applied, order_pay, tip_pay,
    (sum(order_pay + tip_pay) OVER so_far)::DECIMAL(18,2) AS reward_to_date
FROM payable WINDOW so_far AS (PARTITION BY {_COURIER_MONTH_KEYS} ORDER BY delivery_ts, delivery_key)"""

COURIER_SHIFTS = f"""{MARTS}, pauses AS (
    SELECT *, delivery_ts > lag(delivery_ts) OVER (PARTITION BY courier_key ORDER BY delivery_ts) + INTERVAL 2 HOUR
        AS paused
    FROM payable
), numbered AS (
    SELECT *, (1 + count(*) FILTER (paused) OVER (PARTITION BY courier_key ORDER BY delivery_ts))::INTEGER
        AS shift_number
    FROM pauses
)
SELECT courier_key, shift_number, min(delivery_ts) AS shift_start, max(delivery_ts) AS shift_end,
    count(*) AS deliveries,
    sum(order_pay)::DECIMAL(18,2) AS order_pay, sum(tip_pay)::DECIMAL(18,2) AS tip_pay
FROM numbered GROUP BY ALL"""

COURIER_TIER_RULE_COMPARISON = f"""{MARTS}, months AS (
    SELECT {_COURIER_MONTH_KEYS},
        1 + (sum(raw_rate - 4) >= 0)::INTEGER + (sum(raw_rate - 4.5) >= 0)::INTEGER
            + (sum(raw_rate - 4.9) >= 0)::INTEGER AS mean_tier
    FROM payable SEMI JOIN payouts USING ({_COURIER_MONTH_KEYS}) GROUP BY ALL
)
SELECT {_COURIER_MONTH_KEYS}, sum(order_pay)::DECIMAL(18,2) AS pay_stored_rate,
    sum({tier_payout(rating_tier("raw_rate"))})::DECIMAL(18,2) AS pay_raw_rate,
    sum({tier_payout("mean_tier")})::DECIMAL(18,2) AS pay_average_rate,
    count(*) FILTER (tier != {rating_tier("raw_rate")}) AS moved_deliveries
FROM payable JOIN months USING ({_COURIER_MONTH_KEYS}) GROUP BY ALL"""

PAYOUT_AUDIT_SAMPLE = f"""{MARTS}
SELECT delivery_key, {_COURIER_MONTH_KEYS}, (row_number() OVER (stratum ORDER BY sha256(delivery_key)))::INTEGER
    AS sample_rank,
    sum, count(*) OVER stratum AS stratum_rows, stratum_rows / least(stratum_rows, 3) AS sample_weight
FROM payable WINDOW stratum AS (PARTITION BY {_COURIER_MONTH_KEYS}) QUALIFY sample_rank <= 3"""

SETTLEMENT_ROLLUP = f"""{MARTS}
SELECT ['restaurant_month', 'restaurant', 'month', 'all'][grouping(restaurant_id, month_start) + 1] AS rollup_level,
    restaurant_id, month_start, count(*) AS mart_rows, sum(orders_count)::BIGINT AS orders_count,
    sum(orders_total_sum)::DECIMAL(18,2) AS orders_total_sum,
    sum(order_processing_fee)::DECIMAL(18,2) AS order_processing_fee,
    sum(restaurant_reward_sum)::DECIMAL(18,2) AS restaurant_reward_sum
FROM (SELECT *, date_trunc('month', settlement_date)::DATE AS month_start FROM settlements)
GROUP BY CUBE (restaurant_id, month_start) HAVING mart_rows > 0"""

PLATFORM_MARGIN_MONTHLY = f"""{MARTS}, both_marts AS (
    SELECT year(settlement_date)::INTEGER AS settlement_year, month(settlement_date)::INTEGER AS settlement_month, *
    FROM settlements
    UNION ALL BY NAME SELECT {_COURIER_MONTH_KEYS}, courier_order_sum, courier_reward_sum FROM payouts
), months AS (
    SELECT settlement_year, settlement_month, count(DISTINCT restaurant_id) AS restaurants,
        count(courier_key) AS couriers,
        coalesce(sum(orders_total_sum), 0)::DECIMAL(18,2) AS sales_sum,
        coalesce(sum(order_processing_fee), 0)::DECIMAL(18,2) AS fee_sum,
        coalesce(sum(restaurant_reward_sum), 0)::DECIMAL(18,2) AS restaurant_reward_sum,
        coalesce(sum(courier_order_sum), 0)::DECIMAL(18,2) AS courier_order_sum,
        coalesce(sum(courier_reward_sum), 0)::DECIMAL(18,2) AS courier_reward_sum
    FROM both_marts GROUP BY ALL
)
SELECT *, (fee_sum - courier_order_sum)::DECIMAL(18,2) AS margin_sum FROM months"""

TOP_PRODUCTS_PER_RESTAURANT = f"""{MARTS}, revenues AS (
    SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month_start, product_id, product_name,
        sum(count)::BIGINT AS units, sum(total_sum)::DECIMAL(18,2) AS revenue
    FROM sales JOIN products USING (restaurant_id, product_id) WHERE order_status = 'CLOSED' GROUP BY ALL
)
SELECT restaurant_id, month_start, (row_number() OVER (own ORDER BY revenue DESC, product_id))::INTEGER AS sales_rank,
    product_id, product_name, units, revenue, revenue::DOUBLE / nullif(sum(revenue) OVER own, 0)::DOUBLE
        AS revenue_share
FROM revenues WINDOW own AS (PARTITION BY restaurant_id, month_start) QUALIFY sales_rank <= 5"""

PRODUCT_BASKET_RULES = f"""{MARTS}, members AS (
    SELECT order_key, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM sales WHERE order_status = 'CLOSED' GROUP BY order_key, product_id
), pairs AS (
    SELECT one.product_id, other.product_id AS other_product_id, count(*) AS pair_orders,
        one.baskets AS product_orders, other.baskets AS other_orders
    FROM members AS one JOIN members AS other USING (order_key) WHERE one.product_id != other.product_id
    GROUP BY ALL HAVING pair_orders >= 3
)
SELECT *, pair_orders / product_orders AS confidence,
    pair_orders * (SELECT count(DISTINCT order_key) FROM members) / (product_orders * other_orders) AS lift
FROM pairs"""

CUSTOMER_COHORT_RETENTION = f"""{MARTS}, weeks AS (
    SELECT user_id, date_trunc('week', order_date)::DATE AS order_week,
        min(order_week) OVER (PARTITION BY user_id) AS cohort_week
    FROM loaded_orders WHERE order_status = 'CLOSED'
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((order_week - cohort_week) // 7)::INTEGER AS week_number, cohort_users,
    count(DISTINCT user_id) AS active_users, count(*) AS orders_count, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 3"""

ORDER_STAGE_DURATIONS = f"""{RECORDS}, steps AS (
    SELECT restaurant_key, lag(order_status) OVER in_order AS from_status, order_status AS to_status,
        (epoch_us(dttm) - epoch_us(lag(dttm) OVER in_order)) // 1000000 AS took
    FROM status_entries JOIN order_records USING (source_id)
    WHERE restaurant_key IS NOT NULL AND order_status IS NOT NULL AND dttm IS NOT NULL
    WINDOW in_order AS (PARTITION BY source_id ORDER BY dttm, position)
)
SELECT restaurant_key, from_status, to_status, count(*) AS moves, sum(took)::DOUBLE / count(*) AS mean_seconds,
    list(took ORDER BY took)[(count(*) * 50 + 99) // 100] AS median_seconds,
    list(took ORDER BY took)[(count(*) * 95 + 99) // 100] AS p95_seconds, max(took) AS max_seconds
FROM steps WHERE took IS NOT NULL GROUP BY ALL"""

_PAYMENTS_CTES = f"""{RECORDS}, payments AS (
    SELECT event_id, user_id, order_key, event_ts, sum(total_sum)::DECIMAL(18,2) AS order_total,
        sum(bonus_payment)::DECIMAL(18,2) AS spent, sum(bonus_grant)::DECIMAL(18,2) AS granted
    FROM sound_lines WHERE user_id IS NOT NULL AND order_key IS NOT NULL GROUP BY 1, 2, 3, 4
    QUALIFY event_id = max(event_id) OVER (PARTITION BY user_id, order_key)
)"""

BONUS_BALANCE_LEDGER = f"""{_PAYMENTS_CTES}
SELECT *, (sum(granted - spent) OVER (PARTITION BY user_id ORDER BY event_ts, event_id))::DECIMAL(18,2) AS balance,
    spent > 0 AND balance < granted AS overdrawn
FROM payments"""

BONUS_RANK_BY_SPEND = f"""{_PAYMENTS_CTES}, accounts AS (
    SELECT id AS user_id, order_user_id, coalesce(sum(order_total - spent), 0)::DECIMAL(18,2) AS money_paid
    FROM bonus_users LEFT JOIN payments ON user_id = id GROUP BY 1, 2
)
SELECT accounts.*, id AS rank_id, name AS rank_name,
    ((SELECT min(min_payment_threshold) FROM bonus_ranks WHERE min_payment_threshold > money_paid) - money_paid)
        ::DECIMAL(23,5) AS to_next_rank
FROM accounts LEFT JOIN bonus_ranks ON min_payment_threshold <= money_paid
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY min_payment_threshold DESC, id DESC) = 1"""

BONUS_GRANTS_BY_RANK = f"""{_PAYMENTS_CTES}, promotions AS (
    SELECT user_id, event_ts, arg_max(rank_id, event_id) AS rank_id
    FROM event_records WHERE event_type = 'user_rank' AND rank_id IS NOT NULL GROUP BY 1, 2
)
SELECT rank_id, date_trunc('month', event_ts)::DATE AS month_start, name AS rank_name, count(*) AS payments,
    sum(order_total - spent)::DECIMAL(18,2) AS money_paid, sum(granted)::DECIMAL(18,2) AS granted,
    (money_paid * bonus_percent * 0.01)::DECIMAL(18,2) AS grant_due
FROM payments ASOF LEFT JOIN promotions USING (user_id, event_ts) LEFT JOIN bonus_ranks ON id = rank_id
GROUP BY 1, 2, 3, bonus_percent"""
