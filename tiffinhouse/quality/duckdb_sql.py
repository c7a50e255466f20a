"""DuckDB SQL equivalents of the data quality reports."""

from tiffinhouse.detail.duckdb_sql import DETAIL_CTES
from tiffinhouse.sources.duckdb_sql import CURSORS
from tiffinhouse.staging.duckdb_sql import RECORDS

_LINE_AMOUNT_COLUMNS = ("price", "total_sum", "bonus_payment", "bonus_grant")

_REQUIRED_COLUMNS = (
    ("dm_users", "user_records", ("user_id", "user_login", "user_name")),
    ("dm_restaurants", "restaurant_records", ("restaurant_id", "restaurant_name")),
    ("dm_products", "menu_items", ("product_id", "product_name", "product_price")),
    ("dm_timestamps", "order_records", ("ts",)),
    (
        "dm_courier",
        "courier_records AS renamed(source_id, id_courier, name)",
        ("id_courier", "name"),
    ),
    ("dm_delivery_address", "delivery_records", ("address",)),
    (
        "fct_delivery",
        "delivery_records WHERE delivery_key IS NOT NULL",
        ("sum", "rate", "tip_sum"),
    ),
    (
        "fct_product_sales",
        "(SELECT *, quantity AS count FROM lines)",
        ("count", *_LINE_AMOUNT_COLUMNS),
    ),
)

NOT_NULL_VIOLATIONS = RECORDS + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS checked_rows,
        count(*) - count({column}) AS null_rows FROM {source_sql}"""
    for table, source_sql, columns in _REQUIRED_COLUMNS
    for column in columns
)

CHECK_VIOLATIONS = f"""{RECORDS}, found(rule_name, source_id, position, bad_value) AS (
    SELECT 'year_range', source_id, 0, year(ts) FROM order_records WHERE year(ts) NOT BETWEEN 2022 AND 2499
    UNION ALL SELECT 'delivery_key_length', source_id, 0, length(delivery_key) AS size FROM delivery_records
    WHERE size > 50
    UNION ALL SELECT 'bonus_percent', id, 0, bonus_percent FROM bonus_ranks WHERE bonus_percent < 0
    UNION ALL SELECT 'rank_name_length', id, 0, length(name) FROM bonus_ranks WHERE length(name) > 2048
    UNION ALL SELECT 'product_price', source_id, position, product_price FROM menu_items WHERE product_price < 0
    UNION ALL SELECT measure, event_id, position, amount
        FROM lines UNPIVOT (amount FOR measure IN (quantity, {", ".join(_LINE_AMOUNT_COLUMNS)})) WHERE amount < 0
)
SELECT * REPLACE (bad_value::DECIMAL(19,5) AS bad_value) FROM found"""

DUPLICATE_MERGE_KEYS = f"""{RECORDS}, candidates(table_name, key_1, key_2, source_id) AS (
    SELECT 'dm_courier', courier_key, '', source_id FROM courier_records
    UNION ALL SELECT 'dm_deliveries', delivery_key, '', source_id FROM delivery_records
    UNION ALL SELECT 'dm_orders', order_key, '', source_id FROM latest_entries
    UNION ALL SELECT 'dm_products', source_id::VARCHAR, product_id, source_id FROM menu_items
    UNION ALL SELECT 'fct_product_sales', order_key, product_id, event_id FROM lines
)
SELECT table_name, key_1, key_2, count(*) AS row_count, min(source_id) AS first_source_id,
    max(source_id) AS last_source_id
FROM candidates WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL GROUP BY ALL HAVING row_count > 1"""

_FOREIGN_KEYS = (
    ("order_user", "user_key, source_id FROM order_records", "user_id FROM users"),
    (
        "order_restaurant",
        "restaurant_key, source_id FROM order_records",
        "restaurant_id FROM restaurants",
    ),
    (
        "delivery_courier",
        "courier_key, source_id FROM delivery_records",
        "courier_key FROM couriers",
    ),
    (
        "delivery_order",
        "order_key, source_id FROM delivery_records",
        "order_key FROM loaded_orders",
    ),
    ("line_order", "order_key, event_id FROM lines", "order_key FROM loaded_orders"),
    ("line_product", "product_id, event_id FROM lines", "product_id FROM products"),
    ("account_user", "order_user_id, id FROM bonus_users", "user_id FROM users"),
)

FOREIGN_KEY_ORPHANS = DETAIL_CTES + " UNION ALL ".join(
    f"""SELECT '{name}' AS relation_name, missing_key, count(*) AS child_rows, min(child_id) AS first_source_id
        FROM (SELECT {child_sql}) AS children(missing_key, child_id)
        WHERE missing_key IS NOT NULL AND missing_key NOT IN (SELECT {parent_sql}) GROUP BY missing_key"""
    for name, child_sql, parent_sql in _FOREIGN_KEYS
)

CHANGES_MISSED_BY_CURSOR = f"""{CURSORS}, staged(collection_name, object_id, staged_ts) AS (
    SELECT 'orders', object_id, update_ts FROM order_docs
    UNION ALL SELECT 'restaurants', object_id, update_ts FROM restaurant_docs
    UNION ALL SELECT 'users', object_id, update_ts FROM user_docs
)
SELECT collection_name, object_id,
    CASE WHEN staged_ts IS NULL THEN 'absent' WHEN max(update_ts) > staged_ts THEN 'outdated'
        WHEN count(update_ts) < count(*) THEN 'undated' END AS problem,
    max(update_ts) AS source_ts, staged_ts
FROM doc_feed SEMI JOIN cursors USING (collection_name) ANTI JOIN pending USING (collection_name, object_id)
LEFT JOIN staged USING (collection_name, object_id)
GROUP BY collection_name, object_id, staged_ts HAVING problem IS NOT NULL"""

OUTBOX_ID_GAPS = """
WITH gaps AS (
    SELECT lag(id) OVER by_id + 1 AS gap_start, id - 1 AS gap_end, id - 1 - lag(id) OVER by_id AS missing_ids,
        lag(event_ts) OVER by_id AS before_ts, event_ts AS after_ts
    FROM bonus_events WINDOW by_id AS (ORDER BY id) QUALIFY missing_ids > 0
)
SELECT gaps.*, count(DISTINCT id) AS recoverable_ids
FROM gaps LEFT JOIN outbox_feed ON id BETWEEN gap_start AND gap_end GROUP BY ALL"""

LATE_EVENT_REPORT = """
WITH lags AS (
    SELECT *, (epoch_us(max(event_ts) OVER (ORDER BY id)) - epoch_us(event_ts)) // 1000000 AS behind FROM bonus_events
)
SELECT event_type, event_ts::DATE AS event_date, count(*) AS event_count, count(*) FILTER (behind > 3600) AS over_hour,
    count(*) FILTER (behind > 86400) AS over_day, max(behind) AS max_lag_seconds
FROM lags GROUP BY ALL"""

ORDER_AMOUNT_RECONCILIATION = f"""{DETAIL_CTES}
SELECT order_key, order_cost, sales_total, delivery_sum,
    CASE WHEN order_cost IS NULL THEN 'no_cost' WHEN sales_total IS NULL THEN 'no_sales'
        WHEN delivery_sum IS NULL THEN 'no_delivery' WHEN sales_total != order_cost THEN 'sales_differ'
        WHEN delivery_sum != round(order_cost) THEN 'delivery_differs' ELSE 'agreed' END AS verdict
FROM loaded_orders
LEFT JOIN (SELECT order_key, sum(total_sum)::DECIMAL(18,2) AS sales_total FROM sales GROUP BY 1) USING (order_key)
LEFT JOIN (SELECT delivery_key, sum AS delivery_sum FROM delivery_facts) USING (delivery_key)
WHERE order_status = 'CLOSED'"""
