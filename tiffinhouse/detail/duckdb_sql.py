"""DuckDB reference queries for the expected results of an initial detail-layer load."""

from tiffinhouse.staging.duckdb_sql import RECORDS

DETAIL_CTES = f"""{RECORDS}, users AS (
    SELECT * FROM user_records WHERE user_id IS NOT NULL AND user_login IS NOT NULL AND user_name IS NOT NULL
), restaurants AS (
    SELECT id, restaurant_id, restaurant_name, update_ts AS active_from, TIMESTAMP '2099-12-31' AS active_to
    FROM restaurant_records WHERE restaurant_id IS NOT NULL AND restaurant_name IS NOT NULL
), order_times AS (
    SELECT source_id AS id, ts FROM order_records WHERE year(ts) BETWEEN 2022 AND 2499
), products AS (
    SELECT id AS restaurant_id, product_id, product_name, product_price, active_from, active_to
    FROM menu_items JOIN restaurants ON id = source_id
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND product_price >= 0
    QUALIFY position = max(position) OVER (PARTITION BY id, product_id)
), couriers AS (
    SELECT courier_key, courier_name FROM courier_records WHERE courier_key IS NOT NULL AND courier_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY courier_key ORDER BY update_ts DESC, source_id DESC) = 1
), deliveries AS (
    SELECT records.* EXCLUDE (courier_key, doc), couriers.*
    FROM delivery_records AS records LEFT JOIN couriers ON records.courier_key = couriers.courier_key
    WHERE delivery_key IS NULL OR length(delivery_key) <= 50
    QUALIFY delivery_key IS NULL
        OR row_number() OVER (PARTITION BY delivery_key ORDER BY update_ts DESC NULLS LAST, source_id DESC) = 1
), delivery_facts AS (
    SELECT * FROM deliveries WHERE delivery_key IS NOT NULL AND sum IS NOT NULL AND rate IS NOT NULL
        AND tip_sum IS NOT NULL
), last_entries AS (
    SELECT source_id, order_status, date_trunc('second', dttm + INTERVAL 500 MILLISECOND) AS rounded_ts
    FROM latest_entries QUALIFY position = max(position) OVER (PARTITION BY source_id)
), loaded_orders AS (
    SELECT * FROM order_records
    JOIN last_entries USING (source_id)
    JOIN (SELECT user_id AS user_key, min(id) AS user_id FROM users GROUP BY 1) USING (user_key)
    JOIN (SELECT restaurant_id AS restaurant_key, min(id) AS restaurant_id FROM restaurants GROUP BY 1)
        USING (restaurant_key)
    JOIN (
        SELECT date_trunc('second', ts + INTERVAL 500 MILLISECOND) AS rounded_ts, min(id) AS timestamp_id,
            arg_min(ts, id)::DATE AS order_date
        FROM order_times GROUP BY 1
    ) USING (rounded_ts)
    LEFT JOIN (
        SELECT order_key AS object_id, arg_max(delivery_key, source_id) AS delivery_key
        FROM deliveries WHERE delivery_key IS NOT NULL GROUP BY 1
    ) USING (object_id)
    WHERE order_key IS NOT NULL AND order_status IS NOT NULL
    QUALIFY source_id = max(source_id) OVER (PARTITION BY order_key)
), sales AS (
    SELECT order_key, products.restaurant_id, product_id, quantity AS count, price, total_sum, bonus_payment,
        bonus_grant,
        order_status, order_date
    FROM sound_lines JOIN loaded_orders USING (order_key) JOIN products USING (product_id)
    QUALIFY rank() OVER (PARTITION BY order_key, product_id ORDER BY event_id DESC, position DESC) = 1
)"""

DM_USERS = f"{DETAIL_CTES} SELECT * FROM users"

DM_RESTAURANTS = f"{DETAIL_CTES} SELECT * FROM restaurants"

DM_TIMESTAMPS = f"""{DETAIL_CTES}
SELECT id, ts, year(ts)::SMALLINT AS year, month(ts)::SMALLINT AS month, day(ts)::SMALLINT AS day,
    strftime(ts, '%H:%M:%S.%f') AS time, ts::DATE AS date
FROM order_times"""

DM_PRODUCTS = f"{DETAIL_CTES} SELECT row_number() OVER (ORDER BY restaurant_id, product_id) AS id, * FROM products"

DM_DELIVERY_ADDRESS = f"""{RECORDS}
SELECT row_number() OVER (ORDER BY address) AS id, address FROM delivery_records WHERE address IS NOT NULL
GROUP BY address"""

DM_DELIVERY_TS = f"""{RECORDS}
SELECT row_number() OVER (ORDER BY delivery_ts NULLS LAST) AS id, delivery_ts FROM delivery_records
GROUP BY delivery_ts"""

DM_DELIVERIES = f"""{DETAIL_CTES}
SELECT row_number() OVER (ORDER BY source_id) AS id, source_id, delivery_key, courier_key, address, delivery_ts
FROM deliveries"""

DM_ORDERS = f"""{DETAIL_CTES}
SELECT row_number() OVER (ORDER BY order_key) AS id, order_key, order_status, user_id, restaurant_id, timestamp_id,
    delivery_key
FROM loaded_orders"""

FCT_PRODUCT_SALES = f"""{DETAIL_CTES}
SELECT row_number() OVER (ORDER BY order_key, restaurant_id, product_id) AS id, * EXCLUDE (order_status, order_date)
FROM sales"""

FCT_DELIVERY = f"""{DETAIL_CTES}
SELECT row_number() OVER (ORDER BY source_id) AS id, delivery_key, sum, rate, tip_sum FROM delivery_facts"""
