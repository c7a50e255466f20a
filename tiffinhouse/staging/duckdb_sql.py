"""DuckDB SQL equivalents of the staging job outputs."""

from tiffinhouse.functions.duckdb_sql import (
    elements,
    extract_number,
    parsed,
    extract_text,
    extract_timestamp,
    extract_integer,
)

RECORDS = f"""
WITH user_records AS (
    SELECT id, {extract_text("doc", "_id")} AS user_id, {extract_text("doc", "login")} AS user_login,
        {extract_text("doc", "name")} AS user_name
    FROM (SELECT *, {parsed("object_value")} AS doc FROM user_docs)
), restaurant_records AS (
    SELECT id, {extract_text("doc", "_id")} AS restaurant_id, {extract_text("doc", "name")} AS restaurant_name, update_ts, doc
    FROM (SELECT *, {parsed("object_value")} AS doc FROM restaurant_docs)
), menu_items AS (
    SELECT id AS source_id, position, {extract_text("element", "_id")} AS product_id,
        {extract_text("element", "name")} AS product_name, {extract_number("element", "price")} AS product_price, update_ts
    FROM (SELECT id, update_ts, {elements("json_extract(doc, '$.menu')")} FROM restaurant_records)
), courier_records AS (
    SELECT id AS source_id, {extract_text("doc", "_id")} AS courier_key, {extract_text("doc", "name")} AS courier_name, update_ts
    FROM (SELECT *, {parsed("data")} AS doc FROM courier_docs)
), order_records AS (
    SELECT id AS source_id, object_id, {extract_text("doc", "_id")} AS order_key, {extract_timestamp("doc", "date")} AS ts,
        {extract_number("doc", "cost")} AS order_cost, {extract_text("doc", "user.id")} AS user_key,
        {extract_text("doc", "restaurant.id")} AS restaurant_key, json_extract(doc, '$.statuses') AS statuses
    FROM (SELECT *, {parsed("object_value")} AS doc FROM order_docs)
), status_entries AS (
    SELECT source_id, position, order_key, {extract_text("element", "status")} AS order_status,
        {extract_timestamp("element", "dttm")} AS dttm
    FROM (SELECT source_id, order_key, {elements("statuses")} FROM order_records)
), latest_entries AS (
    SELECT * FROM status_entries QUALIFY dttm = max(dttm) OVER (PARTITION BY source_id)
), delivery_records AS (
    SELECT id AS source_id, {extract_text("doc", "delivery_id")} AS delivery_key, {extract_text("doc", "order_id")} AS order_key,
        {extract_text("doc", "courier_id")} AS courier_key, {extract_text("doc", "address")} AS address,
        {extract_timestamp("doc", "delivery_ts")} AS delivery_ts, {extract_number("doc", "rate", "DECIMAL(30,12)")} AS raw_rate,
        TRY_CAST({extract_number("doc", "sum", "DECIMAL(30,0)")} AS INTEGER) AS sum,
        TRY_CAST({extract_number("doc", "rate", "DECIMAL(30,0)")} AS INTEGER) AS rate,
        TRY_CAST({extract_number("doc", "tip_sum", "DECIMAL(30,0)")} AS INTEGER) AS tip_sum, update_ts, doc
    FROM (SELECT *, {parsed("data")} AS doc FROM delivery_docs)
), event_records AS (
    SELECT id AS event_id, event_ts, event_type, event_value, {extract_integer("doc", "user_id")} AS user_id,
        {extract_integer("doc", "rank_id")} AS rank_id, {extract_text("doc", "order_id")} AS order_key,
        {parsed(extract_text("doc", "product_payments"))} AS payments
    FROM (SELECT *, {parsed("event_value")} AS doc FROM bonus_events)
), lines AS (
    SELECT event_id, position, event_ts, user_id, order_key, {extract_text("element", "product_id")} AS product_id,
        {extract_integer("element", "quantity", "INTEGER")} AS quantity, {extract_number("element", "price")} AS price,
        TRY_CAST({extract_number("element", "price", "DECIMAL(24,12)")} * quantity AS DECIMAL(14,2)) AS total_sum,
        {extract_number("element", "bonus_payment")} AS bonus_payment, {extract_number("element", "bonus_grant")} AS bonus_grant
    FROM (SELECT *, {elements("payments")} FROM event_records WHERE event_type = 'bonus_transaction')
), sound_lines AS (
    SELECT * FROM lines WHERE quantity >= 0 AND price >= 0 AND total_sum >= 0 AND bonus_payment >= 0
        AND bonus_grant >= 0
)"""

PAYMENT_LINES = f"{RECORDS} SELECT * FROM lines"

RESTAURANT_MENU_ITEMS = f"{RECORDS} SELECT * FROM menu_items"

ORDER_STATUS_HISTORY = f"{RECORDS} SELECT * FROM status_entries"

ORDER_LATEST_STATUS = f"""{RECORDS}
SELECT *, (count(*) OVER (PARTITION BY source_id))::INTEGER AS tied_rows FROM latest_entries"""

_UNPARSABLE_FIELDS_SQL = ", ".join(
    f"CASE WHEN {name} IS NULL AND {extract_text('doc', name)} IS NOT NULL THEN '{name}' END"
    for name in ("delivery_ts", "rate", "sum", "tip_sum")
)

DELIVERY_TYPED_FIELDS = f"""{RECORDS}, typed AS (
    SELECT source_id, delivery_key, order_key, courier_key, address, delivery_ts, {extract_number("doc", "sum")} AS sum,
        {extract_number("doc", "rate")} AS rate, {extract_number("doc", "tip_sum")} AS tip_sum, doc
    FROM delivery_records
)
SELECT * EXCLUDE (doc), if(json_type(doc) = 'OBJECT', concat_ws(',', {_UNPARSABLE_FIELDS_SQL}), 'data') AS unreadable_fields
FROM typed"""


def _id_cursor_sql(workflow_prefix: str, default: int) -> str:
    last_id = extract_integer(parsed("workflow_settings"), "last_loaded_id")
    query = f"SELECT {last_id} FROM load_state WHERE workflow_key = '{workflow_prefix}_origin_to_stg_workflow'"
    return f"coalesce(({query}), {default})"


STG_BONUS_USERS_LOAD = f"""
SELECT row_number() OVER (ORDER BY id) AS id, order_user_id FROM bonus_users
WHERE id > {_id_cursor_sql("example_users", -1)}"""

STG_RANKS_LOAD = f"""
SELECT id, name, bonus_percent, min_payment_threshold, (row_number() OVER by_id)::INTEGER AS run_number
FROM bonus_ranks WHERE id > {_id_cursor_sql("example_ranks", -1)}
WINDOW by_id AS (ORDER BY id) QUALIFY bool_and(bonus_percent >= 0 AND length(name) <= 2048) OVER by_id"""

STG_BONUS_EVENTS_LOAD = f"""
WITH winners AS (
    SELECT id, event_ts, event_type, event_value,
        CASE WHEN id NOT IN (SELECT id FROM bonus_events) THEN 'inserted'
            WHEN id > {_id_cursor_sql("example_events", 0)} THEN 'updated' ELSE 'frozen' END AS action
    FROM outbox_feed WHERE event_ts IS NOT NULL AND event_type IS NOT NULL AND event_value IS NOT NULL
    WINDOW best_first AS (PARTITION BY id ORDER BY read_ts DESC, event_value DESC, event_ts DESC, event_type DESC)
    QUALIFY row_number() OVER best_first = 1
)
SELECT * FROM winners WHERE action != 'frozen'
UNION ALL
SELECT id, stored.event_ts, stored.event_type, stored.event_value, coalesce(action, 'kept')
FROM bonus_events AS stored LEFT JOIN winners USING (id) WHERE action IS DISTINCT FROM 'updated'"""

API_RUN_PROGRESS = f"""
WITH landed AS (
    SELECT DISTINCT run_id, resource, page_offset, fetched_at, json_array_length({parsed("body")}) AS records,
        CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type({parsed("body")}) IS DISTINCT FROM 'ARRAY' THEN 'malformed'
            WHEN records = 0 THEN 'end' ELSE 'good' END AS state
    FROM api_pages
), in_step AS (
    SELECT * FROM landed WHERE state = 'good' AND page_offset >= 0 AND page_offset % 50 = 0
    QUALIFY page_offset = 50 * (row_number() OVER (PARTITION BY run_id, resource ORDER BY page_offset) - 1)
), runs AS (
    SELECT run_id, resource, count(in_step.state) AS pages_read,
        coalesce(sum(in_step.records), 0)::BIGINT AS records_read,
        row_number() OVER (PARTITION BY resource ORDER BY max(landed.fetched_at) DESC, run_id DESC) = 1 AS is_stored
    FROM landed LEFT JOIN in_step USING (run_id, resource, page_offset) GROUP BY run_id, resource
)
SELECT run_id, resource, pages_read, records_read, 50 * pages_read AS last_loaded_offset,
    coalesce(max(state) FILTER (page_offset = 50 * pages_read), 'missing') AS stop_reason,
    count(*) FILTER (page_offset > 50 * pages_read) AS pages_ignored, is_stored
FROM runs JOIN landed USING (run_id, resource) GROUP BY run_id, resource, pages_read, records_read, is_stored"""
