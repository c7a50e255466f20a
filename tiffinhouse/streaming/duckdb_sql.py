"""DuckDB SQL equivalents of the streaming job outputs after all input has been processed."""

from tiffinhouse.marts.duckdb_sql import COURIER_PAYOUTS, SETTLEMENT_REPORT
from tiffinhouse.staging.duckdb_sql import RECORDS, STG_BONUS_EVENTS_LOAD

STREAM_COURIER_PAYOUTS = COURIER_PAYOUTS

STREAM_SETTLEMENT_REPORT = SETTLEMENT_REPORT

STREAM_OUTBOX_INGEST = f"SELECT * EXCLUDE (action) FROM ({STG_BONUS_EVENTS_LOAD})"

STREAM_HOURLY_BONUS_TOTALS = f"""{RECORDS}, counted AS (
    SELECT min(event_id) AS event_id, date_trunc('hour', event_ts) AS window_start
    FROM event_records WHERE event_type = 'bonus_transaction' GROUP BY event_ts, event_value
)
SELECT window_start, count(DISTINCT event_id) AS transactions, count(position) AS line_count,
    coalesce(sum(total_sum), 0)::DECIMAL(18,2) AS total_sum,
    coalesce(sum(bonus_payment), 0)::DECIMAL(18,2) AS bonus_payment,
    coalesce(sum(bonus_grant), 0)::DECIMAL(18,2) AS bonus_grant
FROM counted LEFT JOIN sound_lines USING (event_id) GROUP BY window_start"""

STREAM_ORDER_PAYMENT_MATCH = f"""{RECORDS}, closings AS (
    SELECT object_id, min(dttm) AS closed_ts FROM status_entries JOIN order_records USING (source_id)
    WHERE order_status = 'CLOSED' AND dttm IS NOT NULL GROUP BY source_id, object_id
), payments AS (
    SELECT * FROM event_records WHERE event_type = 'bonus_transaction'
)
SELECT object_id AS order_key, closed_ts, event_id, event_ts
FROM closings LEFT JOIN payments ON order_key = object_id
    AND event_ts BETWEEN closed_ts - INTERVAL 30 MINUTE AND closed_ts + INTERVAL 30 MINUTE"""
