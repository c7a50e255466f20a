"""DuckDB SQL equivalents of the source jobs."""

from tiffinhouse.functions.duckdb_sql import parsed, extract_timestamp

CURSORS = f"""
WITH cursors AS (
    SELECT collection_name, {extract_timestamp(parsed("workflow_settings"), "last_loaded_ts")} AS stored,
        coalesce(stored, TIMESTAMP '2022-01-01') AS cursor_ts
    FROM (VALUES ('orders'), ('restaurants'), ('users')) AS collections(collection_name)
    LEFT JOIN load_state ON workflow_key = 'ordersystem_' || collection_name || '_origin_to_stg_workflow'
), pending AS (
    SELECT DISTINCT doc_feed.* FROM doc_feed JOIN cursors USING (collection_name) WHERE update_ts > cursor_ts
)"""

DOCUMENT_NEXT_BATCH = f"""{CURSORS}
SELECT collection_name,
    (row_number() OVER (PARTITION BY collection_name ORDER BY update_ts, object_id, document))::INTEGER
        AS batch_position,
    object_id, update_ts, document
FROM pending QUALIFY batch_position <= 10000"""

DOCUMENT_CURSOR_ADVANCE = f"""{CURSORS}, marked AS (
    SELECT *, date_trunc('second', max(update_ts) OVER (PARTITION BY collection_name)) AS reached FROM pending
)
SELECT collection_name, cursor_ts AS cursor_before, stored IS NULL AS is_default,
    count(object_id) AS pending_rows, count(DISTINCT object_id) AS pending_objects,
    coalesce(reached, cursor_ts) AS cursor_after, count(*) FILTER (update_ts > reached) AS reread_rows
FROM cursors LEFT JOIN marked USING (collection_name) GROUP BY ALL"""
