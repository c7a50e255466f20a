"""Expected output of each streaming job after it has processed all input rows."""

from datetime import timedelta

from tests.bruteforce import reading as read
from tests.bruteforce import sources
from tests.bruteforce.loads import ReferenceWarehouse
from tests.bruteforce.reading import (
    index_by_name,
    filled,
    group_rows,
    order_by,
    select_columns,
    get_non_null_values,
    total,
    drop_columns,
)


def stream_outbox_ingest(data):
    return [drop_columns(row, "action") for row in sources.stg_bonus_events_load(data)]


def stream_document_upsert(data):
    valid_rows = [
        row
        for row in data["doc_feed"]
        if row["update_ts"] and read.is_json_object(row["document"])
    ]
    return [
        drop_columns(latest, "document")
        | {
            "object_value": read.canonicalize_document(latest["document"]),
            "first_update_ts": min(get_non_null_values(versions, "update_ts")),
        }
        for versions in group_rows(valid_rows, "collection_name", "object_id").values()
        for latest in [max(versions, key=order_by("update_ts", "document"))]
    ]


def stream_api_page_ingest(data):
    records = [
        row
        for page in data["api_pages"]
        if not sources.get_page_stop_reason(page)
        for row in sources.parse_page_records(page)
    ]
    return [
        drop_columns(earliest, "fetched_at")
        | {
            "first_seen": earliest["fetched_at"],
            "last_seen": max(get_non_null_values(rows, "fetched_at")),
        }
        for rows in group_rows(records, "resource", "data").values()
        for earliest in [min(rows, key=sources.FETCH_ORDER)]
    ]


def stream_courier_payouts(data):
    return ReferenceWarehouse(data)["courier_payouts"]


def stream_settlement_report(data):
    return ReferenceWarehouse(data)["settlement_report"]


def transactions(data):
    return [
        event
        for event in data["bonus_events"]
        if event["event_type"] == "bonus_transaction"
    ]


def stream_hourly_bonus_totals(data):
    events = read.get_latest_per_key(
        transactions(data), ["event_ts", "event_value"], "id"
    )
    events_by_hour = group_rows(
        [
            event
            | {"hour": event["event_ts"].replace(minute=0, second=0, microsecond=0)}
            for event in events
        ],
        "hour",
    )
    return [
        {"window_start": hour, "transactions": len(events), "line_count": len(lines)}
        | {
            name: total(lines, name)
            for name in ("total_sum", "bonus_payment", "bonus_grant")
        }
        for hour, events in events_by_hour.items()
        for lines in [
            [
                line
                for event in events
                for line in read.parse_payment_lines(event)
                if read.is_valid_line(line)
            ]
        ]
    ]


def stream_order_payment_match(data):
    keyed_events = [
        event | {"key": read.text(read.document(event["event_value"]).get("order_id"))}
        for event in transactions(data)
    ]
    payments_by_order = group_rows(keyed_events, "key")
    result = []
    for order in read.orders(data):
        if closed_ts := read.get_first_status_time(order, "CLOSED"):
            matched_payments = [
                row
                for row in payments_by_order.get(order["object_id"], [])
                if abs(row["event_ts"] - closed_ts) <= timedelta(minutes=30)
            ]
            for row in matched_payments or [{"id": None, "event_ts": None}]:
                result.append(
                    select_columns(
                        row,
                        "event_ts",
                        event_id=row["id"],
                        order_key=order["object_id"],
                        closed_ts=closed_ts,
                    )
                )
    return result


def stream_stalled_orders(data):
    versions = [row for row in data["doc_feed"] if row["collection_name"] == "orders"]
    max_update_ts = max(get_non_null_values(versions, "update_ts"), default=None)
    result = []
    for order_key, rows in group_rows(versions, "object_id").items():
        entries = [
            entry
            for row in rows
            for entry in read.statuses(
                read.unwrap_extended_json(read.document(row["document"]))
            )
        ]
        history = {
            (entry["status"], entry["dttm"])
            for entry in entries
            if filled(entry, "status", "dttm")
        }
        for status, since_ts in history:
            resumed_ts = min((ts for _, ts in history if ts > since_ts), default=None)
            is_finished = any(
                other_status in ("CLOSED", "CANCELLED") and ts <= since_ts
                for other_status, ts in history
            )
            time_in_status = (resumed_ts or max_update_ts or since_ts) - since_ts
            if (
                status in ("OPEN", "COOKING", "DELIVERING")
                and not is_finished
                and time_in_status > timedelta(hours=2)
            ):
                result.append(
                    {
                        "order_key": order_key,
                        "order_status": status,
                        "since_ts": since_ts,
                        "resumed_ts": resumed_ts,
                    }
                )
    return result


RESULTS = index_by_name(
    stream_outbox_ingest,
    stream_document_upsert,
    stream_api_page_ingest,
    stream_courier_payouts,
    stream_settlement_report,
    stream_hourly_bonus_totals,
    stream_order_payment_match,
    stream_stalled_orders,
)
