"""Reference implementations of cursor tracking, API pagination and staging loads."""

from datetime import datetime

from tests.bruteforce import reading as read
from tests.bruteforce.reading import (
    index_by_name,
    distinct,
    filled,
    group_rows,
    order_by,
    select_columns,
    drop_columns,
)

COLLECTIONS = {
    "orders": "order_docs",
    "restaurants": "restaurant_docs",
    "users": "user_docs",
}
RESOURCES = {"couriers": "courier_docs", "deliveries": "delivery_docs"}
EVENT_COLUMNS = ("event_ts", "event_type", "event_value")
FETCH_ORDER = order_by("fetched_at", "run_id", "page_offset", "position")


def get_workflow_setting(data, workflow_prefix, field):
    rows = [
        row
        for row in data["load_state"]
        if row["workflow_key"] == f"{workflow_prefix}_origin_to_stg_workflow"
    ]
    return read.document(rows[0]["workflow_settings"]).get(field) if rows else None


def get_last_loaded_ts(data, collection):
    return read.time(
        get_workflow_setting(data, f"ordersystem_{collection}", "last_loaded_ts")
    )


def get_time_cursor(data, collection):
    return get_last_loaded_ts(data, collection) or datetime(2022, 1, 1)


def get_id_cursor(data, workflow_prefix, default=-1):
    last_loaded_id = read.parse_exact_int(
        get_workflow_setting(data, workflow_prefix, "last_loaded_id")
    )
    return default if last_loaded_id is None else last_loaded_id


def read_feed_after(data, collection, cursor):
    rows = [row for row in data["doc_feed"] if row["collection_name"] == collection]
    return [row for row in rows if row["update_ts"] and row["update_ts"] > cursor]


def get_versions_after(data, collection, cursor):
    return sorted(
        distinct(read_feed_after(data, collection, cursor)),
        key=order_by("update_ts", "object_id", "document"),
    )


def get_pending_versions(data, collection):
    return get_versions_after(data, collection, get_time_cursor(data, collection))


def next_id(rows):
    return max((row["id"] for row in rows), default=0) + 1


def record_key(resource, value):
    return read.text(
        read.fields(value).get("_id" if resource == "couriers" else "delivery_id")
    )


def parse_page_records(page):
    return [
        select_columns(
            page, "run_id", "resource", "page_offset", "fetched_at", position=position
        )
        | {
            "record_key": record_key(page["resource"], element),
            "data": read.serialize_json(element),
        }
        for position, element in enumerate(read.parse_json(page["body"]))
    ]


def get_page_stop_reason(page):
    if page is None:
        return "missing"
    if page["status_code"] != 200:
        return "http_error"
    body = read.parse_json(page["body"])
    return "malformed" if not isinstance(body, list) else None if body else "end"


def replay_pagination(data):
    for pages in group_rows(distinct(data["api_pages"]), "run_id", "resource").values():
        pages_by_offset = {page["page_offset"]: page for page in pages}
        offset, records = 0, []
        while not (stop_reason := get_page_stop_reason(pages_by_offset.get(offset))):
            records += parse_page_records(pages_by_offset[offset])
            offset += 50
        yield pages, offset, stop_reason, records


def api_page_records(data):
    return [record for *_, records in replay_pagination(data) for record in records]


def api_run_progress(data):
    latest_pages = read.get_latest_per_key(
        data["api_pages"], ["resource"], "fetched_at", "run_id"
    )
    return [
        select_columns(
            pages[0],
            "run_id",
            "resource",
            pages_read=offset // 50,
            records_read=len(records),
        )
        | {
            "last_loaded_offset": offset,
            "stop_reason": stop_reason,
            "pages_ignored": sum(page["page_offset"] > offset for page in pages),
            "is_stored": any(page in pages for page in latest_pages),
        }
        for pages, offset, stop_reason, records in replay_pagination(data)
    ]


def stg_api_load(data):
    result = []
    for resource, table in RESOURCES.items():
        records = sorted(
            (row for row in api_page_records(data) if row["resource"] == resource),
            key=FETCH_ORDER,
        )
        last_seen = {
            payload: max(row["fetched_at"] for row in rows)
            for payload, rows in group_rows(records, "data").items()
        }
        rows, staged_payloads = [], set()
        for row in data[table]:
            is_valid = (
                read.parse_json(row["data"]) is not None
                or row["data"].strip() == "null"
            )
            payload = (
                read.serialize_json(read.parse_json(row["data"])) if is_valid else None
            )
            staged_payloads.add(payload)
            rows.append(
                row
                | (
                    {"update_ts": last_seen[payload], "action": "touched"}
                    if payload in last_seen
                    else {"action": "kept"}
                )
            )
        for row_id, payload in enumerate(
            (payload for payload in last_seen if payload not in staged_payloads),
            next_id(data[table]),
        ):
            rows.append(
                {
                    "id": row_id,
                    "data": payload,
                    "update_ts": last_seen[payload],
                    "action": "inserted",
                }
            )
        result += [
            row
            | {
                "resource": resource,
                "record_key": record_key(resource, read.parse_json(row["data"])),
            }
            for row in rows
        ]
    return result


def stg_order_system_load(data):
    result = []
    for collection, table in COLLECTIONS.items():
        rows = {row["object_id"]: row | {"action": "kept"} for row in data[table]}
        next_row_id = next_id(data[table])
        for version in get_pending_versions(data, collection):
            if not read.is_json_object(version["document"]):
                continue
            if version["object_id"] not in rows:
                rows[version["object_id"]] = select_columns(
                    version, "object_id", id=next_row_id, action="inserted"
                )
                next_row_id += 1
            row = rows[version["object_id"]]
            row.update(
                object_value=read.canonicalize_document(version["document"]),
                update_ts=version["update_ts"],
            )
            row["action"] = row["action"].replace("kept", "updated")
        result += [row | {"collection_name": collection} for row in rows.values()]
    return result


def get_valid_outbox_rows(data):
    return [row for row in data["outbox_feed"] if filled(row, *EVENT_COLUMNS)]


def stg_bonus_events_load(data):
    cursor = get_id_cursor(data, "example_events", default=0)
    rows = {row["id"]: row | {"action": "kept"} for row in data["bonus_events"]}
    for latest_event in read.get_latest_per_key(
        get_valid_outbox_rows(data),
        ["id"],
        "read_ts",
        "event_value",
        "event_ts",
        "event_type",
    ):
        if latest_event["id"] in rows and latest_event["id"] <= cursor:
            rows[latest_event["id"]]["action"] = "frozen"
        else:
            rows[latest_event["id"]] = select_columns(
                latest_event,
                "id",
                *EVENT_COLUMNS,
                action="updated" if latest_event["id"] in rows else "inserted",
            )
    return list(rows.values())


def simulate_staging_load(data):
    """Return all tables after loading the three sources into staging."""
    documents = group_rows(stg_order_system_load(data), "collection_name")
    records = group_rows(stg_api_load(data), "resource")
    return {
        **data,
        **{table: documents.get(name, []) for name, table in COLLECTIONS.items()},
        **{table: records.get(name, []) for name, table in RESOURCES.items()},
        "bonus_events": stg_bonus_events_load(data),
    }


def rows_after(data, table, workflow_prefix):
    return sorted(
        (
            row
            for row in data[table]
            if row["id"] > get_id_cursor(data, workflow_prefix)
        ),
        key=order_by("id"),
    )


def stg_ranks_load(data):
    loaded = []
    for rank in rows_after(data, "bonus_ranks", "example_ranks"):
        if rank["bonus_percent"] < 0 or len(rank["name"]) > 2048:
            break
        loaded.append(rank | {"run_number": len(loaded) + 1})
    return loaded


def stg_bonus_users_load(data):
    accounts = rows_after(data, "bonus_users", "example_users")
    return [
        select_columns(account, "order_user_id", id=row_id)
        for row_id, account in enumerate(accounts, 1)
    ]


def stg_bonus_system_run(data):
    ranks = stg_ranks_load(data)
    all_ranks_loaded = len(ranks) == len(
        rows_after(data, "bonus_ranks", "example_ranks")
    )
    accounts = (
        rows_after(data, "bonus_users", "example_users") if all_ranks_loaded else []
    )
    events = stg_bonus_events_load(data) if all_ranks_loaded else data["bonus_events"]
    steps = [
        ("example_ranks", ranks, 0, len(ranks)),
        ("example_users", accounts, 0, len(accounts)),
        (
            "example_events",
            get_valid_outbox_rows(data) if all_ranks_loaded else [],
            len(data["bonus_events"]),
            len(events),
        ),
    ]
    return [
        {
            "step": step,
            "workflow_key": f"{workflow_prefix}_origin_to_stg_workflow",
            "cursor_before": get_id_cursor(data, workflow_prefix),
            "cursor_after": max(
                (row["id"] for row in processed_rows),
                default=get_id_cursor(data, workflow_prefix),
            ),
            "rows_before": rows_before_load,
            "rows_after": rows_after_load,
        }
        for step, (
            workflow_prefix,
            processed_rows,
            rows_before_load,
            rows_after_load,
        ) in enumerate(steps, 1)
    ]


def failed_load_rollback(data):
    invalid_count = len(data["outbox_feed"]) - len(get_valid_outbox_rows(data))
    old_cursor = get_id_cursor(data, "example_events", default=None)

    def summarize_attempt(attempt, committed):
        events = stg_bonus_events_load(data) if committed else data["bonus_events"]
        return {
            "attempt": attempt,
            "committed": committed,
            "bad_rows": invalid_count,
            "staged_rows": len(events),
            "max_event_id": max(read.get_non_null_values(events, "id"), default=None),
            "last_loaded_id": max(
                read.get_non_null_values(
                    get_valid_outbox_rows(data) if committed else [], "id"
                ),
                default=old_cursor,
            ),
        }

    return [summarize_attempt(1, not invalid_count), summarize_attempt(2, True)]


def document_next_batch(data, size=10_000):
    return [
        row | {"batch_position": position}
        for collection in COLLECTIONS
        for position, row in enumerate(get_pending_versions(data, collection)[:size], 1)
    ]


def document_canonical_json(data):
    return [
        drop_columns(row, "document")
        | {"object_value": read.canonicalize_document(row["document"])}
        for row in data["doc_feed"]
    ]


def document_cursor_advance(data):
    result = []
    for collection in COLLECTIONS:
        cursor_before, rows = get_time_cursor(data, collection), get_pending_versions(
            data, collection
        )
        cursor_after = (
            rows[-1]["update_ts"].replace(microsecond=0) if rows else cursor_before
        )
        result.append(
            {
                "collection_name": collection,
                "cursor_before": cursor_before,
                "is_default": get_last_loaded_ts(data, collection) is None,
                "pending_rows": len(rows),
                "pending_objects": len(group_rows(rows, "object_id")),
                "cursor_after": cursor_after,
                "reread_rows": sum(row["update_ts"] > cursor_after for row in rows),
            }
        )
    return result


def document_catch_up_runs(data, size=10_000):
    result = []
    for collection in COLLECTIONS:
        cursor, seen, run_number = get_time_cursor(data, collection), set(), 0
        backlog = {
            tuple(row.values()) for row in get_pending_versions(data, collection)
        }
        while (
            new_rows := {
                tuple(row.values())
                for row in get_versions_after(data, collection, cursor)[:size]
            }
            - seen
        ):
            batch = get_versions_after(data, collection, cursor)[:size]
            seen |= new_rows
            run_number += 1
            cursor_before, cursor = cursor, batch[-1]["update_ts"].replace(
                microsecond=0
            )
            result.append(
                {
                    "collection_name": collection,
                    "run_number": run_number,
                    "cursor_before": cursor_before,
                    "cursor_after": cursor,
                    "rows_read": len(batch),
                    "new_rows": len(new_rows),
                    "rows_left": len(backlog - seen),
                }
            )
    return result


def source_database_extract(data):
    tables = {
        "ranks": ("bonus_ranks", "example_ranks"),
        "users": ("bonus_users", "example_users"),
    }
    tables["outbox"] = ("outbox_feed", "example_events")
    id_cursor_rows = [
        ("bonus_system", name, str(row["id"]), row["id"], None)
        for name, (table, workflow_prefix) in tables.items()
        for row in rows_after(data, table, workflow_prefix)
    ]
    time_cursor_rows = [
        ("order_system", name, row["object_id"], None, row["update_ts"])
        for name in COLLECTIONS
        for row in read_feed_after(data, name, get_time_cursor(data, name))
    ]
    columns = ("source_system", "source_name", "record_key", "cursor_id", "cursor_ts")
    return [
        dict(zip(columns, row, strict=True))
        for row in id_cursor_rows + time_cursor_rows
    ]


RESULTS = index_by_name(
    api_page_records,
    api_run_progress,
    stg_api_load,
    stg_order_system_load,
    stg_bonus_events_load,
    stg_ranks_load,
    stg_bonus_users_load,
    stg_bonus_system_run,
    failed_load_rollback,
    document_next_batch,
    document_canonical_json,
    document_cursor_advance,
    document_catch_up_runs,
    source_database_extract,
)
