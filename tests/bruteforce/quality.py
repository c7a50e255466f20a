"""Reference implementation of the typed staging views and data quality reports."""

from decimal import Decimal
from itertools import pairwise

from tests.bruteforce import reading as read
from tests.bruteforce.loads import (
    ReferenceWarehouse,
    calculate_delivery_pay,
    is_valid_item,
    is_valid_time,
)
from tests.bruteforce.reading import (
    index_by_name,
    filled,
    group_rows,
    order_by,
    payment_lines,
    select_columns,
    get_non_null_values,
    total,
    drop_columns,
)
from tests.bruteforce.sources import COLLECTIONS, get_time_cursor

JSON_TYPES = {
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def order_latest_status(data):
    return [
        select_columns(order, "source_id", "order_key")
        | select_columns(
            entry,
            "position",
            "dttm",
            order_status=entry["status"],
            tied_rows=len(latest_statuses),
        )
        for order in read.orders(data)
        for latest_statuses in [read.latest_entries(order)]
        for entry in latest_statuses
    ]


def order_status_history(data):
    return [
        select_columns(order, "source_id", "order_key")
        | select_columns(entry, "position", "dttm", order_status=entry["status"])
        for order in read.orders(data)
        for entry in order["statuses"]
    ]


def restaurant_menu_items(data):
    output_columns = ("position", "product_id", "product_name", "product_price")
    items = read.menu_items(data)
    return [
        select_columns(
            item,
            *output_columns,
            source_id=item["restaurant_id"],
            update_ts=item["active_from"],
        )
        for item in items
    ]


def delivery_typed_fields(data):
    result = []
    for staged_row, record in zip(
        data["delivery_docs"], read.deliveries(data), strict=True
    ):
        doc = read.document(staged_row["data"])
        row = drop_columns(record, "raw_rate", "seen") | {
            name: read.amount(doc.get(name)) for name in ("sum", "rate", "tip_sum")
        }
        invalid_fields = [
            name
            for name in ("delivery_ts", "rate", "sum", "tip_sum")
            if row[name] is None and doc.get(name) is not None
        ]
        result.append(
            row
            | {
                "unreadable_fields": (
                    ",".join(invalid_fields)
                    if read.is_json_object(staged_row["data"])
                    else "data"
                )
            }
        )
    return result


def not_null_violations(data):
    lines = [line | {"count": line["quantity"]} for line in payment_lines(data)]
    checks = {
        "dm_users": (read.users(data), "user_id user_login user_name"),
        "dm_restaurants": (read.restaurants(data), "restaurant_id restaurant_name"),
        "dm_products": (read.menu_items(data), "product_id product_name product_price"),
        "dm_timestamps": (read.orders(data), "ts"),
        "dm_courier": (read.couriers(data), "id_courier name"),
        "dm_delivery_address": (read.deliveries(data), "address"),
        "fct_delivery": (
            [row for row in read.deliveries(data) if filled(row, "delivery_key")],
            "sum rate tip_sum",
        ),
        "fct_product_sales": (lines, "count price total_sum bonus_payment bonus_grant"),
    }
    return [
        {
            "table_name": table,
            "column_name": column,
            "checked_rows": len(rows),
            "null_rows": len(rows) - len(get_non_null_values(rows, column)),
        }
        for table, (rows, required_columns) in checks.items()
        for column in required_columns.split()
    ]


def check_violations(data):
    violations = [
        ("year_range", order["source_id"], 0, order["ts"].year)
        for order in read.orders(data)
        if order["ts"] and not is_valid_time(order)
    ]
    for row in read.deliveries(data):
        if len(row["delivery_key"] or "") > 50:
            violations.append(
                ("delivery_key_length", row["source_id"], 0, len(row["delivery_key"]))
            )
    for rank in data["bonus_ranks"]:
        if rank["bonus_percent"] < 0:
            violations.append(("bonus_percent", rank["id"], 0, rank["bonus_percent"]))
        if len(rank["name"]) > 2048:
            violations.append(("rank_name_length", rank["id"], 0, len(rank["name"])))
    for item in read.menu_items(data):
        if (item["product_price"] or 0) < 0:
            violations.append(
                (
                    "product_price",
                    item["restaurant_id"],
                    item["position"],
                    item["product_price"],
                )
            )
    for line in payment_lines(data):
        violations += [
            (measure, line["event_id"], line["position"], line[measure])
            for measure in read.LINE_MEASURES
            if (line[measure] or 0) < 0
        ]
    return [
        dict(zip(("rule_name", "source_id", "position", "bad_value"), row, strict=True))
        for row in violations
    ]


def duplicate_merge_keys(data):
    candidates = [
        *(
            (("dm_courier", row["id_courier"], ""), row["source_id"])
            for row in read.couriers(data)
        ),
        *(
            (("dm_deliveries", row["delivery_key"], ""), row["source_id"])
            for row in read.deliveries(data)
        ),
        *(
            (("dm_orders", row["order_key"], ""), row["source_id"])
            for row in order_latest_status(data)
        ),
        *(
            (
                ("dm_products", str(row["restaurant_id"]), row["product_id"]),
                row["restaurant_id"],
            )
            for row in read.menu_items(data)
        ),
        *(
            (
                ("fct_product_sales", row["order_key"], row["product_id"]),
                row["event_id"],
            )
            for row in payment_lines(data)
        ),
    ]
    return [
        dict(zip(("table_name", "key_1", "key_2"), key, strict=True))
        | {
            "row_count": len(rows),
            "first_source_id": min(rows)[1],
            "last_source_id": max(rows)[1],
        }
        for key, rows in group_rows(candidates, 0).items()
        if None not in key and len(rows) > 1
    ]


def foreign_key_orphans(data):
    warehouse = ReferenceWarehouse(data)
    orders = read.orders(data)
    deliveries = read.deliveries(data)
    lines = payment_lines(data)
    relations = {
        "order_user": (orders, "user_key", "source_id", "dm_users", "user_id"),
        "order_restaurant": (
            orders,
            "restaurant_key",
            "source_id",
            "dm_restaurants",
            "restaurant_id",
        ),
        "delivery_courier": (
            deliveries,
            "courier_key",
            "source_id",
            "dm_courier",
            "id_courier",
        ),
        "delivery_order": (
            deliveries,
            "order_key",
            "source_id",
            "dm_orders",
            "order_key",
        ),
        "line_order": (lines, "order_key", "event_id", "dm_orders", "order_key"),
        "line_product": (lines, "product_id", "event_id", "dm_products", "product_id"),
        "account_user": (
            data["bonus_users"],
            "order_user_id",
            "id",
            "dm_users",
            "user_id",
        ),
    }
    return [
        {
            "relation_name": name,
            "missing_key": key,
            "child_rows": len(rows),
            "first_source_id": min(get_non_null_values(rows, id_column)),
        }
        for name, (
            child_rows,
            foreign_key,
            id_column,
            parent_table,
            parent_key,
        ) in relations.items()
        for allowed_keys in [
            {None, *get_non_null_values(warehouse[parent_table], parent_key)}
        ]
        for key, rows in group_rows(child_rows, foreign_key).items()
        if key not in allowed_keys
    ]


def strict_load_gate(data):
    warehouse = ReferenceWarehouse(data)
    duplicates = group_rows(duplicate_merge_keys(data), "table_name")
    rejected_counts = {
        "dm_users": len(data["user_docs"]) - len(warehouse["dm_users"]),
        "dm_restaurants": len(data["restaurant_docs"])
        - len(warehouse["dm_restaurants"]),
        "dm_timestamps": len(data["order_docs"]) - len(warehouse["dm_timestamps"]),
        "dm_products": sum(
            not is_valid_item(item, warehouse.tables["dm_restaurants"])
            for item in read.menu_items(data)
        ),
        "dm_courier": sum(
            not filled(row, "id_courier", "name") for row in read.couriers(data)
        ),
        "dm_delivery_address": sum(
            row["address"] is None for row in read.deliveries(data)
        ),
        "dm_delivery_ts": 0,
    }
    committed = {
        name: not count and name not in duplicates
        for name, count in rejected_counts.items()
    }
    committed["dm_products"] &= committed["dm_restaurants"]
    return [
        {
            "table_name": name,
            "bad_rows": count,
            "repeated_keys": len(duplicates.get(name, [])),
            "committed": committed[name],
        }
        | {
            "stored_rows": len(warehouse[name]) if committed[name] else 0,
            "may_continue": all(committed.values()),
        }
        for name, count in rejected_counts.items()
    ]


def changes_missed_by_cursor(data):
    staged_ts_by_key = {
        (name, row["object_id"]): row["update_ts"]
        for name, table in COLLECTIONS.items()
        for row in data[table]
    }
    result = []
    for key, rows in group_rows(
        data["doc_feed"], "collection_name", "object_id"
    ).items():
        latest_ts = max(get_non_null_values(rows, "update_ts"), default=None)
        if key[0] not in COLLECTIONS or (
            latest_ts and latest_ts > get_time_cursor(data, key[0])
        ):
            continue
        if key not in staged_ts_by_key:
            problem = "absent"
        elif latest_ts and latest_ts > staged_ts_by_key[key]:
            problem = "outdated"
        elif any(row["update_ts"] is None for row in rows):
            problem = "undated"
        else:
            continue
        result.append(
            select_columns(
                rows[0],
                "collection_name",
                "object_id",
                problem=problem,
                source_ts=latest_ts,
                staged_ts=staged_ts_by_key.get(key),
            )
        )
    return result


def outbox_id_gaps(data):
    outbox_ids = set(get_non_null_values(data["outbox_feed"], "id"))
    return [
        {
            "gap_start": prev_event["id"] + 1,
            "gap_end": next_event["id"] - 1,
            "missing_ids": next_event["id"] - prev_event["id"] - 1,
            "before_ts": prev_event["event_ts"],
            "after_ts": next_event["event_ts"],
            "recoverable_ids": sum(
                prev_event["id"] < event_id < next_event["id"]
                for event_id in outbox_ids
            ),
        }
        for prev_event, next_event in pairwise(
            sorted(data["bonus_events"], key=order_by("id"))
        )
        if next_event["id"] - prev_event["id"] > 1
    ]


def late_event_report(data):
    lags, max_event_ts = [], None
    for event in sorted(data["bonus_events"], key=order_by("id")):
        event_ts = event["event_ts"]
        max_event_ts = max(max_event_ts or event_ts, event_ts)
        lags.append(
            select_columns(
                event,
                "event_type",
                event_date=event_ts.date(),
                lag=(max_event_ts - event_ts) // read.ONE_SECOND,
            )
        )
    return [
        select_columns(
            rows[0],
            "event_type",
            "event_date",
            event_count=len(rows),
            max_lag_seconds=max(get_non_null_values(rows, "lag")),
        )
        | {
            "over_hour": sum(row["lag"] > 3600 for row in rows),
            "over_day": sum(row["lag"] > 86400 for row in rows),
        }
        for rows in group_rows(lags, "event_type", "event_date").values()
    ]


def json_field_profile(data):
    field_occurrences = []
    for table in (
        *COLLECTIONS.values(),
        "courier_docs",
        "delivery_docs",
        "bonus_events",
    ):
        for row in data[table]:
            doc = read.parse_json(
                next(
                    row[column]
                    for column in ("object_value", "data", "event_value")
                    if column in row
                )
            )
            field_types = {"": "invalid"}
            if isinstance(doc, dict):
                field_types = {
                    name: JSON_TYPES[type(value)] for name, value in doc.items()
                }
            record_ts = row.get("update_ts", row.get("event_ts"))
            field_occurrences += [
                {
                    "table_name": table,
                    "field_name": name,
                    "json_type": json_type,
                    "seen": record_ts,
                }
                for name, json_type in field_types.items()
            ]
    return [
        drop_columns(rows[0], "seen")
        | {
            "doc_count": len(rows),
            "first_seen": min(timestamps, default=None),
            "last_seen": max(timestamps, default=None),
        }
        for rows in group_rows(
            field_occurrences, "table_name", "field_name", "json_type"
        ).values()
        for timestamps in [get_non_null_values(rows, "seen")]
    ]


def order_amount_reconciliation(data):
    warehouse = ReferenceWarehouse(data)
    sales_by_order = {
        key: total(rows, "total_sum")
        for key, rows in group_rows(warehouse["fct_product_sales"], "order_key").items()
    }
    result = []
    for order in warehouse.closed_orders():
        cost = order["_cost"]
        sales_total = sales_by_order.get(order["order_key"])
        delivery_sum = (
            warehouse.tables["fct_delivery"].get(order["delivery_key"], {}).get("sum")
        )
        if None in (cost, sales_total, delivery_sum):
            verdict = ("no_cost", "no_sales", "no_delivery")[
                (cost, sales_total, delivery_sum).index(None)
            ]
        elif sales_total != cost:
            verdict = "sales_differ"
        else:
            verdict = (
                "delivery_differs"
                if delivery_sum != read.round_half_up(cost, 0)
                else "agreed"
            )
        result.append(
            select_columns(
                order,
                "order_key",
                order_cost=cost,
                sales_total=sales_total,
                delivery_sum=delivery_sum,
                verdict=verdict,
            )
        )
    return result


def unpaid_deliveries(data):
    tables = ReferenceWarehouse(data).tables
    versions_by_key = group_rows(read.deliveries(data), "delivery_key")
    null_key_rows = versions_by_key.pop(None, [])
    result = []
    for row in null_key_rows + [
        max(rows, key=order_by("seen", "source_id"))
        for rows in versions_by_key.values()
    ]:
        has_measures = filled(row, "sum", "rate", "tip_sum")
        rejection_flags = {
            "no_key": row["delivery_key"] is None,
            "key_too_long": len(row["delivery_key"] or "") > 50,
            "bad_measure": not has_measures,
            "unknown_courier": row["courier_key"] not in tables["dm_courier"],
            "no_time": (ts := row["delivery_ts"]) is None,
            "month_rejected": ts
            and (row["courier_key"], ts.year, ts.month)
            not in tables["courier_payouts"],
        }
        if reasons := [
            reason for reason, applies in rejection_flags.items() if applies
        ]:
            pay = (
                calculate_delivery_pay(row["rate"], row["sum"])
                + row["tip_sum"] * Decimal("0.95")
                if has_measures
                else None
            )
            result.append(
                select_columns(
                    row,
                    "source_id",
                    "delivery_key",
                    "courier_key",
                    reason=reasons[0],
                    pay_at_stake=pay,
                )
            )
    return result


def payment_settlement_bridge(data):
    warehouse, lines = ReferenceWarehouse(data), payment_lines(data)
    products_by_id, fanout_adjustments = (
        group_rows(warehouse["dm_products"], "product_id"),
        [],
    )
    for line in lines:
        line["outcome"] = (
            "superseded"
            if read.is_valid_line(line) and filled(line, "order_key", "product_id")
            else "invalid"
        )
    valid_lines = [line for line in lines if line["outcome"] != "invalid"]
    for line in read.get_latest_per_key(
        valid_lines, ["order_key", "product_id"], "event_id", "position"
    ):
        if (order := warehouse.tables["dm_orders"].get(line["order_key"])) is None:
            line["outcome"] = "unknown_order"
        elif line["product_id"] not in products_by_id:
            line["outcome"] = "unknown_product"
        elif order["order_status"] != "CLOSED":
            line["outcome"] = "order_not_closed"
        else:
            date = warehouse.tables["dm_timestamps"][order["timestamp_id"]]["date"]
            settlement_keys = [
                (str(product["restaurant_id"]), date)
                for product in products_by_id[line["product_id"]]
            ]
            mart = warehouse.tables["settlement_report"]
            line["outcome"], *extra_outcomes = [
                "settled" if key in mart else "day_rejected" for key in settlement_keys
            ]
            lines += [line | {"outcome": outcome} for outcome in extra_outcomes]
            fanout_adjustments += [line | {"outcome": "on_several_menus"}] * len(
                extra_outcomes
            )
    return [
        {
            "outcome": outcome,
            "line_count": sign * len(rows),
            "total_sum": sign * sum(get_non_null_values(rows, "total_sum")),
        }
        for sign, bridge_lines in ((1, lines), (-1, fanout_adjustments))
        for outcome, rows in group_rows(bridge_lines, "outcome").items()
    ]


RESULTS = index_by_name(
    unpaid_deliveries,
    payment_settlement_bridge,
    order_status_history,
    restaurant_menu_items,
    order_latest_status,
    payment_lines,
    delivery_typed_fields,
    not_null_violations,
    check_violations,
    duplicate_merge_keys,
    foreign_key_orphans,
    strict_load_gate,
    changes_missed_by_cursor,
    outbox_id_gaps,
    late_event_report,
    json_field_profile,
    order_amount_reconciliation,
)
