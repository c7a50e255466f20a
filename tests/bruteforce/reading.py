"""Parse JSON values and convert staged documents to typed records."""

import decimal
import json
import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

decimal.DefaultContext.prec = 200
decimal.getcontext().prec = 200

OPEN_END = datetime(2099, 12, 31)
ONE_SECOND = timedelta(seconds=1)
LINE_MEASURES = ("quantity", "price", "total_sum", "bonus_payment", "bonus_grant")


def index_by_name(*functions):
    return {function.__name__: function for function in functions}


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def select_columns(row, *columns, **extra_columns):
    return {**{column: row[column] for column in columns}, **extra_columns}


def drop_columns(row, *columns):
    return {column: value for column, value in row.items() if column not in columns}


def order_by(*columns):
    """Return a sort key function that orders rows by the given columns, nulls first."""
    return lambda row: [(row[column] is not None, row[column]) for column in columns]


def get_latest_per_key(rows, keys, *sort_columns):
    return [
        max(group, key=order_by(*sort_columns))
        for group in group_rows(rows, *keys).values()
    ]


def distinct(rows):
    return list({tuple(row.items()): row for row in rows}.values())


def total(rows, name):
    return sum(row[name] for row in rows)


def filled(row, *columns):
    return all(row[column] is not None for column in columns)


def get_non_null_values(rows, name):
    return [row[name] for row in rows if row[name] is not None]


def _refuse(name):
    raise ValueError(name)


def parse_json(raw_json):
    try:
        return json.loads(
            raw_json, parse_int=Decimal, parse_float=Decimal, parse_constant=_refuse
        )
    except (TypeError, ValueError):
        return None


def fields(value):
    return value if isinstance(value, dict) else {}


def document(raw_json):
    return fields(parse_json(raw_json))


def is_json_object(raw_json):
    return isinstance(parse_json(raw_json), dict)


def elements(value):
    return [fields(element) for element in value] if isinstance(value, list) else []


def serialize_json(value, item_sep=", ", key_sep=": "):
    if isinstance(value, dict):
        return (
            "{"
            + item_sep.join(
                serialize_json(key)
                + key_sep
                + serialize_json(value[key], item_sep, key_sep)
                for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return (
            "["
            + item_sep.join(
                serialize_json(element, item_sep, key_sep) for element in value
            )
            + "]"
        )
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value else "0"
    return json.dumps(value, ensure_ascii=False)


def unwrap_extended_json(value):
    if isinstance(value, list):
        return [unwrap_extended_json(element) for element in value]
    if not isinstance(value, dict):
        return value
    value = {
        key: unwrap_extended_json(field_value) for key, field_value in value.items()
    }
    if list(value) == ["$oid"]:
        return value["$oid"]
    if list(value) == ["$date"] and re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z", str(value["$date"])
    ):
        return value["$date"][:19].replace("T", " ")
    return value


def canonicalize_document(raw_json):
    return (
        serialize_json(unwrap_extended_json(parse_json(raw_json)))
        if is_json_object(raw_json)
        else None
    )


def text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else serialize_json(value, ",", ":")
    )


def number(value):
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
        return Decimal(value)
    return value if isinstance(value, Decimal) else None


def round_half_up(value, scale=2):
    return Decimal(value).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)


def amount(value):
    value = number(value)
    return (
        round_half_up(value)
        if value is not None and abs(round_half_up(value)) < 10**12
        else None
    )


def parse_exact_int(value, bits=64):
    value = number(value)
    is_valid = (
        value is not None
        and value == int(value)
        and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    )
    return int(value) if is_valid else None


def parse_rounded_int(value):
    return (
        None
        if number(value) is None
        else parse_exact_int(round_half_up(number(value), 0), 32)
    )


def time(value):
    pattern = r"(\d{4}-\d\d-\d\d[ T](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?"
    match = isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII)
    try:
        return datetime.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def round_to_second(ts):
    return (ts + ONE_SECOND / 2).replace(microsecond=0)


def get_settlement_month(ts):
    return {"settlement_year": ts.year, "settlement_month": ts.month}


def users(data):
    column_to_field = {"user_id": "_id", "user_login": "login", "user_name": "name"}
    return [
        {
            "id": row["id"],
            **{
                column: text(document(row["object_value"]).get(field))
                for column, field in column_to_field.items()
            },
        }
        for row in data["user_docs"]
    ]


def restaurants(data):
    return [
        {
            "id": row["id"],
            "restaurant_id": text(doc.get("_id")),
            "restaurant_name": text(doc.get("name")),
            "active_from": row["update_ts"],
            "active_to": OPEN_END,
        }
        for row in data["restaurant_docs"]
        for doc in [document(row["object_value"])]
    ]


def menu_items(data):
    return [
        {
            "restaurant_id": row["id"],
            "position": position,
            "product_id": text(item.get("_id")),
            "product_name": text(item.get("name")),
            "product_price": amount(item.get("price")),
            "active_from": row["update_ts"],
            "active_to": OPEN_END,
        }
        for row in data["restaurant_docs"]
        for position, item in enumerate(
            elements(document(row["object_value"]).get("menu"))
        )
    ]


def couriers(data):
    return [
        {
            "source_id": row["id"],
            "id_courier": text(doc.get("_id")),
            "name": text(doc.get("name")),
            "seen": row["update_ts"],
        }
        for row in data["courier_docs"]
        for doc in [document(row["data"])]
    ]


def statuses(doc):
    return [
        {
            "position": position,
            "status": text(entry.get("status")),
            "dttm": time(entry.get("dttm")),
        }
        for position, entry in enumerate(elements(doc.get("statuses")))
    ]


def orders(data):
    return [
        {
            "source_id": row["id"],
            "object_id": row["object_id"],
            "order_key": text(doc.get("_id")),
            "ts": time(doc.get("date")),
            "cost": amount(doc.get("cost")),
            "user_key": text(fields(doc.get("user")).get("id")),
            "restaurant_key": text(fields(doc.get("restaurant")).get("id")),
            "statuses": statuses(doc),
        }
        for row in data["order_docs"]
        for doc in [document(row["object_value"])]
    ]


def get_first_status_time(order, status):
    return min(
        get_non_null_values(
            [entry for entry in order["statuses"] if entry["status"] == status], "dttm"
        ),
        default=None,
    )


def latest_entries(order):
    latest_ts = max(get_non_null_values(order["statuses"], "dttm"), default=None)
    return [
        entry for entry in order["statuses"] if latest_ts and entry["dttm"] == latest_ts
    ]


def deliveries(data):
    return [
        {
            "source_id": row["id"],
            "delivery_key": text(doc.get("delivery_id")),
            "order_key": text(doc.get("order_id")),
            "courier_key": text(doc.get("courier_id")),
            "address": text(doc.get("address")),
            "delivery_ts": time(doc.get("delivery_ts")),
            **{
                name: parse_rounded_int(doc.get(name))
                for name in ("sum", "rate", "tip_sum")
            },
            "raw_rate": number(doc.get("rate")),
            "seen": row["update_ts"],
        }
        for row in data["delivery_docs"]
        for doc in [document(row["data"])]
    ]


def parse_payment_lines(event):
    if event["event_type"] != "bonus_transaction":
        return []
    doc = document(event["event_value"])
    payments = doc.get("product_payments")
    result = []
    for position, line in enumerate(
        elements(parse_json(payments) if isinstance(payments, str) else payments)
    ):
        quantity = parse_exact_int(line.get("quantity"), 32)
        price = amount(line.get("price"))
        result.append(
            {
                "event_id": event["id"],
                "position": position,
                "event_ts": event["event_ts"],
                "user_id": parse_exact_int(doc.get("user_id")),
                "order_key": text(doc.get("order_id")),
                "product_id": text(line.get("product_id")),
                "quantity": quantity,
                "price": price,
                "total_sum": (
                    None
                    if None in (quantity, price)
                    else amount(number(line["price"]) * quantity)
                ),
                "bonus_payment": amount(line.get("bonus_payment")),
                "bonus_grant": amount(line.get("bonus_grant")),
            }
        )
    return result


def payment_lines(data):
    return [
        line for event in data["bonus_events"] for line in parse_payment_lines(event)
    ]


def is_valid_line(line):
    return all(
        line[measure] is not None and line[measure] >= 0 for measure in LINE_MEASURES
    )
