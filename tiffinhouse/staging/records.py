"""Parse staged JSON into typed columns. The document schemas are defined only in this module.

No rows are rejected and no lookups are performed here; unparsable values become null.
"""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import dds, stg
from tiffinhouse.catalog.table import TOTAL_TYPE
from tiffinhouse.functions.json_fields import (
    RAW,
    TEXT,
    as_decimal,
    as_rounded_int,
    as_timestamp,
    as_exact_int,
    parse,
    parse_json_fields,
)
from tiffinhouse.functions.money import EXACT_PRICE_TYPE, round_to_cents, line_total
from tiffinhouse.functions.sql import add_optimizer_barrier, with_barrier_column
from tiffinhouse.operators.spreading import spread
from tiffinhouse.sources.folder import open_tables

TRANSACTION_FILTER = "event_type = 'bonus_transaction'"
LINE_MEASURES = ("quantity", *dds.SALE_AMOUNTS)
LINE_SUMS = ("total_sum", "bonus_payment", "bonus_grant")
MENU_FIELD = {"menu": [{"_id": TEXT, "name": TEXT, "price": RAW}]}
STATUSES_FIELD = {"statuses": [{"status": TEXT, "dttm": TEXT}]}

_ID_NAME_FIELDS = {"_id": TEXT, "name": TEXT}
_LINES_SCHEMA = [
    {
        "product_id": TEXT,
        "quantity": RAW,
        "price": RAW,
        "bonus_payment": RAW,
        "bonus_grant": RAW,
    }
]
_RESTAURANT_COLUMNS = ("doc._id AS restaurant_id", "doc.name AS restaurant_name")
_DELIVERY_FIELDS = {
    **dict.fromkeys(
        ("delivery_id", "order_id", "courier_id", "address", "delivery_ts"), TEXT
    ),
    **dict.fromkeys(dds.DELIVERY_MEASURES, RAW),
}
_DELIVERY_COLUMNS = (
    "id AS source_id",
    "doc.delivery_id AS delivery_key",
    "doc.order_id AS order_key",
    "doc.courier_id AS courier_key",
    "doc.address",
    f"{as_timestamp('doc.delivery_ts')} AS delivery_ts",
)


def users(docs: DataFrame) -> DataFrame:
    """Return one row per staged user, keyed by staging `id`."""
    parsed_df = parse_json_fields(
        spread(docs, "id"), "object_value", _ID_NAME_FIELDS | {"login": TEXT}
    )
    return parsed_df.selectExpr(
        "id", "doc._id AS user_id", "doc.login AS user_login", "doc.name AS user_name"
    )


def restaurants(docs: DataFrame) -> DataFrame:
    """Return one row per staged restaurant, keyed by staging `id`."""
    parsed_df = parse_json_fields(spread(docs, "id"), "object_value", _ID_NAME_FIELDS)
    return parsed_df.selectExpr("id", *_RESTAURANT_COLUMNS, "update_ts")


def menu_items(docs: DataFrame) -> DataFrame:
    """Explode each staged restaurant's menu into one row per item."""
    return restaurants_with_menus(docs).drop("restaurant_id", "restaurant_name")


def restaurants_with_menus(docs: DataFrame) -> DataFrame:
    """Return `menu_items` with `restaurant_id` and `restaurant_name`, parsed in a single pass."""
    parsed_df = parse_json_fields(
        spread(docs, "id"), "object_value", _ID_NAME_FIELDS | MENU_FIELD
    )
    items_df = parsed_df.selectExpr(
        "id",
        "update_ts",
        *_RESTAURANT_COLUMNS,
        "posexplode(doc.menu) AS (position, item)",
    )
    return items_df.selectExpr(
        "id AS source_id",
        "position",
        "item._id AS product_id",
        "item.name AS product_name",
        f"{as_decimal('item.price')} AS product_price",
        "update_ts",
        "restaurant_id",
        "restaurant_name",
    )


def couriers(docs: DataFrame) -> DataFrame:
    """Return one row per staged courier version."""
    parsed_df = parse_json_fields(spread(docs, "id"), "data", _ID_NAME_FIELDS)
    return parsed_df.selectExpr(
        "id AS source_id", "doc._id AS id_courier", "doc.name", "update_ts AS seen_ts"
    )


def orders(docs: DataFrame) -> DataFrame:
    """Return one row per staged order. The structs in `statuses` compare by timestamp, then position."""
    fields = {
        "_id": TEXT,
        "date": TEXT,
        "cost": RAW,
        "channel": TEXT,
        "user": {"id": TEXT},
        "restaurant": {"id": TEXT},
    }
    status_sql = f"struct({as_timestamp('entry.dttm')} AS dttm, index AS position, entry.status AS status)"
    return parse_json_fields(
        spread(docs, "id"), "object_value", fields | STATUSES_FIELD
    ).selectExpr(
        "id AS source_id",
        "object_id",
        "doc._id AS order_key",
        f"{as_timestamp('doc.date')} AS ts",
        f"{as_decimal('doc.cost')} AS cost",
        "doc.channel",
        "doc.user.id AS user_key",
        "doc.restaurant.id AS restaurant_key",
        f"transform(doc.statuses, (entry, index) -> {status_sql}) AS statuses",
    )


def first_status_time_sql(status: str) -> str:
    """Build a SQL expression over `orders` for the earliest timestamp with exactly the given status."""
    return f"array_min(transform(statuses, entry -> IF(entry.status = '{status}', entry.dttm, NULL)))"


def latest_status_sql() -> str:
    """Build a SQL expression over `orders` for the latest entry in `statuses`, breaking ties by highest position."""
    return "array_max(filter(statuses, entry -> entry.dttm IS NOT NULL))"


def _status_histories(docs: DataFrame) -> DataFrame:
    return add_optimizer_barrier(
        orders(docs).select("source_id", "order_key", "statuses")
    )


def latest_statuses(docs: DataFrame) -> DataFrame:
    """Return each order's latest status entries, including ties. `tied_rows` > 1 marks an ambiguous order."""
    histories_df = with_barrier_column(
        _status_histories(docs), "latest_ts", f"{latest_status_sql()}.dttm"
    )
    latest_df = add_optimizer_barrier(
        histories_df.selectExpr(
            "source_id",
            "order_key",
            "filter(statuses, s -> s.dttm = latest_ts) AS tied",
        )
    )
    return latest_df.selectExpr(
        "source_id", "order_key", "size(tied) AS tied_rows", "inline(tied)"
    ).selectExpr(
        "source_id",
        "position",
        "order_key",
        "status AS order_status",
        "dttm",
        "tied_rows",
    )


def deliveries(docs: DataFrame) -> DataFrame:
    """Return one row per staged delivery version, with measures rounded to integers and the unrounded `raw_rate`."""
    return parse_json_fields(spread(docs, "id"), "data", _DELIVERY_FIELDS).selectExpr(
        *_DELIVERY_COLUMNS,
        *(
            f"{as_rounded_int(f'doc.{name}')} AS {name}"
            for name in dds.DELIVERY_MEASURES
        ),
        f"{as_decimal('doc.rate', 'decimal(30,20)')} AS raw_rate",
        "update_ts AS seen_ts",
    )


def transactions(events: DataFrame) -> DataFrame:
    """Return bonus transactions with all input columns plus `user_id`, `order_key` and the untyped `lines`."""
    fields = {"user_id": RAW, "order_id": TEXT, "product_payments": _LINES_SCHEMA}
    # Some producers send the array as a JSON-encoded string. This fallback runs only for events without a plain array.
    fallback_sql = parse(
        parse("event_value", {"product_payments": TEXT}) + ".product_payments",
        _LINES_SCHEMA,
    )
    return parse_json_fields(
        spread(events.filter(TRANSACTION_FILTER), "id"), "event_value", fields
    ).selectExpr(
        *events.columns,
        f"{as_exact_int('doc.user_id')} AS user_id",
        "doc.order_id AS order_key",
        f"coalesce(doc.product_payments, {fallback_sql}) AS lines",
    )


def _typed_line_sql(line: str) -> str:
    """Build a SQL expression that casts an element of `lines` to a typed struct with an unrounded price."""
    return f"""struct(
        {line}.product_id AS product_id,
        {as_exact_int(f"{line}.quantity", "int")} AS quantity,
        {as_decimal(f"{line}.price", EXACT_PRICE_TYPE)} AS price,
        {as_decimal(f"{line}.bonus_payment")} AS bonus_payment,
        {as_decimal(f"{line}.bonus_grant")} AS bonus_grant
    )"""


def _line_measures_sql(typed_line: str) -> str:
    """Build a SQL struct of `product_id` and `LINE_MEASURES` from a `_typed_line_sql` struct."""
    return f"""struct(
        {typed_line}.product_id AS product_id,
        {typed_line}.quantity AS quantity,
        {round_to_cents(f"{typed_line}.price")} AS price,
        {line_total(f"{typed_line}.price", f"{typed_line}.quantity")} AS total_sum,
        {typed_line}.bonus_payment AS bonus_payment,
        {typed_line}.bonus_grant AS bonus_grant
    )"""


def lines(events: DataFrame) -> DataFrame:
    """Explode each bonus transaction into one row per line item, with its `total_sum`."""
    event_columns = ("event_id", "position", "event_ts", "user_id", "order_key")
    exploded_df = transactions(events).selectExpr(
        "*", "id AS event_id", "posexplode(lines) AS (position, line)"
    )
    typed_df = exploded_df.selectExpr(
        *event_columns, f"{_typed_line_sql('line')} AS exact"
    )
    return typed_df.selectExpr(
        *event_columns, f"inline(array({_line_measures_sql('exact')}))"
    )


def with_line_totals(payments_df: DataFrame) -> DataFrame:
    """Replace `lines` in the output of `transactions` with the `line_count` and totals of the valid lines.

    A line is valid if all its measures are non-null and non-negative. Aggregating within each row avoids a shuffle.
    """
    measures_sql = f"transform(transform(lines, line -> {_typed_line_sql('line')}), exact -> {_line_measures_sql('exact')})"
    is_valid_sql = " AND ".join(f"line.{name} >= 0" for name in LINE_MEASURES)
    valid_lines_sql = (
        f"coalesce(filter({measures_sql}, line -> {is_valid_sql}), array())"
    )
    total_exprs = (
        f"aggregate(sound, CAST(0 AS {TOTAL_TYPE}), (total, line) -> CAST(total + line.{name} AS {TOTAL_TYPE})) AS {name}"
        for name in LINE_SUMS
    )
    return with_barrier_column(payments_df, "sound", valid_lines_sql).selectExpr(
        "* EXCEPT (lines, sound)", "size(sound) AS line_count", *total_exprs
    )


def rank_changes(events: DataFrame) -> DataFrame:
    """Return the 'user_rank' events that have both a `user_id` and a `rank_id`."""
    parsed_df = parse_json_fields(
        events.filter("event_type = 'user_rank'"),
        "event_value",
        {"user_id": RAW, "rank_id": RAW},
    )
    typed_df = parsed_df.selectExpr(
        "id AS event_id",
        "event_ts",
        f"{as_exact_int('doc.user_id')} AS user_id",
        f"{as_exact_int('doc.rank_id')} AS rank_id",
    )
    return add_optimizer_barrier(typed_df).filter(
        "user_id IS NOT NULL AND rank_id IS NOT NULL"
    )


def payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all bonus transaction lines with typed columns and line totals, before validation."""
    return lines(open_tables(spark, folder).read(stg.BONUS_EVENTS))


def restaurant_menu_items(spark: SparkSession, folder: str) -> DataFrame:
    """Explode staged menus into typed items, keeping invalid and duplicate ones, to trace products to their source."""
    return menu_items(open_tables(spark, folder).read(stg.RESTAURANT_DOCS))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each staged order's statuses into typed rows to trace its status transitions."""
    histories_df = _status_histories(open_tables(spark, folder).read(stg.ORDER_DOCS))
    entries_df = histories_df.selectExpr("source_id", "order_key", "inline(statuses)")
    return entries_df.selectExpr(
        "source_id", "position", "order_key", "status AS order_status", "dttm"
    )


def order_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's latest status. All statuses tied on the latest timestamp are included for review."""
    return latest_statuses(open_tables(spark, folder).read(stg.ORDER_DOCS))


def delivery_typed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged delivery as typed columns, with a list of the fields that failed to parse."""
    docs = open_tables(spark, folder).read(stg.DELIVERY_DOCS)
    parsed_df = parse_json_fields(spread(docs, "id"), "data", _DELIVERY_FIELDS)
    measure_exprs = (
        f"{as_decimal(f'doc.{name}')} AS {name}" for name in dds.DELIVERY_MEASURES
    )
    typed_df = parsed_df.selectExpr(*_DELIVERY_COLUMNS, *measure_exprs, "doc")
    unparsable_fields_sql = ", ".join(
        f"IF({name} IS NULL AND doc.{name} IS NOT NULL, '{name}', NULL)"
        for name in ("delivery_ts", "rate", "sum", "tip_sum")
    )
    return typed_df.selectExpr(
        "* EXCEPT (doc)",
        f"IF(doc IS NULL, 'data', concat_ws(',', {unparsable_fields_sql})) AS unreadable_fields",
    )
