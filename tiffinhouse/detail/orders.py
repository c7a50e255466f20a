"""Detail-layer loads for users, restaurants, products, order timestamps, orders and sales."""

from pyspark.sql import DataFrame

from tiffinhouse.catalog import dds, stg
from tiffinhouse.detail.load import LoadInputs, Load, Lookup, RecordSource
from tiffinhouse.functions.sql import add_optimizer_barrier, named_exprs
from tiffinhouse.functions.times import OPEN_END, round_to_second, time_of_day
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.ranking import keep_max_per_key
from tiffinhouse.staging import records

IS_CLOSED = "order_status = 'CLOSED'"

# A resent or corrected payment line replaces the earlier one for its order and product; lines are never summed.
LINE_VERSION_ORDER = ("event_id", "position")

# Names and prices are overwritten in place (SCD Type 1), so a row's validity starts at its latest update.
_VALIDITY_COLUMNS = ("update_ts AS active_from", f"{OPEN_END} AS active_to")


def _parse_order_headers(docs: DataFrame) -> DataFrame:
    """Parse staged orders, keeping only the latest status; `tied_statuses` counts the entries with its timestamp."""
    orders = records.orders(docs).drop("channel")
    with_latest_status = orders.selectExpr(
        "*",
        "size(statuses) > 0 AS has_statuses",
        f"{records.latest_status_sql()} AS latest",
    )
    tie_count_expr = "array_size(filter(statuses, entry -> entry.dttm = latest.dttm)) AS tied_statuses"
    return add_optimizer_barrier(with_latest_status).selectExpr(
        "* EXCEPT (statuses, latest)",
        "latest.status AS order_status",
        "latest.dttm AS status_ts",
        tie_count_expr,
    )


USER_RECORDS = RecordSource("users", stg.USER_DOCS, records.users, id_column="id")
RESTAURANT_RECORDS = RecordSource(
    "restaurants", stg.RESTAURANT_DOCS, records.restaurants, id_column="id"
)
MENU_ITEMS = RecordSource("menu_items", stg.RESTAURANT_DOCS, records.menu_items)
ORDER_HEADERS = RecordSource("orders", stg.ORDER_DOCS, _parse_order_headers)
PAYMENT_LINES = RecordSource(
    "payment_lines", stg.BONUS_EVENTS, records.lines, id_column="event_id"
)


def _build_restaurant_rows(inputs: LoadInputs) -> DataFrame:
    return inputs.records(RESTAURANT_RECORDS).selectExpr(
        "* EXCEPT (update_ts)", *_VALIDITY_COLUMNS
    )


def _build_timestamp_rows(inputs: LoadInputs) -> DataFrame:
    return inputs.records(ORDER_HEADERS).selectExpr(
        "source_id AS id",
        "ts",
        *(f"smallint({part}(ts)) AS {part}" for part in ("year", "month", "day")),
        f"{time_of_day('ts')} AS time",
        "date(ts) AS date",
    )


def join_product_restaurants(
    menu_items: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Build product rows from menu items; `restaurant_id` is null if there is no match in `restaurants`."""
    restaurant_ids = restaurants.selectExpr("id AS source_id", "id AS restaurant_id")
    return lookup_join(
        add_optimizer_barrier(menu_items), restaurant_ids, "source_id"
    ).selectExpr("* EXCEPT (update_ts)", *_VALIDITY_COLUMNS)


def _build_product_rows(inputs: LoadInputs) -> DataFrame:
    return join_product_restaurants(
        inputs.records(MENU_ITEMS), inputs.read(dds.DM_RESTAURANTS)
    )


def join_order_dimensions(
    headers: DataFrame, users: DataFrame, restaurants: DataFrame, timestamps: DataFrame
) -> DataFrame:
    """Return the orders that have statuses, adding `user_id`, `restaurant_id`, `timestamp_id` and its `order_date`.

    The timestamp lookup matches the latest status time rounded to the second, so the row may come from any order.
    Join keys are not unique in the dimensions, so each is first deduplicated to its minimum id to prevent fan-out.
    """
    user_ids = users.groupBy(*named_exprs(user_key="user_id")).agg(
        *named_exprs(user_id="min(id)")
    )
    restaurant_ids = restaurants.groupBy(
        *named_exprs(restaurant_key="restaurant_id")
    ).agg(*named_exprs(restaurant_id="min(id)"))
    timestamp_ids = timestamps.groupBy(
        *named_exprs(status_second=round_to_second("ts"))
    ).agg(*named_exprs(timestamp_id="min(id)", order_date="min_by(date, id)"))
    orders = headers.filter("has_statuses").selectExpr(
        "* EXCEPT (has_statuses, tied_statuses, ts)",
        f"{round_to_second('status_ts')} AS status_second",
    )
    orders = lookup_join(orders, user_ids, "user_key")
    orders = lookup_join(orders, restaurant_ids, "restaurant_key")
    return lookup_join(orders, timestamp_ids, "status_second").drop("status_second")


def _build_order_rows(inputs: LoadInputs) -> DataFrame:
    dimensions = (
        inputs.read(table)
        for table in (dds.DM_USERS, dds.DM_RESTAURANTS, dds.DM_TIMESTAMPS)
    )
    latest_deliveries = (
        inputs.read(dds.DM_DELIVERIES)
        .filter("delivery_key IS NOT NULL")
        .groupBy(*named_exprs(object_id="order_object_id"))
        .agg(*named_exprs(delivery_id="max_by(id, source_id)"))
    )
    return lookup_join(
        join_order_dimensions(inputs.records(ORDER_HEADERS), *dimensions),
        latest_deliveries,
        "object_id",
    )


def to_sale_lines(lines: DataFrame) -> DataFrame:
    """Map payment lines to the fact table's column names, reserving `product_id` for the surrogate key."""
    return lines.selectExpr(
        "event_id",
        "position",
        "order_key",
        "product_id AS product_key",
        "quantity AS count",
        *dds.SALE_AMOUNTS,
    )


def get_latest_sales_by_natural_key(
    valid_lines: DataFrame, product_keys: DataFrame
) -> DataFrame:
    """Return the latest line per order and natural `product_id`, once for each `restaurant_id` selling the product."""
    latest_lines = keep_max_per_key(
        valid_lines, ["order_key", "product_key"], LINE_VERSION_ORDER
    )
    return lookup_join(
        latest_lines.withColumnRenamed("product_key", "product_id"),
        product_keys,
        "product_id",
        "inner",
    )


def _build_sale_rows(inputs: LoadInputs) -> DataFrame:
    """Join payment lines to loaded orders. Lines have no restaurant key, so each matches its product on every menu."""
    lines = to_sale_lines(inputs.records(PAYMENT_LINES))
    orders = inputs.read(dds.DM_ORDERS).selectExpr("order_key", "id AS order_id")
    products = inputs.read(dds.DM_PRODUCTS).selectExpr(
        "product_id AS product_key", "id AS product_id"
    )
    return lookup_join(
        lookup_join(lines, orders, "order_key", "inner"), products, "product_key"
    )


USERS = Load(
    dds.DM_USERS, lambda inputs: inputs.records(USER_RECORDS), USER_RECORDS, origin="id"
)
RESTAURANTS = Load(
    dds.DM_RESTAURANTS, _build_restaurant_rows, RESTAURANT_RECORDS, origin="id"
)
TIMESTAMPS = Load(dds.DM_TIMESTAMPS, _build_timestamp_rows, ORDER_HEADERS, origin="id")
PRODUCTS = Load(
    dds.DM_PRODUCTS,
    _build_product_rows,
    MENU_ITEMS,
    newest=("position",),
    lookups=(Lookup(dds.DM_RESTAURANTS, "id", "source_id", ()),),
)
ORDERS = Load(
    dds.DM_ORDERS,
    _build_order_rows,
    ORDER_HEADERS,
    newest=("source_id",),
    rivals="order_key",
    lookups=(
        Lookup(dds.DM_USERS, "user_id", "user_key", ("user_id",)),
        Lookup(
            dds.DM_RESTAURANTS, "restaurant_id", "restaurant_key", ("restaurant_id",)
        ),
        Lookup(
            dds.DM_TIMESTAMPS,
            round_to_second("ts"),
            round_to_second("status_ts"),
            ("ts",),
        ),
        Lookup(
            dds.DM_DELIVERIES,
            "nvl2(delivery_key, order_object_id, NULL)",
            "object_id",
            ("delivery_key", "order_object_id", "source_id"),
        ),
    ),
)
SALES = Load(
    dds.FCT_PRODUCT_SALES,
    _build_sale_rows,
    PAYMENT_LINES,
    newest=LINE_VERSION_ORDER,
    origin="event_id",
    rivals="order_key",
    lookups=(
        Lookup(dds.DM_ORDERS, "order_key", "order_key", ("order_key",)),
        Lookup(dds.DM_PRODUCTS, "product_id", "product_id", ("product_id",)),
    ),
)

ORDER_LOADS = (USERS, RESTAURANTS, TIMESTAMPS, ORDERS)
SALES_LOADS = (*ORDER_LOADS, PRODUCTS, SALES)
