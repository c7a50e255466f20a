"""The detail layer: dimension and fact tables, linked by surrogate keys."""

from tiffinhouse.catalog.table import (
    AMOUNT_TYPE,
    NOW,
    TIMESTAMP_TYPE,
    Table,
    non_negative_checks,
    state_table,
    zero_defaults,
)

FIRST_YEAR = 2022
LAST_YEAR = 2499
MAX_DELIVERY_KEY_LENGTH = 50
SALE_AMOUNTS = ("price", "total_sum", "bonus_payment", "bonus_grant")
DELIVERY_MEASURES = ("sum", "rate", "tip_sum")

DM_USERS = Table(
    "dds",
    "dm_users",
    {
        "id": "bigint",
        "user_id": "string",
        "user_login": "string",
        "user_name": "string",
    },
)

DM_RESTAURANTS = Table(
    "dds",
    "dm_restaurants",
    {
        "id": "bigint",
        "restaurant_id": "string",
        "restaurant_name": "string",
        "active_from": TIMESTAMP_TYPE,
        "active_to": TIMESTAMP_TYPE,
    },
    defaults={"active_from": NOW},
)

DM_TIMESTAMPS = Table(
    "dds",
    "dm_timestamps",
    {
        "id": "bigint",
        "ts": TIMESTAMP_TYPE,
        "year": "smallint",
        "month": "smallint",
        "day": "smallint",
        "time": "string",
        "date": "date",
    },
    checks={
        "year_range": f"year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}",
        "month_range": "month BETWEEN 1 AND 12",
        "day_range": "day BETWEEN 1 AND 31",
    },
)

DM_PRODUCTS = Table(
    "dds",
    "dm_products",
    {
        "id": "bigint",
        "restaurant_id": "bigint",
        "product_id": "string",
        "product_name": "string",
        "product_price": AMOUNT_TYPE,
        "active_from": TIMESTAMP_TYPE,
        "active_to": TIMESTAMP_TYPE,
    },
    key=("restaurant_id", "product_id"),
    generated_id=True,
    checks=non_negative_checks("product_price"),
    foreign_keys={"restaurant_id": DM_RESTAURANTS},
    defaults={**zero_defaults("product_price"), "active_from": NOW},
)

DM_COURIER = Table(
    "dds",
    "dm_courier",
    {
        "id": "bigint",
        "id_courier": "string",
        "name": "string",
        "update_ts": TIMESTAMP_TYPE,
    },
    key=("id_courier",),
    generated_id=True,
    defaults={"update_ts": NOW},
)

DM_DELIVERY_ADDRESS = Table(
    "dds",
    "dm_delivery_address",
    {"id": "bigint", "address": "string"},
    key=("address",),
    generated_id=True,
)

DM_DELIVERY_TS = Table(
    "dds",
    "dm_delivery_ts",
    {"id": "bigint", "delivery_ts": TIMESTAMP_TYPE},
    key=("delivery_ts",),
    generated_id=True,
    nullable=("delivery_ts",),
)

DM_DELIVERIES = Table(
    "dds",
    "dm_deliveries",
    {
        "id": "bigint",
        "delivery_key": "string",
        "delivery_ts_id": "bigint",
        "courier_id": "bigint",
        "address_id": "bigint",
        "source_id": "bigint",
        "order_object_id": "string",
    },
    key=("delivery_key",),
    generated_id=True,
    nullable=(
        "delivery_key",
        "delivery_ts_id",
        "courier_id",
        "address_id",
        "order_object_id",
    ),
    checks={
        "delivery_key_length": f"length(delivery_key) <= {MAX_DELIVERY_KEY_LENGTH}"
    },
    foreign_keys={
        "delivery_ts_id": DM_DELIVERY_TS,
        "courier_id": DM_COURIER,
        "address_id": DM_DELIVERY_ADDRESS,
    },
    lineage=("source_id", "order_object_id"),
)

DM_ORDERS = Table(
    "dds",
    "dm_orders",
    {
        "id": "bigint",
        "order_key": "string",
        "order_status": "string",
        "user_id": "bigint",
        "restaurant_id": "bigint",
        "timestamp_id": "bigint",
        "delivery_id": "bigint",
    },
    key=("order_key",),
    generated_id=True,
    nullable=("delivery_id",),
    foreign_keys={
        "user_id": DM_USERS,
        "restaurant_id": DM_RESTAURANTS,
        "timestamp_id": DM_TIMESTAMPS,
        "delivery_id": DM_DELIVERIES,
    },
)

FCT_PRODUCT_SALES = Table(
    "dds",
    "fct_product_sales",
    {
        "id": "bigint",
        "product_id": "bigint",
        "order_id": "bigint",
        "count": "int",
        **dict.fromkeys(SALE_AMOUNTS, AMOUNT_TYPE),
    },
    key=("order_id", "product_id"),
    generated_id=True,
    checks=non_negative_checks("count", *SALE_AMOUNTS),
    foreign_keys={"order_id": DM_ORDERS, "product_id": DM_PRODUCTS},
    defaults=zero_defaults("count", *SALE_AMOUNTS),
)

FCT_DELIVERY = Table(
    "dds",
    "fct_delivery",
    {
        "id": "bigint",
        "delivery_id": "bigint",
        **dict.fromkeys(DELIVERY_MEASURES, "int"),
    },
    key=("delivery_id",),
    generated_id=True,
    foreign_keys={"delivery_id": DM_DELIVERIES},
)

LOAD_STATE = state_table("dds")

TABLES = (
    DM_USERS,
    DM_RESTAURANTS,
    DM_TIMESTAMPS,
    DM_PRODUCTS,
    DM_COURIER,
    DM_DELIVERY_ADDRESS,
    DM_DELIVERY_TS,
    DM_DELIVERIES,
    DM_ORDERS,
    FCT_PRODUCT_SALES,
    FCT_DELIVERY,
    LOAD_STATE,
)
