"""The staging layer: source system records with unparsed JSON payloads."""

from tiffinhouse.catalog.table import (
    NOW,
    TIMESTAMP_TYPE,
    Table,
    non_negative_checks,
    state_table,
    zero_defaults,
)

MAX_RANK_NAME_LENGTH = 2048


def _document_table(name: str) -> Table:
    """Define a table holding the latest version of each document in an order-system collection."""
    columns = {
        "id": "bigint",
        "object_id": "string",
        "object_value": "string",
        "update_ts": TIMESTAMP_TYPE,
    }
    return Table("stg", name, columns, key=("object_id",), generated_id=True)


def _record_table(name: str, nullable: tuple[str, ...] = ()) -> Table:
    """Define a table holding the distinct records of a courier API resource and their last-seen timestamps.

    `digest` is the SHA-256 of the canonical JSON. The first load backfills it for imported rows.
    """
    return Table(
        "stg",
        name,
        {
            "id": "bigint",
            "data": "string",
            "update_ts": TIMESTAMP_TYPE,
            "digest": "string",
        },
        key=("digest",),
        generated_id=True,
        nullable=(*nullable, "digest"),
        defaults={"update_ts": NOW},
        lineage=("digest",),
    )


ORDER_DOCS = _document_table("order_docs")
RESTAURANT_DOCS = _document_table("restaurant_docs")
USER_DOCS = _document_table("user_docs")

COURIER_DOCS = _record_table("courier_docs")
DELIVERY_DOCS = _record_table("delivery_docs", nullable=("update_ts",))

BONUS_EVENTS = Table(
    "stg",
    "bonus_events",
    {
        "id": "bigint",
        "event_ts": TIMESTAMP_TYPE,
        "event_type": "string",
        "event_value": "string",
        "stream_read_ts": TIMESTAMP_TYPE,
    },
    nullable=("stream_read_ts",),
    lineage=("stream_read_ts",),
)

BONUS_RANKS = Table(
    "stg",
    "bonus_ranks",
    {
        "id": "bigint",
        "name": "string",
        "bonus_percent": "decimal(19,5)",
        "min_payment_threshold": "decimal(19,5)",
    },
    checks={
        **non_negative_checks("bonus_percent"),
        "name_length": f"length(name) <= {MAX_RANK_NAME_LENGTH}",
    },
    defaults=zero_defaults("bonus_percent", "min_payment_threshold"),
)

BONUS_USERS = Table(
    "stg", "bonus_users", {"id": "bigint", "order_user_id": "string"}, generated_id=True
)

LOAD_STATE = state_table("stg")

JSON_TABLES = (
    ORDER_DOCS,
    RESTAURANT_DOCS,
    USER_DOCS,
    COURIER_DOCS,
    DELIVERY_DOCS,
    BONUS_EVENTS,
)
TABLES = (*JSON_TABLES, LOAD_STATE, BONUS_RANKS, BONUS_USERS)


def get_json_column(table: Table) -> str:
    """Return the name of the JSON payload column of a table in `JSON_TABLES`."""
    return next(
        name
        for name in ("object_value", "data", "event_value")
        if name in table.columns
    )


def get_timestamp_column(table: Table) -> str:
    """Return the name of the event or update timestamp column of a table in `JSON_TABLES`."""
    return "event_ts" if table is BONUS_EVENTS else "update_ts"
