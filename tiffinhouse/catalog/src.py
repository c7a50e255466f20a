"""Raw input tables from the three source systems. No constraints are enforced, and rows may be duplicated."""

from tiffinhouse.catalog import stg
from tiffinhouse.catalog.table import TIMESTAMP_TYPE, Table

DOC_FEED = Table(
    "src",
    "doc_feed",
    {
        "object_id": "string",
        "collection_name": "string",
        "update_ts": TIMESTAMP_TYPE,
        "document": "string",
    },
    key=(),
    nullable=("update_ts",),
)

OUTBOX_FEED = Table(
    "src",
    "outbox_feed",
    {
        "id": "bigint",
        "event_ts": TIMESTAMP_TYPE,
        "event_type": "string",
        "event_value": "string",
        "read_ts": TIMESTAMP_TYPE,
    },
    key=(),
    nullable=("event_ts", "event_type", "event_value"),
)

API_PAGES = Table(
    "src",
    "api_pages",
    {
        "run_id": "bigint",
        "resource": "string",
        "page_offset": "bigint",
        "fetched_at": TIMESTAMP_TYPE,
        "status_code": "int",
        "body": "string",
    },
    key=("run_id", "resource", "page_offset"),
    nullable=("status_code", "body"),
)

BONUS_USERS = Table("src", "bonus_users", stg.BONUS_USERS.columns)

BONUS_RANKS = Table("src", "bonus_ranks", stg.BONUS_RANKS.columns)
