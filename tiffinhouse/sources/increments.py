"""Cursor-based incremental reads. Filters use simple comparisons to allow predicate pushdown."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tiffinhouse.catalog import Table, stg
from tiffinhouse.functions.times import time_literal
from tiffinhouse.storage.state import Cursors, workflow_key

# State table keys for the bonus system's three id cursors.
RANKS_WORKFLOW = workflow_key("example_ranks")
ACCOUNTS_WORKFLOW = workflow_key("example_users")
EVENTS_WORKFLOW = workflow_key("example_events")


class Collection(NamedTuple):
    """An order system collection and its target staging table."""

    name: str
    table: Table

    @property
    def workflow(self) -> str:
        """The state table key for the collection's timestamp cursor."""
        return workflow_key(f"ordersystem_{self.name}")


RESTAURANTS = Collection("restaurants", stg.RESTAURANT_DOCS)
USERS = Collection("users", stg.USER_DOCS)
ORDERS = Collection("orders", stg.ORDER_DOCS)

# Listed in load order, since orders reference restaurants and users.
COLLECTIONS = (RESTAURANTS, USERS, ORDERS)


def rows_after_id(df: DataFrame, cursor: int, limit: int | None = None) -> DataFrame:
    """Return rows with an `id` greater than the cursor, optionally only the first `limit` in id order."""
    new_rows = df.filter(f"id > {cursor}")
    return new_rows if limit is None else new_rows.orderBy("id").limit(limit)


def versions_after(feed: DataFrame, collection: Collection, cursor: str) -> DataFrame:
    """Return the collection's document versions updated strictly after `cursor`, excluding null timestamps."""
    return feed.filter(
        f"collection_name = '{collection.name}' AND update_ts > {time_literal(cursor)}"
    )


def collection_cursor_sql(cursors: Cursors) -> str:
    """Build a SQL expression mapping `collection_name` to its timestamp cursor, or null for unknown collections."""
    branches = (
        f"WHEN '{coll.name}' THEN {time_literal(cursors.time(coll.workflow))}"
        for coll in COLLECTIONS
    )
    return f"CASE collection_name {' '.join(branches)} END"
