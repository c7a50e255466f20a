"""Menu price history (SCD Type 2). The product dimension overwrites prices; this keeps their validity intervals."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import Table, src, stg
from tiffinhouse.catalog.table import AMOUNT_TYPE, TIMESTAMP_TYPE, TOTAL_TYPE
from tiffinhouse.concurrency import run_concurrently
from tiffinhouse.functions.json_fields import (
    as_decimal,
    is_json_object,
    parse_json_fields,
    unwrap_id,
)
from tiffinhouse.functions.sql import add_optimizer_barrier, named_exprs
from tiffinhouse.functions.times import OPEN_END
from tiffinhouse.operators.intervals import min_value_over_time
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.ordered import as_of_join, next_non_null, scan_groups
from tiffinhouse.sources.folder import Folder
from tiffinhouse.sources.increments import RESTAURANTS
from tiffinhouse.staging import records
from tiffinhouse.staging.bonus_system import load_outbox
from tiffinhouse.storage.scratch import checkpoint
from tiffinhouse.storage.warehouse import Warehouse

PRICE_HISTORY = Table(
    "dds",
    "product_price_history",
    {
        "restaurant_key": "string",
        "product_id": "string",
        "active_from": TIMESTAMP_TYPE,
        "active_to": TIMESTAMP_TYPE,
        "product_price": AMOUNT_TYPE,
        "is_current": "boolean",
    },
    key=("restaurant_key", "product_id", "active_from"),
)


def _get_menu_versions(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each restaurant's valid staged and newer versions, deduplicated by timestamp, with the next timestamp."""
    restaurant_feed = feed.filter(
        f"collection_name = '{RESTAURANTS.name}' AND update_ts IS NOT NULL"
    )
    newer_versions = lookup_join(
        restaurant_feed,
        staged.selectExpr("object_id", "update_ts AS staged_ts"),
        "object_id",
    ).filter("staged_ts IS NULL OR update_ts > staged_ts")
    all_versions = staged.selectExpr(
        "object_id", "update_ts", "object_value AS document"
    ).unionByName(newer_versions.select("object_id", "update_ts", "document"))
    versions = (
        all_versions.filter(is_json_object("document"))
        .groupBy("object_id", "update_ts")
        .agg(*named_exprs(document="max(document)"))
    )
    return scan_groups(
        versions, ["object_id"], ["update_ts"], next_ts=next_non_null("update_ts")
    )


def build_price_intervals(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Build `PRICE_HISTORY` rows by merging consecutive versions with the same restaurant, product and price.

    Each price emits +1 at its version's timestamp and -1 at the next version's. These cancel out for adjacent
    intervals with the same price, so the remaining boundaries alternate between start and end.
    """
    menu_items = parse_json_fields(
        _get_menu_versions(staged, feed), "document", records.MENU_FIELD
    ).selectExpr(
        "object_id AS restaurant_key",
        "update_ts",
        "next_ts",
        "posexplode(doc.menu) AS (position, item)",
    )
    typed_items = menu_items.selectExpr(
        "* EXCEPT (item)",
        f"{unwrap_id('item._id')} AS product_id",
        f"{as_decimal('item.price')} AS price",
    )
    version_prices = (
        add_optimizer_barrier(typed_items)
        .filter("product_id IS NOT NULL AND price >= 0")
        .groupBy("restaurant_key", "product_id", "update_ts", "next_ts")
        .agg(*named_exprs(product_price="max_by(price, position)"))
    )
    price_keys = ["restaurant_key", "product_id", "product_price"]
    deltas = version_prices.selectExpr(
        *price_keys, "stack(2, update_ts, 1, next_ts, -1) AS (time, step)"
    ).filter("time IS NOT NULL")
    boundaries = (
        deltas.groupBy(*price_keys, "time")
        .agg(*named_exprs(step="sum(step)"))
        .filter("step != 0")
    )
    intervals = scan_groups(
        boundaries, price_keys, ["time"], end_ts=next_non_null("time")
    ).filter("step > 0")
    return intervals.selectExpr(
        "restaurant_key",
        "product_id",
        "time AS active_from",
        f"coalesce(end_ts, {OPEN_END}) AS active_to",
        "product_price",
        "end_ts IS NULL AS is_current",
    )


def store_price_history(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Rebuild `PRICE_HISTORY` from the staged restaurants and their later versions, and return it."""
    return warehouse.publish(
        PRICE_HISTORY, build_price_intervals(warehouse.read(stg.RESTAURANT_DOCS), feed)
    )


def build_min_price_timeline(history: DataFrame) -> DataFrame:
    """Return each product's minimum `menu_price` across restaurants, effective from `event_ts`; null if unlisted."""
    intervals = history.select(
        *named_exprs(
            key="product_id",
            start="active_from",
            end="active_to",
            value="product_price",
        )
    )
    return min_value_over_time(intervals).selectExpr(
        "key AS product_id", "time AS event_ts", "value AS menu_price"
    )


def compare_with_menu(payment_lines: DataFrame, timeline: DataFrame) -> DataFrame:
    """Compare each payment line's `price` with the `build_min_price_timeline` price as of its `event_ts`."""
    comparison_sql = """CASE
        WHEN menu_price IS NULL THEN 'unlisted'
        WHEN price = menu_price THEN 'equal'
        WHEN price > menu_price THEN 'above'
        ELSE 'below'
    END"""
    return as_of_join(
        payment_lines, timeline, ["product_id"], "event_ts", "menu_price"
    ).selectExpr(
        "*",
        f"CAST(price - menu_price AS {TOTAL_TYPE}) AS price_gap",
        f"{comparison_sql} AS verdict",
    )


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the validity intervals of menu prices from successive restaurant versions."""
    sources = Folder(spark, folder)
    return store_price_history(sources.as_warehouse(), sources.read(src.DOC_FEED))


def sales_at_menu_price(spark: SparkSession, folder: str) -> DataFrame:
    """Load the outbox and flag payment lines charged above or below the menu price in effect at payment time."""
    sources = Folder(spark, folder)
    warehouse = sources.as_warehouse()

    def load_payment_lines() -> DataFrame:
        load_outbox(warehouse, sources)
        lines = records.lines(warehouse.read(stg.BONUS_EVENTS)).filter(
            "product_id IS NOT NULL AND price IS NOT NULL"
        )
        return checkpoint(
            lines.select("event_id", "position", "product_id", "event_ts", "price")
        )

    def build_timeline() -> DataFrame:
        return checkpoint(
            build_min_price_timeline(
                store_price_history(warehouse, sources.read(src.DOC_FEED))
            )
        )

    return compare_with_menu(
        *run_concurrently(spark, [load_payment_lines, build_timeline])
    )
