"""Report constraint violations in staged records before any load rejects or supersedes them."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import Table, dds, stg
from tiffinhouse.detail.views import DetailViews
from tiffinhouse.functions.sql import named_exprs, union_all
from tiffinhouse.operators.constraints import repeated_keys
from tiffinhouse.sources.folder import open_tables
from tiffinhouse.staging import records


def _null_counts(table: Table, candidates: DataFrame, *columns: str) -> DataFrame:
    counts = candidates.selectExpr(
        "count(*) AS checked_rows", *(f"count({name}) AS {name}" for name in columns)
    )
    unpivoted = counts.unpivot("checked_rows", list(columns), "column_name", "filled")
    return unpivoted.selectExpr(
        f"'{table.name}' AS table_name",
        "column_name",
        "checked_rows",
        "checked_rows - filled AS null_rows",
    )


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in the staged records for each required column of the detail layer."""
    read = open_tables(spark, folder).read
    restaurant_docs = read(stg.RESTAURANT_DOCS)
    deliveries = records.deliveries(read(stg.DELIVERY_DOCS))
    lines = records.lines(read(stg.BONUS_EVENTS)).withColumnRenamed("quantity", "count")
    menu_columns = ("product_id", "product_name", "product_price")
    return union_all(
        [
            _null_counts(
                dds.DM_USERS,
                records.users(read(stg.USER_DOCS)),
                "user_id",
                "user_login",
                "user_name",
            ),
            _null_counts(
                dds.DM_RESTAURANTS,
                records.restaurants(restaurant_docs),
                "restaurant_id",
                "restaurant_name",
            ),
            _null_counts(
                dds.DM_PRODUCTS, records.menu_items(restaurant_docs), *menu_columns
            ),
            _null_counts(dds.DM_TIMESTAMPS, records.orders(read(stg.ORDER_DOCS)), "ts"),
            _null_counts(
                dds.DM_COURIER,
                records.couriers(read(stg.COURIER_DOCS)),
                "id_courier",
                "name",
            ),
            _null_counts(dds.DM_DELIVERY_ADDRESS, deliveries, "address"),
            _null_counts(
                dds.FCT_DELIVERY,
                deliveries.filter("delivery_key IS NOT NULL"),
                *dds.DELIVERY_MEASURES,
            ),
            _null_counts(dds.FCT_PRODUCT_SALES, lines, "count", *dds.SALE_AMOUNTS),
        ]
    )


def _find_range_violations(
    df: DataFrame, source_id: str, position: str, **rules: tuple[str, int, int | None]
) -> DataFrame:
    """Return one row per range violation. Each rule is (expression, inclusive minimum, inclusive maximum or None)."""
    stack_args = ", ".join(
        f"'{rule}', CAST({value} AS decimal(19,5)), {low}, int({'NULL' if high is None else high})"
        for rule, (value, low, high) in rules.items()
    )
    unpivoted = df.selectExpr(
        f"{source_id} AS source_id",
        f"{position} AS position",
        f"stack({len(rules)}, {stack_args}) AS (rule_name, bad_value, low, high)",
    )
    return unpivoted.filter("bad_value < low OR bad_value > high").select(
        "rule_name", "source_id", "position", "bad_value"
    )


def check_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List negative amounts, overlong strings and out-of-range years in staging, by row and array position.

    Missing and unparseable values are reported by `not_null_violations`.
    """
    read = open_tables(spark, folder).read
    year_range = ("year(ts)", dds.FIRST_YEAR, dds.LAST_YEAR)
    key_length = ("length(delivery_key)", 0, dds.MAX_DELIVERY_KEY_LENGTH)
    name_length = ("length(name)", 0, stg.MAX_RANK_NAME_LENGTH)

    def non_negative_rules(*columns: str) -> dict[str, tuple[str, int, None]]:
        return {name: (name, 0, None) for name in columns}

    deliveries = records.deliveries(read(stg.DELIVERY_DOCS))
    ranks = read(stg.BONUS_RANKS)
    menu_items = records.menu_items(read(stg.RESTAURANT_DOCS))
    lines = records.lines(read(stg.BONUS_EVENTS))
    return union_all(
        [
            _find_range_violations(
                records.orders(read(stg.ORDER_DOCS)),
                "source_id",
                "0",
                year_range=year_range,
            ),
            _find_range_violations(
                deliveries, "source_id", "0", delivery_key_length=key_length
            ),
            _find_range_violations(
                ranks,
                "id",
                "0",
                rank_name_length=name_length,
                **non_negative_rules("bonus_percent"),
            ),
            _find_range_violations(
                menu_items,
                "source_id",
                "position",
                **non_negative_rules("product_price"),
            ),
            _find_range_violations(
                lines,
                "event_id",
                "position",
                **non_negative_rules(*records.LINE_MEASURES),
            ),
        ]
    )


def duplicate_merge_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the merge keys that a load must deduplicate, with the staging id range of their candidate rows."""
    read = open_tables(spark, folder).read

    def select_keys(
        table: Table,
        df: DataFrame,
        key_1: str,
        key_2: str = "''",
        source_id: str = "source_id",
    ) -> DataFrame:
        return df.select(
            *named_exprs(
                table_name=f"'{table.name}'",
                key_1=key_1,
                key_2=key_2,
                source_id=source_id,
            )
        )

    candidates = union_all(
        [
            select_keys(
                dds.DM_COURIER, records.couriers(read(stg.COURIER_DOCS)), "id_courier"
            ),
            select_keys(
                dds.DM_DELIVERIES,
                records.deliveries(read(stg.DELIVERY_DOCS)),
                "delivery_key",
            ),
            select_keys(
                dds.DM_ORDERS,
                records.latest_statuses(read(stg.ORDER_DOCS)),
                "order_key",
            ),
            select_keys(
                dds.DM_PRODUCTS,
                records.menu_items(read(stg.RESTAURANT_DOCS)),
                "string(source_id)",
                "product_id",
            ),
            select_keys(
                dds.FCT_PRODUCT_SALES,
                records.lines(read(stg.BONUS_EVENTS)),
                "order_key",
                "product_id",
                "event_id",
            ),
        ]
    )
    return repeated_keys(
        candidates,
        ["table_name", "key_1", "key_2"],
        first_source_id="min(source_id)",
        last_source_id="max(source_id)",
    )


def _unpivot_foreign_keys(df: DataFrame, source_id: str, **columns: str) -> DataFrame:
    """Unpivot the key columns into one row per relation and source row."""
    stack_args = ", ".join(
        f"'{relation}', {column}" for relation, column in columns.items()
    )
    return df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (relation_name, missing_key)",
        f"{source_id} AS source_id",
    )


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys that reference a user, restaurant, courier, order or product that is not loaded.

    Child and parent keys of all seven relations are matched in a single aggregation to avoid skew from hot keys.
    """
    views = DetailViews.of_staging(spark, folder)
    deliveries = records.deliveries(views.read(stg.DELIVERY_DOCS))
    lines = records.lines(views.read(stg.BONUS_EVENTS))
    null_source_id = "bigint(NULL)"
    child_keys = [
        _unpivot_foreign_keys(
            views.order_heads,
            "source_id",
            order_user="user_key",
            order_restaurant="restaurant_key",
        ),
        _unpivot_foreign_keys(
            deliveries,
            "source_id",
            delivery_courier="courier_key",
            delivery_order="order_key",
        ),
        _unpivot_foreign_keys(
            lines, "event_id", line_order="order_key", line_product="product_id"
        ),
        _unpivot_foreign_keys(
            views.read(stg.BONUS_USERS), "id", account_user="order_user_id"
        ),
    ]
    parent_keys = [
        _unpivot_foreign_keys(
            views.users, null_source_id, order_user="user_id", account_user="user_id"
        ),
        _unpivot_foreign_keys(
            views.restaurants, null_source_id, order_restaurant="restaurant_id"
        ),
        _unpivot_foreign_keys(
            views.couriers, null_source_id, delivery_courier="courier_key"
        ),
        _unpivot_foreign_keys(
            views.orders,
            null_source_id,
            delivery_order="order_key",
            line_order="order_key",
        ),
        _unpivot_foreign_keys(views.menu, null_source_id, line_product="product_id"),
    ]
    grouped = (
        union_all(child_keys + parent_keys)
        .filter("missing_key IS NOT NULL")
        .groupBy("relation_name", "missing_key")
    )
    key_counts = grouped.agg(
        *named_exprs(
            child_rows="count(source_id)",
            first_source_id="min(source_id)",
            all_rows="count(*)",
        )
    )
    return key_counts.filter("child_rows = all_rows").drop("all_rows")
