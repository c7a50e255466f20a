"""Product sales reports."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import stg
from tiffinhouse.catalog.table import TOTAL_TYPE
from tiffinhouse.detail.stored_views import open_views
from tiffinhouse.functions.sql import named_exprs
from tiffinhouse.functions.times import month_start
from tiffinhouse.operators.cooccurrence import find_frequent_pairs
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.ranking import top_n_per_group
from tiffinhouse.sources.folder import open_tables
from tiffinhouse.staging import records
from tiffinhouse.storage.scratch import checkpoint

TOP_N_PRODUCTS = 5
MIN_SHARED_BASKETS = 3

# Products in at least 0.2% of lines must be reported, and those below 0.1% must not. The sketch error is under
# 0.03% of lines, so a threshold at the midpoint avoids both false positives and false negatives.
_MIN_FREQUENT_SHARE = 0.0015
_SKETCH_MAX_ITEMS_TRACKED = 10_000
_SKETCH_TOP_K = 1_000


def top_products_per_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by closed-order revenue for each restaurant and month."""
    views = open_views(spark, folder)
    group_keys = ["restaurant_id", "month_start"]
    grouped_sales = views.closed_sales.groupBy(
        "restaurant_id",
        *named_exprs(month_start=month_start("order_date")),
        "product_id",
    )
    revenues = checkpoint(
        grouped_sales.agg(
            *named_exprs(
                units="sum(count)", revenue=f"CAST(sum(total_sum) AS {TOTAL_TYPE})"
            )
        )
    )
    top_products = top_n_per_group(
        revenues, group_keys, "revenue DESC, product_id", TOP_N_PRODUCTS, "sales_rank"
    )
    with_totals = top_products.join(
        revenues.groupBy(*group_keys).agg(*named_exprs(all_revenue="sum(revenue)")),
        group_keys,
    )
    return with_totals.join(
        views.product_names, ["restaurant_id", "product_id"]
    ).selectExpr(
        *group_keys,
        "sales_rank",
        "product_id",
        "product_name",
        "units",
        "revenue",
        "try_divide(double(revenue), double(all_revenue)) AS revenue_share",
    )


def product_basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confidence and lift, in both directions, for product pairs co-occurring in three or more closed orders."""
    sales = open_views(spark, folder).closed_sales
    basket_items = checkpoint(
        sales.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    item_counts = basket_items.groupBy("item").count()
    rules = find_frequent_pairs(basket_items, MIN_SHARED_BASKETS).selectExpr(
        "stack(2, a, b, b, a) AS (product_id, other_product_id)",
        "baskets AS pair_orders",
    )
    for product_column, count_column in (
        ("product_id", "product_orders"),
        ("other_product_id", "other_orders"),
    ):
        rules = lookup_join(
            rules, item_counts.toDF(product_column, count_column), product_column
        )
    return rules.selectExpr(
        "product_id",
        "other_product_id",
        "pair_orders",
        "product_orders",
        "other_orders",
        "pair_orders / product_orders AS confidence",
        f"double(pair_orders) * {basket_count} / (double(product_orders) * other_orders) AS lift",
    )


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find products in at least 0.2% of all payment lines, to identify best sellers and skewed join keys.

    Each task keeps a fixed-size frequent-items sketch, and only the sketches are merged.
    """
    payments = records.transactions(open_tables(spark, folder).read(stg.BONUS_EVENTS))
    products = payments.selectExpr("explode(lines.product_id) AS product_id").filter(
        "product_id IS NOT NULL"
    )
    sketch = products.selectExpr(
        f"approx_top_k(product_id, {_SKETCH_TOP_K}, {_SKETCH_MAX_ITEMS_TRACKED}) AS top",
        "count(*) AS total_lines",
    )
    estimates = sketch.selectExpr(
        "inline(top) AS (product_id, line_estimate)", "total_lines"
    )
    return estimates.filter(f"line_estimate >= {_MIN_FREQUENT_SHARE} * total_lines")
