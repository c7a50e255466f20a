"""Recommend products that a customer has not purchased yet.

Customers tend to reorder from a few restaurants and otherwise buy popular products. Products are therefore ranked by
popularity per restaurant and platform-wide, with the `chart` column identifying each ranking. A product's score is the
customer's affinity for a ranking multiplied by the share of that ranking's orders containing the product.

Candidate generation avoids a cross join of customers and products. A customer's best unpurchased products in a ranking
are either at the top or just below a product they have purchased, so only those ranks are scored.
"""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import Table
from tiffinhouse.detail.stored_views import open_views
from tiffinhouse.functions.sql import named_exprs, union_all
from tiffinhouse.models import HOLDOUT_START
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.ordered import running_sum, scan_groups
from tiffinhouse.operators.ranking import top_n_per_group
from tiffinhouse.storage.scratch import checkpoint
from tiffinhouse.storage.warehouse import Warehouse

NUM_RECOMMENDATIONS = 5
# Subtracted from a customer's order count at each restaurant, because a single order is a weak signal.
VISIT_DISCOUNT = 0.5
# Weight of the platform-wide ranking, expressed as an equivalent number of restaurant orders.
POPULARITY_WEIGHT = 0.5

RECOMMENDATIONS = Table(
    "cdm",
    "product_recommendations",
    {
        "user_id": "bigint",
        "suggestion_rank": "int",
        "product_id": "string",
        "score": "double",
    },
    key=("user_id", "suggestion_rank"),
)

_PLATFORM = "'platform'"


def _rank_products_by_popularity(
    sales_df: DataFrame, affinity_df: DataFrame
) -> DataFrame:
    """Return each product's 1-based rank (`place`) and `share` of orders within each `chart`."""
    product_counts_df = sales_df.groupBy("chart", "product_id").agg(
        *named_exprs(sold="count(DISTINCT order_id)")
    )
    ranked_df = scan_groups(
        product_counts_df, ["chart"], ["-sold", "product_id"], place=running_sum("1")
    )
    totals_df = affinity_df.groupBy("chart").agg(*named_exprs(size="sum(orders)"))
    return lookup_join(ranked_df, totals_df, "chart").selectExpr(
        "chart", "place", "product_id", "sold / size AS share"
    )


def recommend_products(purchases_df: DataFrame) -> DataFrame:
    """Build `RECOMMENDATIONS` rows from sales with `user_id`, `order_id`, `restaurant_id` and `product_id`."""
    sales_df = checkpoint(
        purchases_df.select("user_id", "order_id", "restaurant_id", "product_id")
    ).selectExpr("*", f"explode(array(string(restaurant_id), {_PLATFORM})) AS chart")
    affinity_df = sales_df.groupBy("user_id", "chart").agg(
        *named_exprs(orders="count(DISTINCT order_id)", lines="count(*)")
    )
    weight_sql = (
        f"IF(chart = {_PLATFORM}, {POPULARITY_WEIGHT}D, orders - {VISIT_DISCOUNT}D)"
    )
    affinity_df = checkpoint(affinity_df.selectExpr("*", f"{weight_sql} AS weight"))
    rankings_df = checkpoint(_rank_products_by_popularity(sales_df, affinity_df))

    purchased_ranks_df = lookup_join(
        sales_df, rankings_df.drop("share"), ["chart", "product_id"], "inner"
    ).select("user_id", "chart", "place")
    top_purchased_df = lookup_join(
        purchased_ranks_df, affinity_df, ["user_id", "chart"], "inner"
    ).filter(f"place <= lines + {NUM_RECOMMENDATIONS}")
    start_ranks_df = union_all(
        [top_purchased_df, affinity_df.selectExpr("*", "0L AS place")]
    )
    expanded_ranks_df = start_ranks_df.selectExpr(
        "*",
        f"explode(sequence(place, least(place, lines) + {NUM_RECOMMENDATIONS})) AS near",
    )
    candidate_ranks_df = expanded_ranks_df.groupBy("user_id", "chart", "near").agg(
        *named_exprs(weight="max(weight)", taken="bool_or(near = place)")
    )
    unpurchased_ranks_df = candidate_ranks_df.filter("NOT taken").withColumnRenamed(
        "near", "place"
    )
    candidates_df = lookup_join(
        unpurchased_ranks_df, rankings_df, ["chart", "place"], "inner"
    )
    scores_df = candidates_df.groupBy("user_id", "product_id").agg(
        *named_exprs(score="max(weight * share)")
    )
    return top_n_per_group(
        scores_df,
        ["user_id"],
        "score DESC, product_id",
        NUM_RECOMMENDATIONS,
        "suggestion_rank",
    )


def product_recommendations(
    spark: SparkSession, folder: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Recommend the top five products for each customer, based on closed orders before `holdout_start`."""
    purchases_df = open_views(spark, folder).closed_sales.filter(
        f"order_date < DATE'{holdout_start}'"
    )
    return Warehouse.scratch(spark).publish(
        RECOMMENDATIONS, recommend_products(purchases_df)
    )
