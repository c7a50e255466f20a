"""Segment customers by recency, frequency and monetary value (RFM) using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from tiffinhouse.catalog import Table
from tiffinhouse.catalog.table import TOTAL_TYPE
from tiffinhouse.detail.stored_views import open_views
from tiffinhouse.functions.sql import create_literal_df, named_exprs
from tiffinhouse.storage.scratch import checkpoint
from tiffinhouse.storage.warehouse import Tables, Warehouse

NUM_SEGMENTS = 5
RFM_FEATURES = ("recency_days", "orders_count", "total_sum")

SCALING = Table(
    "models",
    "segment_scaling",
    {"trait": "string", "mean": "double", "spread": "double"},
    key=("trait",),
)
CENTROIDS = Table(
    "models",
    "segment_centres",
    {"segment": "int", **dict.fromkeys(RFM_FEATURES, "double")},
    key=("segment",),
)


def compute_rfm_features(closed_sales: DataFrame) -> DataFrame:
    """Compute `RFM_FEATURES` per customer. Recency is relative to the latest order across all customers."""
    agg_exprs = named_exprs(
        last_date="max(order_date)",
        orders_count="count(DISTINCT order_id)",
        total_sum=f"CAST(sum(total_sum) AS {TOTAL_TYPE})",
    )
    customers = checkpoint(closed_sales.groupBy("user_id").agg(*agg_exprs))
    reference_date = lit(customers.selectExpr("max(last_date)").first()[0]).cast("date")
    return customers.select(
        "user_id",
        datediff(reference_date, "last_date").alias("recency_days"),
        "orders_count",
        "total_sum",
    )


def _scaled_feature_exprs(tables: Tables) -> list[str]:
    """Build SQL to log-transform and standardize each feature using the stored scaling. Constant features map to 0."""
    scaling = {
        feature: (mean, stddev)
        for feature, mean, stddev in tables.read(SCALING).collect()
    }
    return [
        (
            f"(log1p({feature}) - {scaling[feature][0]!r}D) / {scaling[feature][1]!r}D"
            if scaling[feature][1]
            else "0D"
        )
        for feature in RFM_FEATURES
    ]


def fit_segments(warehouse: Warehouse, customers: DataFrame) -> None:
    """Fit the feature scaling and k-means centroids and save both atomically. Requires at least one customer."""
    feature_stats = customers.selectExpr(
        *(
            f"array(avg(log1p({feature})), stddev_pop(log1p({feature})))"
            for feature in RFM_FEATURES
        )
    ).first()
    scaling = [
        (feature, *stats)
        for feature, stats in zip(RFM_FEATURES, feature_stats, strict=True)
    ]
    with warehouse.transaction() as transaction:
        transaction.overwrite(
            SCALING, create_literal_df(warehouse.spark, SCALING.columns, scaling)
        )
        features = array_to_vector(
            F.expr(f"array({', '.join(_scaled_feature_exprs(transaction))})")
        )
        model = KMeans(k=NUM_SEGMENTS, seed=1, maxIter=50, tol=0.02).fit(
            customers.select(features.alias("features"))
        )
        centroids = [
            (segment, *centroid.tolist())
            for segment, centroid in enumerate(model.clusterCenters())
        ]
        transaction.overwrite(
            CENTROIDS, create_literal_df(warehouse.spark, CENTROIDS.columns, centroids)
        )


def assign_segments(tables: Tables, customers: DataFrame) -> DataFrame:
    """Add a `segment` column identifying each customer's nearest stored centroid."""
    feature_exprs = _scaled_feature_exprs(tables)

    def squared_distance_expr(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({expr} - ({value!r}D), 2)"
            for expr, value in zip(feature_exprs, centroid, strict=True)
        )

    candidates = (
        f"struct({squared_distance_expr(centroid)} AS distance, {segment} AS segment)"
        for segment, *centroid in tables.read(CENTROIDS).collect()
    )
    return customers.selectExpr(
        "*", f"array_min(array({', '.join(candidates)})).segment AS segment"
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the customers who have closed, paid orders into five segments."""
    customers = compute_rfm_features(open_views(spark, folder).closed_sales)
    if customers.isEmpty():
        return customers.selectExpr("*", "0 AS segment")
    warehouse = Warehouse.scratch(spark)
    fit_segments(warehouse, customers)
    return assign_segments(warehouse, customers)
