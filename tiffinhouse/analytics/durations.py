"""Order and delivery duration reports."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import stg
from tiffinhouse.detail.stored_views import open_views
from tiffinhouse.functions.sql import named_exprs, with_barrier_column
from tiffinhouse.functions.times import seconds_between
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.ordered import group_sum, running_sum, scan_groups
from tiffinhouse.sources.folder import open_tables
from tiffinhouse.staging import records

WAIT_PERCENTILES = (50, 90, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def order_stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and the mean, median, p95 and max duration of order status transitions per restaurant.

    Percentiles are exact. They use cumulative counts over a histogram of whole seconds, which avoids collecting
    all of a group's durations in a single task.
    """
    orders = records.orders(open_tables(spark, folder).read(stg.ORDER_DOCS)).filter(
        "restaurant_key IS NOT NULL"
    )
    sorted_statuses_sql = "sort_array(filter(statuses, entry -> entry.status IS NOT NULL AND entry.dttm IS NOT NULL))"
    status_histories = with_barrier_column(orders, "path", sorted_statuses_sql).filter(
        "size(path) > 1"
    )
    transition_sql = f"struct(a.status AS from_status, b.status AS to_status, {seconds_between('a.dttm', 'b.dttm')} AS seconds)"
    transition_array_sql = f"zip_with(slice(path, 1, size(path) - 1), slice(path, 2, size(path)), (a, b) -> {transition_sql})"
    group_keys = ["restaurant_key", "from_status", "to_status"]
    histogram = (
        status_histories.selectExpr("restaurant_key", f"inline({transition_array_sql})")
        .groupBy(*group_keys, "seconds")
        .count()
    )
    cumulative_counts = scan_groups(
        histogram,
        group_keys,
        ["seconds"],
        through=running_sum("count"),
        total=group_sum("count"),
    )

    def percentile_sql(percent: int) -> str:
        return f"min(seconds) FILTER (WHERE through * 100 >= total * {percent})"

    return cumulative_counts.groupBy(*group_keys).agg(
        *named_exprs(
            moves="sum(count)",
            mean_seconds="sum(double(seconds) * count) / sum(count)",
            median_seconds=percentile_sql(50),
            p95_seconds=percentile_sql(95),
            max_seconds="max(seconds)",
        )
    )


def approx_delivery_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 customer wait time by the hour of day the order was opened.

    Wait time is measured from order opening to delivery. Each estimate is an observed value, selected by a
    bounded-size quantile sketch.
    """
    views = open_views(spark, folder)
    open_times = records.orders(views.read(stg.ORDER_DOCS)).selectExpr(
        "object_id AS order_key",
        f"{records.first_status_time_sql('OPEN')} AS opened_ts",
    )
    deliveries = lookup_join(
        views.deliveries("order_key", "delivery_ts"), open_times, "order_key", "inner"
    )
    wait_seconds_sql = seconds_between("opened_ts", "delivery_ts")
    quantiles_sql = ", ".join(str(percent / 100) for percent in WAIT_PERCENTILES)
    hourly_stats = (
        deliveries.filter("delivery_ts >= opened_ts")
        .groupBy(*named_exprs(opening_hour="hour(opened_ts)"))
        .agg(
            *named_exprs(
                deliveries="count(*)",
                waits=f"percentile_approx({wait_seconds_sql}, array({quantiles_sql}), {_QUANTILE_ACCURACY})",
            )
        )
    )
    explode_percentiles_sql = f"inline(arrays_zip(array{WAIT_PERCENTILES}, waits)) AS (percentile, wait_seconds)"
    return hourly_stats.selectExpr("*", explode_percentiles_sql).select(
        "opening_hour", "percentile", "deliveries", "wait_seconds"
    )
