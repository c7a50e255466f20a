"""Test that the approximate reports stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.bruteforce import reading
from tests.bruteforce.analytics import group_by_rollup_levels
from tests.bruteforce.loads import ReferenceWarehouse
from tiffinhouse.analytics.customers import approx_restaurant_customers
from tiffinhouse.analytics.durations import approx_delivery_time_quantiles
from tiffinhouse.analytics.products import approx_frequent_products


@pytest.fixture(params=["awkward-1", "empty", "sf0.1"])
def given(request, dataset):
    return dataset(request.param)


def test_customer_counts(spark, given):
    exact_counts = {
        (key["rollup_level"], key["restaurant_id"], key["month_start"]): (
            len(rows),
            len(reading.group_rows(rows, "user_id")),
        )
        for key, rows in group_by_rollup_levels(
            ReferenceWarehouse(given.data).closed_orders()
        )
    }
    rows = approx_restaurant_customers(spark, given.folder).collect()
    assert {row[:3]: row.orders_count for row in rows} == {
        key: order_count for key, (order_count, _) in exact_counts.items()
    }
    for row in rows:
        assert row.customers == pytest.approx(exact_counts[row[:3]][1], rel=0.05, abs=2)


def test_delivery_time_percentiles(spark, given):
    opened_at_by_order = {
        order["object_id"]: reading.get_first_status_time(order, "OPEN")
        for order in reading.orders(given.data)
    }
    durations_by_hour = {}
    for delivery in ReferenceWarehouse(given.data)["dm_deliveries"]:
        opened_at = opened_at_by_order.get(delivery["_record"]["order_key"])
        delivered_at = delivery["delivery_ts"]
        if (
            delivery["delivery_key"] is not None
            and opened_at
            and delivered_at
            and delivered_at >= opened_at
        ):
            durations_by_hour.setdefault(opened_at.hour, []).append(
                (delivered_at - opened_at) // reading.ONE_SECOND
            )
    rows = approx_delivery_time_quantiles(spark, given.folder).collect()
    assert sorted(row[:3] for row in rows) == [
        (hour, percentile, len(durations_by_hour[hour]))
        for hour in sorted(durations_by_hour)
        for percentile in (50, 90, 99)
    ]
    for hour, percentile, count, duration in rows:
        sorted_durations = sorted(durations_by_hour[hour])
        target_rank = count * percentile / 100
        tolerance = 0.005 * count + 1
        assert duration in sorted_durations
        assert (
            bisect_left(sorted_durations, duration) + 1 - tolerance
            <= target_rank
            <= bisect_right(sorted_durations, duration) + tolerance
        )


def test_frequent_products(spark, given):
    exact_counts = Counter(
        reading.get_non_null_values(reading.payment_lines(given.data), "product_id")
    )
    expected_total = exact_counts.total()
    rows = approx_frequent_products(spark, given.folder).collect()
    assert {
        product_id
        for product_id, count in exact_counts.items()
        if count >= 0.002 * expected_total
    } <= {row.product_id for row in rows}
    for product_id, estimate, total_lines in rows:
        assert total_lines == expected_total
        assert (
            abs(estimate - exact_counts[product_id])
            <= 0.001 * expected_total
            <= exact_counts[product_id]
        )
