"""Test that the models beat baselines on a time-based holdout, avoid leakage, and handle edge cases and missing data."""

import json
import math
import statistics
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.bruteforce import reading
from tests.bruteforce.loads import ReferenceWarehouse
from tests.bruteforce.reading import group_rows, get_non_null_values, total
from tests.compare import collect_dicts, assert_same_rows
from tests.datasets import write_dataset
from tiffinhouse.models.demand import restaurant_demand_forecast
from tiffinhouse.models.orders import delivery_time_model, order_cancellation_model
from tiffinhouse.models.ratings import low_rating_model
from tiffinhouse.models.recommendations import product_recommendations
from tiffinhouse.models.segments import customer_segments

HOLDOUT_START = datetime(2024, 3, 1)


@pytest.fixture(
    params=["awkward-1", "sf0.01", pytest.param("sf0.1", marks=pytest.mark.slow)]
)
def given(request, dataset):
    return dataset(request.param)


def area_under_curve(rows, label_col, score_col):
    positive, negative = (
        np.array([row[score_col] for row in rows if row[label_col] is label])
        for label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def split(examples, time_col):
    return [row for row in examples if row[time_col] < HOLDOUT_START], [
        row for row in examples if row[time_col] >= HOLDOUT_START
    ]


def get_opened_orders(data):
    orders = (
        (order, reading.get_first_status_time(order, "OPEN"))
        for order in reading.orders(data)
    )
    return [
        (order, {"order_key": order["object_id"], "opened_ts": opened_ts})
        for order, opened_ts in orders
        if opened_ts
    ]


def test_delivery_time_model_beats_median_baseline(spark, given, record_property):
    examples = [
        row | {"actual_minutes": (closed_ts - row["opened_ts"]) / timedelta(minutes=1)}
        for order, row in get_opened_orders(given.data)
        if (closed_ts := reading.get_first_status_time(order, "CLOSED"))
        and closed_ts > row["opened_ts"]
    ]
    training, holdout = split(examples, "opened_ts")
    rows = collect_dicts(delivery_time_model(spark, given.folder))
    assert_same_rows(rows, holdout)
    assert all(0 < row["predicted_minutes"] < math.inf for row in rows)
    median = statistics.median(get_non_null_values(training, "actual_minutes"))
    model_error = sum(
        abs(row["predicted_minutes"] - row["actual_minutes"]) for row in rows
    )
    error_ratio = model_error / sum(abs(median - row["actual_minutes"]) for row in rows)
    record_property("error_ratio", error_ratio)
    assert len(training) < 1000 or error_ratio <= 0.92


def test_cancellation_model_meets_auc_threshold(spark, given, record_property):
    examples = [
        row | {"cancelled": final_status == "CANCELLED"}
        for order, row in get_opened_orders(given.data)
        if (final_status := reading.latest_entries(order)[-1]["status"])
        in ("CLOSED", "CANCELLED")
    ]
    training, holdout = split(examples, "opened_ts")
    rows = collect_dicts(order_cancellation_model(spark, given.folder))
    assert_same_rows(rows, holdout)
    assert all(0 <= row["cancel_probability"] <= 1 for row in rows)
    auc = area_under_curve(rows, "cancelled", "cancel_probability")
    record_property("area_under_curve", auc)
    assert len(training) < 1000 or auc >= (0.58 if len(training) < 10_000 else 0.68)


def test_low_rating_model_meets_auc_threshold(spark, given, record_property):
    examples = [
        reading.select_columns(
            fact, "delivery_key", "delivery_ts", low_rating=fact["rate"] < 4
        )
        for fact in ReferenceWarehouse(given.data).delivery_facts()
        if 1 <= fact["rate"] <= 5 and fact["delivery_ts"]
    ]
    training, holdout = split(examples, "delivery_ts")
    rows = collect_dicts(low_rating_model(spark, given.folder))
    assert_same_rows(rows, holdout)
    assert all(0 <= row["low_probability"] <= 1 for row in rows)
    auc = area_under_curve(rows, "low_rating", "low_probability")
    record_property("area_under_curve", auc)
    assert len(training) < 1000 or auc >= (0.65 if len(training) < 10_000 else 0.75)


def test_demand_forecast_beats_seasonal_naive_baseline(spark, given, record_property):
    daily_orders = {
        (row["restaurant_id"], row["settlement_date"]): row["orders_count"]
        for row in ReferenceWarehouse(given.data)["settlement_report"]
    }
    training = [
        restaurant for restaurant, day in daily_orders if day < HOLDOUT_START.date()
    ]
    expected = [
        {
            "restaurant_id": restaurant,
            "forecast_date": date(2024, 3, 1 + day),
            "actual_orders": daily_orders.get((restaurant, date(2024, 3, 1 + day)), 0),
            "naive_orders": daily_orders.get(
                (restaurant, date(2024, 2, 23 + day % 7)), 0
            ),
        }
        for restaurant in set(training)
        for day in range(14)
    ]
    rows = collect_dicts(restaurant_demand_forecast(spark, given.folder))
    assert_same_rows(rows, expected)
    assert all(0 <= row["forecast_orders"] < math.inf for row in rows)
    model_error, naive_error = (
        math.dist(
            get_non_null_values(rows, name), get_non_null_values(rows, "actual_orders")
        )
        for name in ("forecast_orders", "naive_orders")
    )
    record_property("error_ratio", model_error / naive_error)
    assert len(training) < 1000 or model_error <= 0.92 * naive_error


def test_customer_segments_have_low_within_cluster_variance(
    spark, given, record_property
):
    sales = ReferenceWarehouse(given.data).closed_sales()
    as_of_date = max(get_non_null_values(sales, "date"))
    expected = [
        {
            "user_id": user,
            "recency_days": (
                as_of_date - max(get_non_null_values(user_sales, "date"))
            ).days,
        }
        | {
            "orders_count": len(group_rows(user_sales, "order_key")),
            "total_sum": total(user_sales, "total_sum"),
        }
        for user, user_sales in group_rows(sales, "user_id").items()
    ]
    rows = collect_dicts(customer_segments(spark, given.folder))
    assert_same_rows(rows, expected)
    if len(rows) >= 100:
        log_features = np.log1p(
            [
                [
                    float(row[name])
                    for name in ("recency_days", "orders_count", "total_sum")
                ]
                for row in rows
            ]
        )
        points = (log_features - log_features.mean(0)) / log_features.std(0)
        segments = np.array(get_non_null_values(rows, "segment"))
        assert set(segments) == set(range(5))
        centroids = np.array(
            [points[segments == segment].mean(0) for segment in range(5)]
        )
        nearest_centroid_rate = np.mean(
            np.square(points[:, None] - centroids).sum(2).argmin(1) == segments
        )
        unexplained_variance = (
            np.square(points - centroids[segments]).sum() / np.square(points).sum()
        )
        record_property(
            "nearest_and_unexplained", (nearest_centroid_rate, unexplained_variance)
        )
        assert nearest_centroid_rate >= 0.95 and unexplained_variance <= 0.35


def test_recommendations_beat_popularity_baseline(spark, given, record_property):
    sales = ReferenceWarehouse(given.data).closed_sales()
    training_purchases, holdout_purchases = (
        {
            user: set(get_non_null_values(user_sales, "product_id"))
            for user, user_sales in group_rows(subset, "user_id").items()
        }
        for subset in split(
            [
                sale | {"day": datetime.combine(sale["date"], HOLDOUT_START.time())}
                for sale in sales
            ],
            "day",
        )
    )
    buyer_counts = Counter(
        product for products in training_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = group_rows(
        collect_dicts(
            product_recommendations(spark, given.folder).orderBy("suggestion_rank")
        ),
        "user_id",
    )
    assert recommendations.keys() <= training_purchases.keys()
    hits = baseline_hits = eligible_users = 0
    for user, purchased in training_purchases.items():
        rows = recommendations.get(user, [])
        candidates = buyer_counts.keys() - purchased
        recommended = set(get_non_null_values(rows, "product_id"))
        relevant = holdout_purchases.get(user, set()) & candidates
        assert get_non_null_values(rows, "suggestion_rank") == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len(recommended) == len(rows) and recommended <= candidates
        assert get_non_null_values(rows, "score") == sorted(
            get_non_null_values(rows, "score"), reverse=True
        )
        eligible_users += bool(relevant)
        hits += bool(relevant & recommended)
        baseline_hits += bool(
            relevant
            & set(
                [
                    product
                    for product in best_sellers[: len(purchased) + 5]
                    if product not in purchased
                ][:5]
            )
        )
    record_property("hits_and_baseline", (hits, baseline_hits))
    assert eligible_users < 100 or hits >= baseline_hits * (
        1 if eligible_users < 500 else 1.3
    )


def test_holdout_labels_do_not_leak_into_cancellation_model(spark, dataset, tmp_path):
    inputs = dataset("sf0.01")
    holdout_keys = {
        row["order_key"]
        for _, row in get_opened_orders(inputs.data)
        if row["opened_ts"] >= HOLDOUT_START
    }
    relabelled_docs = [
        (
            row | {"object_value": row["object_value"].replace("CLOSED", "CANCELLED")}
            if row["object_id"] in holdout_keys
            else row
        )
        for row in inputs.data["order_docs"]
    ]
    original_scores, relabelled_scores = (
        dict(
            order_cancellation_model(spark, folder)
            .select("order_key", "cancel_probability")
            .collect()
        )
        for folder in (
            inputs.folder,
            write_dataset(tmp_path, order_docs=relabelled_docs).folder,
        )
    )
    assert original_scores == pytest.approx(relabelled_scores)


def test_single_minimal_example_trains_regressor_but_not_classifier(spark, tmp_path):
    docs = [
        {
            "statuses": [
                {"status": "OPEN", "dttm": f"{day} 10:00:00"},
                {"status": "CLOSED", "dttm": f"{day} 10:30:00"},
            ]
        }
        for day in ("2024-02-01", "2024-03-02")
    ]
    rows = [
        {
            "id": index,
            "object_id": str(index),
            "object_value": json.dumps(doc),
            "update_ts": HOLDOUT_START,
        }
        for index, doc in enumerate(docs)
    ]
    folder = write_dataset(tmp_path, order_docs=rows).folder
    assert [
        row.predicted_minutes for row in delivery_time_model(spark, folder).collect()
    ] == [pytest.approx(30)]
    assert order_cancellation_model(spark, folder).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        delivery_time_model,
        order_cancellation_model,
        low_rating_model,
        restaurant_demand_forecast,
        customer_segments,
        product_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, dataset, job):
    assert job(spark, dataset("empty").folder).collect() == []
