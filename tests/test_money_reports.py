"""Test that the revenue leakage reports reconcile with the marts."""

import pytest

from tests.bruteforce import expected, reading
from tests.compare import collect_dicts, assert_same_rows
from tiffinhouse.analytics import bonuses
from tiffinhouse.quality.leakage import payment_settlement_bridge, unpaid_deliveries


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_settlement_bridge_reconciles_payments_with_mart(spark, dataset, tables):
    inputs = dataset(tables)
    bridge = {
        row["outcome"]: row
        for row in collect_dicts(payment_settlement_bridge(spark, inputs.folder))
    }
    settled_total = reading.total(
        expected("settlement_report", inputs.data), "orders_total_sum"
    )
    assert bridge["settled"]["total_sum"] == settled_total
    lines = reading.payment_lines(inputs.data)
    assert reading.total(bridge.values(), "line_count") == len(lines)
    assert reading.total(bridge.values(), "total_sum") == sum(
        reading.get_non_null_values(lines, "total_sum")
    )


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_each_delivery_is_either_paid_or_listed_as_unpaid(spark, dataset, tables):
    inputs = dataset(tables)
    unpaid_rows = collect_dicts(unpaid_deliveries(spark, inputs.folder))
    assert_same_rows(unpaid_rows, expected("unpaid_deliveries", inputs.data))
    paid_count = reading.total(expected("courier_payouts", inputs.data), "orders_count")
    keys = [row["delivery_key"] for row in reading.deliveries(inputs.data)]
    assert paid_count + len(unpaid_rows) == keys.count(None) + len(set(keys) - {None})


@pytest.mark.parametrize("limit", [bonuses.MAX_BROADCAST_RANKS, 0])
def test_rank_assignment_sorts_only_above_broadcast_limit(
    spark, dataset, monkeypatch, limit
):
    monkeypatch.setattr(bonuses, "MAX_BROADCAST_RANKS", limit)
    inputs = dataset("awkward-1")
    result = bonuses.bonus_rank_by_spend(spark, inputs.folder)
    assert_same_rows(
        collect_dicts(result), expected("bonus_rank_by_spend", inputs.data)
    )
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert ("Window" in plan or "Sort" in plan) == (limit == 0)
