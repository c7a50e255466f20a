"""Test the operational guarantees of loads: idempotency, quarantine, ordering, and failure recovery."""

import json
from collections import Counter
from dataclasses import replace

import pytest

from tests.bruteforce import expected, reading
from tests.compare import collect_sorted_tuples
from tiffinhouse.catalog import WAREHOUSE_TABLES, dds, stg
from tiffinhouse.detail import deliveries, orders
from tiffinhouse.plans import maintenance
from tiffinhouse.plans.builds import build_scratch_warehouse
from tiffinhouse.plans.layers import run_loads
from tiffinhouse.sources.folder import Folder
from tiffinhouse.sources.increments import ORDERS
from tiffinhouse.staging.bonus_system import stg_bonus_system_run, stg_ranks_load

TABLES_APPENDING_NULL_KEYS = (dds.DM_DELIVERY_TS, dds.DM_DELIVERIES)


@pytest.fixture(scope="module")
def given(dataset):
    return dataset("awkward-1")


def test_audit_after_initial_load_reports_only_duplicate_staged_documents(spark, given):
    findings = maintenance.warehouse_constraint_audit(spark, given.folder).collect()
    assert len({row.table_name for row in findings}) == len(WAREHOUSE_TABLES)
    expected_findings = set()
    for table in (stg.COURIER_DOCS, stg.DELIVERY_DOCS):
        payloads = [row["data"] for row in given.data[table.name]]
        valid_payloads = [
            payload
            for payload in payloads
            if reading.parse_json(payload) is not None or payload.strip() == "null"
        ]
        payload_counts = Counter(
            reading.serialize_json(reading.parse_json(payload))
            for payload in valid_payloads
        )
        expected_findings.add(
            (
                table.full_name,
                "digest_unique",
                sum(count > 1 for count in payload_counts.values()),
            )
        )
    assert {
        tuple(row)
        for row in findings
        if row.violations or row.rule_name == "digest_unique"
    } == expected_findings


def test_failed_load_blocks_only_downstream_loads(spark, given):
    def raise_read_error(inputs):
        raise OSError

    warehouse = Folder(spark, given.folder).as_warehouse()
    loads = (
        replace(orders.RESTAURANTS, candidates=raise_read_error),
        orders.PRODUCTS,
        orders.USERS,
    )
    with pytest.raises(OSError):
        run_loads(warehouse, loads)
    assert [warehouse.exists(load.table) for load in loads] == [False, False, True]


def test_build_raises_when_staging_tables_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        build_scratch_warehouse(spark, str(tmp_path), orders.USERS)


def test_ranks_load_respects_batch_size(spark, given):
    ranks = stg_ranks_load(spark, given.folder, batch_size=2)
    assert collect_sorted_tuples(ranks.select("id", "run_number")) == [
        (2, 1),
        (4, 1),
        (5, 2),
    ]
