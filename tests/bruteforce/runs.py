"""Simulate consecutive runs: incremental loads as source data arrives, and strict loads with retries."""

import json
from collections import Counter
from datetime import datetime

from tests.bruteforce import reading as read
from tests.bruteforce.loads import (
    REWARD_COLUMNS,
    TABLES,
    ReferenceWarehouse,
    get_min_id_by_key,
    run_second_load,
)
from tests.bruteforce.quality import duplicate_merge_keys
from tests.bruteforce.reading import (
    index_by_name,
    filled,
    group_rows,
    get_non_null_values,
    total,
)
from tests.bruteforce.sources import (
    COLLECTIONS,
    RESOURCES,
    get_valid_outbox_rows,
    simulate_staging_load,
    api_page_records,
    get_id_cursor,
    get_pending_versions,
)

CUTOFFS = (datetime(2024, 3, 25, 19), datetime(2024, 3, 25, 20))
AMOUNT_COLUMNS = {
    "fct_product_sales": "total_sum",
    "fct_delivery": "sum",
    **REWARD_COLUMNS,
}
STAGES = (
    ["dm_deliveries"],
    ["dm_orders"],
    ["fct_product_sales", "fct_delivery"],
    list(REWARD_COLUMNS),
)


def advance_cursors(data):
    cursors = {
        f"ordersystem_{name}": {
            "last_loaded_ts": str(rows[-1]["update_ts"].replace(microsecond=0))
        }
        for name in COLLECTIONS
        if (rows := get_pending_versions(data, name))
    }
    if outbox_rows := get_valid_outbox_rows(data):
        cursors["example_events"] = {
            "last_loaded_id": max(get_non_null_values(outbox_rows, "id"))
        }
    state = {
        row["workflow_key"]: row["workflow_settings"] for row in data["load_state"]
    }
    state |= {
        f"{prefix}_origin_to_stg_workflow": json.dumps(cursor)
        for prefix, cursor in cursors.items()
    }
    return [
        {"workflow_key": key, "workflow_settings": settings_json}
        for key, settings_json in state.items()
    ]


def simulate_incremental_runs(data, cutoffs=CUTOFFS):
    """Yield each run's input tables, including the source rows it reads, and its output tables."""
    output_tables, pending_batches = data, list(
        group_rows(data["api_pages"], "run_id", "resource").values()
    )
    for cutoff in (*cutoffs, None):

        def has_arrived(ts, cutoff=cutoff):
            return cutoff is None or (ts is not None and ts < cutoff)

        current_batches = [
            pages
            for pages in pending_batches
            if has_arrived(max(get_non_null_values(pages, "fetched_at")))
        ]
        pending_batches = [
            pages for pages in pending_batches if pages not in current_batches
        ]
        input_tables = output_tables | {
            "doc_feed": [
                row for row in data["doc_feed"] if has_arrived(row["update_ts"])
            ],
            "outbox_feed": [
                row for row in data["outbox_feed"] if has_arrived(row["read_ts"])
            ],
            "api_pages": [page for pages in current_batches for page in pages],
        }
        output_tables = simulate_staging_load(input_tables) | {
            "load_state": advance_cursors(input_tables)
        }
        yield input_tables, output_tables


def stg_arrivals_load(data, cutoffs=CUTOFFS):
    result = []
    for run_number, (input_tables, output_tables) in enumerate(
        simulate_incremental_runs(data, cutoffs), 1
    ):
        api_counts = Counter(
            record["resource"] for record in api_page_records(input_tables)
        )
        read_counts = {table: api_counts[name] for name, table in RESOURCES.items()} | {
            "bonus_events": len(input_tables["outbox_feed"])
        }
        for table in (*COLLECTIONS.values(), *read_counts):
            new_ids = set(get_non_null_values(output_tables[table], "id")) - set(
                get_non_null_values(input_tables[table], "id")
            )
            recovered_count = sum(
                new_id <= get_id_cursor(input_tables, "example_events", default=0)
                for new_id in new_ids
            )
            result.append(
                {
                    "run_number": run_number,
                    "table_name": table,
                    "records_read": read_counts.get(table),
                }
                | {
                    "stored_rows": len(output_tables[table]),
                    "inserted_rows": len(new_ids),
                }
                | {
                    "recovered_rows": (
                        recovered_count if table == "bonus_events" else None
                    )
                }
            )
    return result


def compute_table_metrics(warehouse, name):
    amount = (
        total(warehouse[name], AMOUNT_COLUMNS[name])
        if name in AMOUNT_COLUMNS and warehouse[name]
        else None
    )
    return {"table_name": name, "stored_rows": len(warehouse[name]), "amount": amount}


def warehouse_incremental_runs(data, cutoffs=CUTOFFS):
    versions, result = [data], []
    for run_number, (_, output_tables) in enumerate(
        simulate_incremental_runs(data, cutoffs), 1
    ):
        versions.append(output_tables)
        warehouse = ReferenceWarehouse(*versions)
        for name in TABLES:
            state_counts = Counter(warehouse.states[name].values())
            run_metrics = {
                "run_number": run_number,
                "inserted_rows": state_counts["inserted"],
                "changed_rows": state_counts["changed"],
            }
            result.append(compute_table_metrics(warehouse, name) | run_metrics)
    return result


def get_rejected_rows(warehouse, data):
    """Return the number of rows rejected by the most recent load of each downstream table."""
    user_keys, restaurant_keys = (
        set(get_non_null_values(warehouse[f"dm_{entity}s"], f"{entity}_id"))
        for entity in ("user", "restaurant")
    )
    timestamp_ids = get_min_id_by_key(
        warehouse["dm_timestamps"], lambda row: read.round_to_second(row["ts"])
    )
    product_ids = set(get_non_null_values(warehouse["dm_products"], "product_id"))

    def is_resolved(order):
        latest = read.latest_entries(order)[-1:]
        has_valid_status = (
            latest
            and latest[0]["status"] is not None
            and read.round_to_second(latest[0]["dttm"]) in timestamp_ids
        )
        has_valid_references = (
            order["user_key"] in user_keys
            and order["restaurant_key"] in restaurant_keys
        )
        return (
            has_valid_status and has_valid_references and order["order_key"] is not None
        )

    lines = [
        line
        for line in read.payment_lines(data)
        if line["order_key"] in warehouse.tables["dm_orders"]
    ]
    keyed_deliveries = [
        row["_record"]
        for row in warehouse["dm_deliveries"]
        if row["delivery_key"] is not None
    ]
    daily_sales = group_rows(warehouse.closed_sales(), "restaurant_id", "date")
    unpaid_count = len(warehouse.delivery_facts())
    unpaid_count -= len(warehouse.payable_deliveries())
    return {
        "dm_deliveries": sum(
            len(row["delivery_key"] or "") > 50 for row in read.deliveries(data)
        ),
        "dm_orders": sum(
            not is_resolved(order) for order in read.orders(data) if order["statuses"]
        ),
        "fct_product_sales": sum(
            not read.is_valid_line(line) or line["product_id"] not in product_ids
            for line in lines
        ),
        "fct_delivery": sum(
            not filled(row, "sum", "rate", "tip_sum") for row in keyed_deliveries
        ),
        "settlement_report": len(daily_sales)
        - len(warehouse.states["settlement_report"]),
        "courier_payouts": unpaid_count
        + len(warehouse.courier_months())
        - len(warehouse.states["courier_payouts"]),
    }


def strict_warehouse_run(data):
    staged = simulate_staging_load(data)
    before = ReferenceWarehouse(data)
    after = run_second_load(data)
    rejected_counts = get_rejected_rows(after, staged)
    duplicate_counts = Counter(
        row["table_name"] for row in duplicate_merge_keys(staged)
    )
    outcomes = dict.fromkeys(rejected_counts, "blocked")
    result = []
    while {"blocked", "failed"} & set(outcomes.values()):
        attempt = len(result) // len(rejected_counts) + 1
        is_blocked = False
        for stage in STAGES:
            for name in stage:
                if outcomes[name] in ("committed", "done"):
                    outcomes[name] = "done"
                elif not is_blocked:
                    outcomes[name] = (
                        "failed"
                        if outcomes[name] == "blocked"
                        and (rejected_counts[name] or duplicate_counts[name])
                        else "committed"
                    )
                error_counts = (
                    (rejected_counts[name], duplicate_counts[name])
                    if outcomes[name] in ("failed", "committed")
                    else (None, None)
                )
                result.append(
                    compute_table_metrics(
                        after if outcomes[name] in ("committed", "done") else before,
                        name,
                    )
                    | {
                        "attempt": attempt,
                        "outcome": outcomes[name],
                        "bad_rows": error_counts[0],
                        "repeated_keys": error_counts[1],
                    }
                )
            is_blocked = is_blocked or "failed" in (outcomes[name] for name in stage)
    return result


RESULTS = index_by_name(
    stg_arrivals_load, warehouse_incremental_runs, strict_warehouse_run
)
