"""Reference implementation of the detail layer and mart loads, with tables stored as dicts keyed by natural key."""

from decimal import Decimal

from tests.bruteforce import reading as read
from tests.bruteforce.reading import (
    index_by_name,
    filled,
    get_latest_per_key,
    group_rows,
    order_by,
    select_columns,
    round_half_up,
    total,
    drop_columns,
)
from tests.bruteforce.sources import simulate_staging_load

SOURCE_TABLES = {
    "dm_users": "user_docs",
    "dm_restaurants": "restaurant_docs",
    "dm_timestamps": "order_docs",
    "dm_products": "restaurant_docs",
    "dm_courier": "courier_docs",
    "dm_delivery_address": "delivery_docs",
    "dm_delivery_ts": "delivery_docs",
    "dm_deliveries": "delivery_docs",
    "dm_orders": "order_docs",
    "fct_product_sales": "bonus_events",
    "fct_delivery": "delivery_docs",
}
REWARD_COLUMNS = {
    "settlement_report": "restaurant_reward_sum",
    "courier_payouts": "courier_reward_sum",
}
TABLES = (*SOURCE_TABLES, *REWARD_COLUMNS)


def tier(rate):
    if rate < 4:
        return 5, 100
    if rate < Decimal("4.5"):
        return 7, 150
    return (8, 175) if rate < Decimal("4.9") else (10, 200)


def calculate_delivery_pay(rate, value):
    percent, min_pay = tier(rate)
    return max(Decimal(value) * percent / 100, Decimal(min_pay))


def is_valid_time(order):
    return order["ts"] is not None and 2022 <= order["ts"].year <= 2499


def is_valid_item(item, restaurants):
    return (
        filled(item, *item)
        and item["product_price"] >= 0
        and item["restaurant_id"] in restaurants
    )


def get_min_id_by_key(rows, key):
    return {
        key(row): row["id"] for row in sorted(rows, key=order_by("id"), reverse=True)
    }


class ReferenceWarehouse:
    """In-memory model of all thirteen tables. Underscore-prefixed columns are report metadata and are not persisted."""

    def __init__(self, *versions):
        self.tables = {name: {} for name in TABLES}
        self.states = {}
        for data in versions:
            self.states = {name: {} for name in TABLES}
            self._load_restaurant_dimensions(data)
            self._load_deliveries(data)
            self._load_orders(data)
            self._load_sales(data)
            self._load_settlements()
            self._load_payouts()

    def __getitem__(self, name):
        return list(self.tables[name].values())

    def listing(self, name):
        return [self._stored(row) for row in self[name]]

    def refreshed(self, name):
        states = self.states[name]
        return [
            self._stored(row) | {"row_state": states.get(key, "stale")}
            for key, row in self.tables[name].items()
        ]

    @staticmethod
    def _stored(row):
        return {
            column: value for column, value in row.items() if not column.startswith("_")
        }

    def _upsert(self, name, rows, *key):
        for row in rows:
            key_values = tuple(row[column] for column in key)
            merge_key = (
                object()
                if None in key_values
                else key_values if len(key_values) > 1 else key_values[0]
            )
            existing = self.tables[name].get(merge_key)
            is_unchanged = existing is not None and self._stored(
                existing
            ) == self._stored(row)
            self.states[name][merge_key] = (
                "inserted"
                if existing is None
                else "same" if is_unchanged else "changed"
            )
            self.tables[name][merge_key] = row

    def _load_restaurant_dimensions(self, data):
        self._upsert(
            "dm_users", [row for row in read.users(data) if filled(row, *row)], "id"
        )
        self._upsert(
            "dm_restaurants",
            [row for row in read.restaurants(data) if filled(row, *row)],
            "id",
        )
        items = [
            item
            for item in read.menu_items(data)
            if is_valid_item(item, self.tables["dm_restaurants"])
        ]
        key = ("restaurant_id", "product_id")
        self._upsert(
            "dm_products",
            [
                drop_columns(item, "position")
                for item in get_latest_per_key(items, key, "position")
            ],
            *key,
        )

    def _load_deliveries(self, data):
        valid_couriers = [
            row for row in read.couriers(data) if filled(row, "id_courier", "name")
        ]
        latest_couriers = get_latest_per_key(
            valid_couriers, ["id_courier"], "seen", "source_id"
        )
        self._upsert(
            "dm_courier",
            [select_columns(row, "id_courier", "name") for row in latest_couriers],
            "id_courier",
        )

        versions = read.deliveries(data)
        self._upsert(
            "dm_delivery_address",
            [
                {"address": address}
                for address in set(read.get_non_null_values(versions, "address"))
            ],
            "address",
        )
        timestamps = sorted(
            {row["delivery_ts"] for row in versions}, key=lambda ts: (ts is None, ts)
        )
        self._upsert(
            "dm_delivery_ts", [{"delivery_ts": ts} for ts in timestamps], "delivery_ts"
        )

        valid_versions = [
            row
            for row in versions
            if row["delivery_key"] is not None and len(row["delivery_key"]) <= 50
        ]
        latest_deliveries = get_latest_per_key(
            valid_versions, ["delivery_key"], "seen", "source_id"
        )
        dimension_rows = [
            select_columns(row, "delivery_key", "address", "delivery_ts", _record=row)
            | {
                "courier_key": (
                    row["courier_key"]
                    if row["courier_key"] in self.tables["dm_courier"]
                    else None
                )
            }
            for row in latest_deliveries
            + [row for row in versions if row["delivery_key"] is None]
        ]
        self._upsert("dm_deliveries", dimension_rows, "delivery_key")
        facts = [
            select_columns(row, "delivery_key", "sum", "rate", "tip_sum")
            for row in latest_deliveries
        ]
        self._upsert(
            "fct_delivery", [row for row in facts if filled(row, *row)], "delivery_key"
        )

    def _load_orders(self, data):
        orders = read.orders(data)
        timestamp_rows = [
            {
                "id": order["source_id"],
                "ts": ts,
                "year": ts.year,
                "month": ts.month,
                "day": ts.day,
            }
            | {"time": ts.strftime("%H:%M:%S.%f"), "date": ts.date()}
            for order in filter(is_valid_time, orders)
            for ts in [order["ts"]]
        ]
        self._upsert("dm_timestamps", timestamp_rows, "id")
        user_ids = get_min_id_by_key(self["dm_users"], lambda row: row["user_id"])
        restaurant_ids = get_min_id_by_key(
            self["dm_restaurants"], lambda row: row["restaurant_id"]
        )
        timestamp_ids = get_min_id_by_key(
            self["dm_timestamps"], lambda row: read.round_to_second(row["ts"])
        )
        deliveries = sorted(
            (row["_record"] for row in self["dm_deliveries"]), key=order_by("source_id")
        )
        delivery_keys = {
            row["order_key"]: row["delivery_key"]
            for row in deliveries
            if row["delivery_key"] is not None
        }
        resolved_orders = [
            {
                "order_key": order["order_key"],
                "order_status": latest_status["status"],
                "user_id": user_ids.get(order["user_key"]),
                "restaurant_id": restaurant_ids.get(order["restaurant_key"]),
                "timestamp_id": timestamp_ids.get(
                    read.round_to_second(latest_status["dttm"])
                ),
                "delivery_key": delivery_keys.get(order["object_id"]),
                "_source_id": order["source_id"],
                "_cost": order["cost"],
            }
            for order in orders
            for latest_status in read.latest_entries(order)[-1:]
        ]
        valid_orders = [
            row
            for row in resolved_orders
            if filled(row, *drop_columns(row, "delivery_key", "_cost"))
        ]
        self._upsert(
            "dm_orders",
            get_latest_per_key(valid_orders, ["order_key"], "_source_id"),
            "order_key",
        )

    def _load_sales(self, data):
        products_by_id = group_rows(self["dm_products"], "product_id")
        matched_lines = [
            line | select_columns(product, "restaurant_id")
            for line in read.payment_lines(data)
            if read.is_valid_line(line)
            and line["order_key"] in self.tables["dm_orders"]
            for product in products_by_id.get(line["product_id"], [])
        ]
        key = ("order_key", "restaurant_id", "product_id")
        latest_lines = get_latest_per_key(matched_lines, key, "event_id", "position")
        facts = [
            select_columns(row, *key, *read.LINE_MEASURES[1:], count=row["quantity"])
            for row in latest_lines
        ]
        self._upsert("fct_product_sales", facts, *key)

    def closed_orders(self):
        timestamps_by_id = self.tables["dm_timestamps"]
        closed = [
            order for order in self["dm_orders"] if order["order_status"] == "CLOSED"
        ]
        return [
            order | {"date": date, "month_start": date.replace(day=1)}
            for order in closed
            for date in [timestamps_by_id[order["timestamp_id"]]["date"]]
        ]

    def closed_sales(self):
        closed = {
            order["order_key"]: select_columns(order, "user_id", "date", "month_start")
            for order in self.closed_orders()
        }
        return [
            sale | closed[sale["order_key"]]
            for sale in self["fct_product_sales"]
            if sale["order_key"] in closed
        ]

    def delivery_facts(self):
        deliveries_by_key = self.tables["dm_deliveries"]
        return [
            fact
            | select_columns(row, "courier_key", "delivery_ts")
            | select_columns(row["_record"], "order_key", "raw_rate")
            for fact in self["fct_delivery"]
            for row in [deliveries_by_key[fact["delivery_key"]]]
        ]

    def payable_deliveries(self):
        payable = [
            row
            for row in self.delivery_facts()
            if filled(row, "courier_key", "delivery_ts")
        ]
        return [row | read.get_settlement_month(row["delivery_ts"]) for row in payable]

    def courier_months(self):
        return group_rows(
            self.payable_deliveries(),
            "courier_key",
            "settlement_year",
            "settlement_month",
        )

    def _load_settlements(self):
        rows = []
        for (restaurant_id, date), sales in group_rows(
            self.closed_sales(), "restaurant_id", "date"
        ).items():
            sales_total = total(sales, "total_sum")
            bonus_payment_total = total(sales, "bonus_payment")
            row = {
                "restaurant_id": str(restaurant_id),
                "restaurant_name": self.tables["dm_restaurants"][restaurant_id][
                    "restaurant_name"
                ],
                "settlement_date": date,
                "orders_count": len(group_rows(sales, "order_key")),
                "orders_total_sum": read.amount(sales_total),
                "orders_bonus_payment_sum": read.amount(bonus_payment_total),
                "orders_bonus_granted_sum": read.amount(total(sales, "bonus_grant")),
                "order_processing_fee": read.amount(sales_total / 4),
                "restaurant_reward_sum": read.amount(
                    sales_total - bonus_payment_total - sales_total / 4
                ),
            }
            if filled(row, *row) and row["restaurant_reward_sum"] >= 0:
                rows.append(row)
        self._upsert("settlement_report", rows, "restaurant_id", "settlement_date")

    def _load_payouts(self):
        key = ("courier_key", "settlement_year", "settlement_month")
        rows = []
        for facts in self.courier_months().values():
            pay = sum(
                calculate_delivery_pay(fact["rate"], fact["sum"]) for fact in facts
            )
            tips = total(facts, "tip_sum")
            rows.append(
                {
                    **select_columns(facts[0], *key),
                    "courier_name": self.tables["dm_courier"][facts[0]["courier_key"]][
                        "name"
                    ],
                    "orders_count": len(facts),
                    "orders_total_sum": round_half_up(total(facts, "sum")),
                    "rate_avg": round_half_up(
                        Decimal(total(facts, "rate")) / len(facts)
                    ),
                    "order_processing_fee": round_half_up(
                        Decimal(total(facts, "sum")) / 4
                    ),
                    "courier_order_sum": round_half_up(pay),
                    "courier_tips_sum": round_half_up(tips),
                    "courier_reward_sum": round_half_up(pay + tips * Decimal("0.95")),
                }
            )
        self._upsert(
            "courier_payouts", [row for row in rows if abs(row["rate_avg"]) < 10], *key
        )


def run_second_load(data):
    return ReferenceWarehouse(data, simulate_staging_load(data))


def dm_deliveries(data):
    return [
        drop_columns(row, "_record") | select_columns(row["_record"], "source_id")
        for row in ReferenceWarehouse(data)["dm_deliveries"]
    ]


def dm_delivery_ts(data):
    return [
        row | {"id": row_id}
        for row_id, row in enumerate(ReferenceWarehouse(data)["dm_delivery_ts"], 1)
    ]


def dm_delivery_ts_refresh(data):
    rows = run_second_load(data).refreshed("dm_delivery_ts")
    return [
        select_columns(
            row,
            "delivery_ts",
            id=row_id,
            load_number=2 if row["row_state"] == "inserted" else 1,
        )
        for row_id, row in enumerate(rows, 1)
    ]


def dm_deliveries_refresh(data):
    warehouse = run_second_load(data)
    courier_names = {row["id_courier"]: row["name"] for row in warehouse["dm_courier"]}
    return [
        row | {"courier_name": courier_names.get(row["courier_key"])}
        for row in warehouse.refreshed("dm_deliveries")
    ]


def courier_payouts_refresh(data):
    old_rewards = {
        key: row["courier_reward_sum"]
        for key, row in ReferenceWarehouse(data).tables["courier_payouts"].items()
    }
    warehouse = run_second_load(data)
    rows = zip(
        warehouse.tables["courier_payouts"],
        warehouse.refreshed("courier_payouts"),
        strict=True,
    )
    return [
        row | {"reward_change": row["courier_reward_sum"] - old_rewards.get(key, 0)}
        for key, row in rows
    ]


def settlement_restatement(data):
    def get_rewards_by_key(rows):
        return {
            (row["restaurant_id"], row["settlement_date"]): row["restaurant_reward_sum"]
            for row in rows
        }

    old_rewards = get_rewards_by_key(ReferenceWarehouse(data)["settlement_report"])
    new_rewards = get_rewards_by_key(
        row
        for row in run_second_load(data).refreshed("settlement_report")
        if row["row_state"] != "stale"
    )
    return [
        {
            "restaurant_id": key[0],
            "settlement_date": key[1],
            "old_reward": old_rewards.get(key),
            "new_reward": new_rewards.get(key),
            "adjustment": new_rewards.get(key, 0) - old_rewards.get(key, 0),
            "kind": (
                "added"
                if key not in old_rewards
                else "removed" if key not in new_rewards else "corrected"
            ),
        }
        for key in old_rewards | new_rewards
        if old_rewards.get(key) != new_rewards.get(key)
    ]


def detail_layer_run(data):
    warehouse = ReferenceWarehouse(data)
    result = []
    for name, source in SOURCE_TABLES.items():
        latest_ts = max(
            read.get_non_null_values(
                data[source], "event_ts" if source == "bonus_events" else "update_ts"
            ),
            default=None,
        )
        workflow_key = "dm_product" if name == "dm_products" else name
        result.append(
            {
                "workflow_key": workflow_key,
                "row_count": len(warehouse[name]),
                "update_ts": latest_ts and read.round_to_second(latest_ts),
            }
        )
    return result


def warehouse_hourly_run(data):
    amount_columns = {
        "fct_product_sales": "total_sum",
        "fct_delivery": "sum",
        **REWARD_COLUMNS,
    }
    result = {name: {"table_name": name} for name in TABLES}
    for phase, warehouse in (
        ("before", ReferenceWarehouse(data)),
        ("after", run_second_load(data)),
    ):
        for name, row in result.items():
            row[f"rows_{phase}"] = len(warehouse[name])
            row[f"amount_{phase}"] = (
                total(warehouse[name], amount_columns[name])
                if name in amount_columns and warehouse[name]
                else None
            )
    return list(result.values())


def warehouse_restart_after_stop(data):
    warehouse = run_second_load(data)
    rows = [
        (
            read.get_settlement_month(row["settlement_date"])
            if "settlement_date" in row
            else {}
        )
        | row
        | {"mart": mart, "reward": row[reward_column]}
        for mart, reward_column in REWARD_COLUMNS.items()
        for row in warehouse[mart]
    ]
    key = ("mart", "settlement_year", "settlement_month")
    return [
        select_columns(
            month_rows[0],
            *key,
            mart_rows=len(month_rows),
            reward_sum=total(month_rows, "reward"),
        )
        | {
            column: total(month_rows, column)
            for column in ("orders_count", "orders_total_sum")
        }
        for month_rows in group_rows(rows, *key).values()
    ]


def warehouse_schema_init(data):
    input_tables = [*dict.fromkeys(SOURCE_TABLES.values()), "load_state"]
    layers = {
        "stg": [*input_tables, "bonus_ranks", "bonus_users"],
        "dds": [*SOURCE_TABLES, "load_state"],
        "cdm": REWARD_COLUMNS,
    }
    return [
        {"run_number": run_number, "layer": layer, "table_name": name}
        | {
            "created": run_number == 1 and not is_input,
            "row_count": len(data[name]) if is_input else 0,
        }
        for run_number in (1, 2)
        for layer, table_names in layers.items()
        for name in table_names
        for is_input in [layer == "stg" and name in input_tables]
    ]


RESULTS = {
    **{
        name: lambda data, name=name: ReferenceWarehouse(data).listing(name)
        for name in TABLES
    },
    **{
        f"{name}_refresh": lambda data, name=name: run_second_load(data).refreshed(name)
        for name in (
            "dm_products",
            "dm_orders",
            "fct_product_sales",
            "settlement_report",
        )
    },
    **index_by_name(
        dm_deliveries,
        dm_delivery_ts,
        dm_delivery_ts_refresh,
        dm_deliveries_refresh,
        courier_payouts_refresh,
        settlement_restatement,
        detail_layer_run,
        warehouse_hourly_run,
        warehouse_restart_after_stop,
        warehouse_schema_init,
    ),
}
