"""Reference implementations of the finance and operations reports."""

import hashlib
import math
import re
import unicodedata
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import combinations, groupby, pairwise, permutations

from tests.bruteforce import reading as read
from tests.bruteforce.loads import ReferenceWarehouse, calculate_delivery_pay, tier
from tests.bruteforce.reading import (
    index_by_name,
    filled,
    group_rows,
    order_by,
    select_columns,
    get_non_null_values,
    round_half_up,
    total,
)
from tests.bruteforce.sources import stg_bonus_events_load

COURIER_MONTH_KEYS = ("courier_key", "settlement_year", "settlement_month")


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def edit_distance(text, other):
    row = list(range(len(other) + 1))
    for index, char in enumerate(text, 1):
        prev_row, row = row, [index]
        for column, other_char in enumerate(other):
            row.append(
                min(
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                    prev_row[column] + (char != other_char),
                )
            )
    return row[-1]


def group_by_rollup_levels(rows):
    levels = {
        "restaurant_month": (1, 1),
        "restaurant": (1, 0),
        "month": (0, 1),
        "all": (0, 0),
    }
    for level, (by_restaurant, by_month) in levels.items():
        null_keys = {
            name: None
            for name, is_grouped in (
                ("restaurant_id", by_restaurant),
                ("month_start", by_month),
            )
            if not is_grouped
        }
        for group in group_rows(
            [row | null_keys for row in rows], "restaurant_id", "month_start"
        ).values():
            yield select_columns(
                group[0], "restaurant_id", "month_start", rollup_level=level
            ), group


def courier_payout_statement(data):
    result = []
    for monthly_deliveries in ReferenceWarehouse(data).courier_months().values():
        reward_to_date = 0
        for row in sorted(
            monthly_deliveries, key=order_by("delivery_ts", "delivery_key")
        ):
            percent, min_pay = tier(row["rate"])
            pay = calculate_delivery_pay(row["rate"], row["sum"])
            tip = row["tip_sum"] * Decimal("0.95")
            reward_to_date += pay + tip
            result.append(
                select_columns(
                    row,
                    "delivery_key",
                    "courier_key",
                    "delivery_ts",
                    "sum",
                    "rate",
                    "tip_sum",
                    tier_percent=percent,
                )
                | {
                    "minimum_applied": pay == min_pay,
                    "order_pay": pay,
                    "tip_pay": tip,
                    "reward_to_date": reward_to_date,
                }
            )
    return result


def courier_shifts(data):
    result = []
    for courier, rows in group_rows(
        courier_payout_statement(data), "courier_key"
    ).items():
        shifts = []
        for row in sorted(rows, key=order_by("delivery_ts")):
            if not shifts or row["delivery_ts"] - shifts[-1][-1][
                "delivery_ts"
            ] > timedelta(hours=2):
                shifts.append([])
            shifts[-1].append(row)
        result += [
            {
                "courier_key": courier,
                "shift_number": shift_number,
                "deliveries": len(shift),
            }
            | {
                "shift_start": shift[0]["delivery_ts"],
                "shift_end": shift[-1]["delivery_ts"],
            }
            | {name: total(shift, name) for name in ("order_pay", "tip_pay")}
            for shift_number, shift in enumerate(shifts, 1)
        ]
    return result


def courier_tier_rule_comparison(data):
    warehouse = ReferenceWarehouse(data)
    return [
        {
            **select_columns(rows[0], *COURIER_MONTH_KEYS),
            "pay_stored_rate": sum(
                calculate_delivery_pay(row["rate"], row["sum"]) for row in rows
            ),
            "pay_raw_rate": sum(
                calculate_delivery_pay(row["raw_rate"], row["sum"]) for row in rows
            ),
            "pay_average_rate": sum(
                calculate_delivery_pay(avg_rating, row["sum"]) for row in rows
            ),
            "moved_deliveries": sum(
                tier(row["rate"]) != tier(row["raw_rate"]) for row in rows
            ),
        }
        for key, rows in warehouse.courier_months().items()
        if key in warehouse.tables["courier_payouts"]
        for avg_rating in [total(rows, "raw_rate") / len(rows)]
    ]


def payout_audit_sample(data):
    return [
        select_columns(
            row,
            "delivery_key",
            *COURIER_MONTH_KEYS,
            "sum",
            sample_rank=rank,
            stratum_rows=len(rows),
            sample_weight=len(rows) / len(sample),
        )
        for rows in ReferenceWarehouse(data).courier_months().values()
        for sample in [
            sorted(
                rows,
                key=lambda row: hashlib.sha256(row["delivery_key"].encode()).digest(),
            )[:3]
        ]
        for rank, row in enumerate(sample, 1)
    ]


def courier_adjusted_rating(data):
    restaurant_by_order = {
        order["object_id"]: order["restaurant_key"] for order in read.orders(data)
    }
    facts = [
        row | {"restaurant_key": restaurant_by_order.get(row["order_key"])}
        for row in ReferenceWarehouse(data).delivery_facts()
    ]
    rows = [
        row
        for row in facts
        if 1 <= row["rate"] <= 5 and filled(row, "courier_key", "restaurant_key")
    ]
    global_mean = total(rows, "rate") / max(len(rows), 1)
    effects = {"courier_key": Counter(), "restaurant_key": Counter()}
    for factor, other_factor in [
        ("restaurant_key", "courier_key"),
        ("courier_key", "restaurant_key"),
    ] * 10:
        for key, group in group_rows(rows, factor).items():
            effects[factor][key] = sum(
                row["rate"] - global_mean - effects[other_factor][row[other_factor]]
                for row in group
            ) / (len(group) + 5)
    return [
        {
            "courier_key": key,
            "deliveries": len(group),
            "rate_avg": total(group, "rate") / len(group),
        }
        | {"adjusted_rating": global_mean + effects["courier_key"][key]}
        for key, group in group_rows(rows, "courier_key").items()
    ]


def settlement_rollup(data):
    settlements = [
        row | {"month_start": row["settlement_date"].replace(day=1)}
        for row in ReferenceWarehouse(data)["settlement_report"]
    ]
    measures = (
        "orders_count",
        "orders_total_sum",
        "order_processing_fee",
        "restaurant_reward_sum",
    )
    return [
        key | {"mart_rows": len(rows)} | {name: total(rows, name) for name in measures}
        for key, rows in group_by_rollup_levels(settlements)
    ]


def platform_margin_monthly(data):
    warehouse = ReferenceWarehouse(data)
    settlements_by_month = group_rows(
        [
            row | read.get_settlement_month(row["settlement_date"])
            for row in warehouse["settlement_report"]
        ],
        *COURIER_MONTH_KEYS[1:],
    )
    payouts_by_month = group_rows(warehouse["courier_payouts"], *COURIER_MONTH_KEYS[1:])
    return [
        {
            "settlement_year": month[0],
            "settlement_month": month[1],
            "restaurants": len(group_rows(settlements, "restaurant_id")),
            "couriers": len(payouts),
            "sales_sum": total(settlements, "orders_total_sum"),
            "fee_sum": total(settlements, "order_processing_fee"),
            "restaurant_reward_sum": total(settlements, "restaurant_reward_sum"),
            "courier_order_sum": total(payouts, "courier_order_sum"),
            "courier_reward_sum": total(payouts, "courier_reward_sum"),
            "margin_sum": total(settlements, "order_processing_fee")
            - total(payouts, "courier_order_sum"),
        }
        for month in settlements_by_month | payouts_by_month
        for settlements, payouts in [
            (settlements_by_month.get(month, []), payouts_by_month.get(month, []))
        ]
    ]


def top_products_per_restaurant(data):
    warehouse = ReferenceWarehouse(data)
    result = []
    for (restaurant, month), sales in group_rows(
        warehouse.closed_sales(), "restaurant_id", "month_start"
    ).items():
        total_revenue = total(sales, "total_sum")
        products = sorted(
            group_rows(sales, "product_id").items(),
            key=lambda item: (-total(item[1], "total_sum"), item[0]),
        )
        result += [
            {
                **select_columns(
                    warehouse.tables["dm_products"][restaurant, product],
                    "restaurant_id",
                    "product_id",
                    "product_name",
                ),
                "month_start": month,
                "sales_rank": rank,
                "units": total(rows, "count"),
                "revenue": total(rows, "total_sum"),
                "revenue_share": (
                    float(total(rows, "total_sum") / total_revenue)
                    if total_revenue
                    else None
                ),
            }
            for rank, (product, rows) in enumerate(products[:5], 1)
        ]
    return result


def product_basket_rules(data):
    baskets = [
        set(get_non_null_values(rows, "product_id"))
        for rows in group_rows(
            ReferenceWarehouse(data).closed_sales(), "order_key"
        ).values()
    ]
    product_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    return [
        {
            "product_id": antecedent,
            "other_product_id": consequent,
            "pair_orders": pair_count,
        }
        | {
            "product_orders": product_counts[antecedent],
            "other_orders": product_counts[consequent],
        }
        | {
            "confidence": pair_count / product_counts[antecedent],
            "lift": pair_count
            / product_counts[antecedent]
            * len(baskets)
            / product_counts[consequent],
        }
        for (antecedent, consequent), pair_count in pair_counts.items()
        if pair_count >= 3
    ]


def parse_menu_prices(source):
    items = read.elements(read.unwrap_extended_json(read.document(source)).get("menu"))
    prices = [
        (read.text(item.get("_id")), read.amount(item.get("price"))) for item in items
    ]
    return {
        product: price
        for product, price in prices
        if product is not None and price is not None and price >= 0
    }


def product_price_history(data):
    staged_timestamps = {
        row["object_id"]: row["update_ts"] for row in data["restaurant_docs"]
    }
    versions = [
        row | {"document": row["object_value"]} for row in data["restaurant_docs"]
    ] + [
        row
        for row in data["doc_feed"]
        if row["collection_name"] == "restaurants" and row["update_ts"]
        if row["object_id"] not in staged_timestamps
        or row["update_ts"] > staged_timestamps[row["object_id"]]
    ]
    valid_versions = [row for row in versions if read.is_json_object(row["document"])]
    result = []
    for key, rows in group_rows(
        read.get_latest_per_key(valid_versions, ["object_id", "update_ts"], "document"),
        "object_id",
    ).items():
        menus = [
            (row["update_ts"], parse_menu_prices(row["document"]))
            for row in sorted(rows, key=order_by("update_ts"))
        ]
        for product in {product for _, menu in menus for product in menu}:
            prices = [(update_ts, menu.get(product)) for update_ts, menu in menus]
            changes = [
                next(run) for _, run in groupby(prices, key=lambda version: version[1])
            ]
            result += [
                {
                    "restaurant_key": key,
                    "product_id": product,
                    "active_from": start,
                    "active_to": end or read.OPEN_END,
                }
                | {"product_price": price, "is_current": end is None}
                for (start, price), (end, _) in pairwise([*changes, (None, None)])
                if price is not None
            ]
    return result


def sales_at_menu_price(data):
    history = group_rows(product_price_history(data), "product_id")
    result = []
    for line in read.payment_lines({"bonus_events": stg_bonus_events_load(data)}):
        if filled(line, "product_id", "price"):
            active_versions = [
                row
                for row in history.get(line["product_id"], [])
                if row["active_from"] <= line["event_ts"] < row["active_to"]
            ]
            menu_price = min(
                get_non_null_values(active_versions, "product_price"), default=None
            )
            gap = None if menu_price is None else line["price"] - menu_price
            verdict = (
                "unlisted"
                if gap is None
                else "equal" if gap == 0 else "above" if gap > 0 else "below"
            )
            sale = select_columns(
                line, "event_id", "position", "product_id", "event_ts", "price"
            )
            result.append(
                sale | {"menu_price": menu_price, "price_gap": gap, "verdict": verdict}
            )
    return result


def bonus_balance_ledger(data):
    lines = [
        line
        for line in read.payment_lines(data)
        if read.is_valid_line(line) and filled(line, "user_id", "order_key")
    ]
    events = [
        select_columns(rows[0], "event_id", "user_id", "order_key", "event_ts")
        | {
            "order_total": total(rows, "total_sum"),
            "spent": total(rows, "bonus_payment"),
            "granted": total(rows, "bonus_grant"),
        }
        for rows in group_rows(lines, "event_id").values()
    ]
    result, balances = [], Counter()
    for event in sorted(
        read.get_latest_per_key(events, ["user_id", "order_key"], "event_id"),
        key=order_by("event_ts", "event_id"),
    ):
        overdrawn = event["spent"] > max(0, balances[event["user_id"]])
        balances[event["user_id"]] += event["granted"] - event["spent"]
        result.append(
            event | {"balance": balances[event["user_id"]], "overdrawn": overdrawn}
        )
    return result


def money_paid(payments):
    return total(payments, "order_total") - total(payments, "spent")


def bonus_rank_by_spend(data):
    ledger = group_rows(bonus_balance_ledger(data), "user_id")
    result = []
    for account in data["bonus_users"]:
        total_paid = money_paid(ledger.get(account["id"], []))
        eligible_ranks = [
            rank
            for rank in data["bonus_ranks"]
            if rank["min_payment_threshold"] <= total_paid
        ]
        rank = max(
            eligible_ranks, key=order_by("min_payment_threshold", "id"), default={}
        )
        threshold_gaps = [
            threshold - total_paid
            for threshold in get_non_null_values(
                data["bonus_ranks"], "min_payment_threshold"
            )
            if threshold > total_paid
        ]
        result.append(
            select_columns(
                account, "order_user_id", user_id=account["id"], money_paid=total_paid
            )
            | {
                "rank_id": rank.get("id"),
                "rank_name": rank.get("name"),
                "to_next_rank": min(threshold_gaps, default=None),
            }
        )
    return result


def bonus_grants_by_rank(data):
    rank_changes = [
        event
        | {
            name: read.parse_exact_int(read.document(event["event_value"]).get(name))
            for name in ("user_id", "rank_id")
        }
        for event in data["bonus_events"]
        if event["event_type"] == "user_rank"
    ]
    changes_by_user = group_rows(
        [row for row in rank_changes if filled(row, "user_id", "rank_id")], "user_id"
    )
    payments = []
    for row in bonus_balance_ledger(data):
        prior_changes = [
            change
            for change in changes_by_user.get(row["user_id"], [])
            if change["event_ts"] <= row["event_ts"]
        ]
        active_rank_id = max(
            prior_changes, key=order_by("event_ts", "id"), default={}
        ).get("rank_id")
        payments.append(
            row
            | {
                "rank_id": active_rank_id,
                "month_start": row["event_ts"].date().replace(day=1),
            }
        )
    ranks = {rank["id"]: rank for rank in data["bonus_ranks"]}
    return [
        select_columns(
            rows[0],
            "rank_id",
            "month_start",
            payments=len(rows),
            money_paid=money_paid(rows),
            granted=total(rows, "granted"),
        )
        | {
            "rank_name": rank and rank["name"],
            "grant_due": rank
            and round_half_up(money_paid(rows) * rank["bonus_percent"] / 100),
        }
        for rows in group_rows(payments, "rank_id", "month_start").values()
        for rank in [ranks.get(rows[0]["rank_id"])]
    ]


def customer_cohort_retention(data):
    orders = [
        row | {"week": row["date"] - timedelta(row["date"].weekday())}
        for row in ReferenceWarehouse(data).closed_orders()
    ]
    cohort_by_user = {
        user: min(get_non_null_values(rows, "week"))
        for user, rows in group_rows(orders, "user_id").items()
    }
    cohort_sizes = Counter(cohort_by_user.values())
    cohort_orders = [
        row | {"cohort_week": cohort_by_user[row["user_id"]]} for row in orders
    ]
    return [
        {
            "cohort_week": cohort,
            "week_number": (week - cohort).days // 7,
            "cohort_users": cohort_sizes[cohort],
        }
        | {
            "active_users": active_users,
            "orders_count": len(rows),
            "retention": active_users / cohort_sizes[cohort],
        }
        for (cohort, week), rows in group_rows(
            cohort_orders, "cohort_week", "week"
        ).items()
        for active_users in [len(group_rows(rows, "user_id"))]
    ]


def linked_customer_accounts(data):
    user_by_order = {
        order["object_id"]: order["user_key"]
        for order in read.orders(data)
        if filled(order, "user_key")
    }
    deliveries = [
        row
        for row in read.deliveries(data)
        if row["address"] and row["order_key"] in user_by_order
    ]
    edges = [
        (user_by_order[left["order_key"]], user_by_order[right["order_key"]])
        for rows in group_rows(deliveries, "address").values()
        for left, right in pairwise(rows)
    ]
    components = find_connected_components(user_by_order.values(), edges)
    return [
        {"user_key": user, "group_key": min(group), "group_size": len(group)}
        for user, group in components.items()
    ]


def delivery_address_resolution(data):
    counts = Counter(get_non_null_values(read.deliveries(data), "address"))
    normalized_addresses = {
        address: re.sub(
            r"[ \t\n\r\f\v]+", " ", unicodedata.normalize("NFC", address).lower()
        ).strip(" ")
        for address in counts
    }
    candidate_blocks = group_rows(
        [
            (tuple(re.findall("[0-9]+", normalized)), address)
            for address, normalized in normalized_addresses.items()
        ],
        0,
    )
    edges = [
        (left, right)
        for numeric_tokens, members in candidate_blocks.items()
        for (_, left), (_, right) in combinations(members, 2)
        if edit_distance(normalized_addresses[left], normalized_addresses[right])
        <= (2 if numeric_tokens else 0)
    ]
    return [
        {
            "address": address,
            "doc_count": counts[address],
            "normal_form": normalized_addresses[address],
            "spellings": len(group),
        }
        | {"usual_address": min(group, key=lambda member: (-counts[member], member))}
        for address, group in find_connected_components(counts, edges).items()
    ]


def order_stage_durations(data):
    transitions = [
        select_columns(
            order,
            "restaurant_key",
            from_status=previous["status"],
            to_status=current["status"],
        )
        | {"seconds": (current["dttm"] - previous["dttm"]) // read.ONE_SECOND}
        for order in read.orders(data)
        if filled(order, "restaurant_key")
        for valid_statuses in [
            [entry for entry in order["statuses"] if filled(entry, "status", "dttm")]
        ]
        for previous, current in pairwise(
            sorted(valid_statuses, key=order_by("dttm", "position"))
        )
    ]
    group_keys = ("restaurant_key", "from_status", "to_status")
    return [
        select_columns(
            rows[0],
            *group_keys,
            moves=len(rows),
            mean_seconds=sum(durations) / len(rows),
            max_seconds=durations[-1],
        )
        | {
            f"{name}_seconds": durations[math.ceil(len(rows) * percentile / 100) - 1]
            for name, percentile in (("median", 50), ("p95", 95))
        }
        for rows in group_rows(transitions, *group_keys).values()
        for durations in [sorted(get_non_null_values(rows, "seconds"))]
    ]


RESULTS = index_by_name(
    courier_payout_statement,
    courier_shifts,
    courier_tier_rule_comparison,
    payout_audit_sample,
    courier_adjusted_rating,
    settlement_rollup,
    platform_margin_monthly,
    top_products_per_restaurant,
    product_basket_rules,
    product_price_history,
    sales_at_menu_price,
    bonus_balance_ledger,
    bonus_rank_by_spend,
    bonus_grants_by_rank,
    customer_cohort_retention,
    linked_customer_accounts,
    delivery_address_resolution,
    order_stage_durations,
)
