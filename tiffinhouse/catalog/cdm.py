"""Data marts for restaurant settlements and courier payouts, both partitioned by month."""

from tiffinhouse.catalog import dds
from tiffinhouse.catalog.table import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    Table,
    non_negative_checks,
    zero_defaults,
)

SETTLEMENT_AMOUNTS = (
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
)

SETTLEMENT_REPORT = Table(
    "cdm",
    "settlement_report",
    {
        "id": "bigint",
        "restaurant_id": "string",
        "restaurant_name": "string",
        "settlement_date": "date",
        "orders_count": "bigint",
        **dict.fromkeys(SETTLEMENT_AMOUNTS, AMOUNT_TYPE),
    },
    key=("settlement_date", "restaurant_id"),
    generated_id=True,
    checks={
        **non_negative_checks("orders_count", *SETTLEMENT_AMOUNTS),
        "settlement_date_range": f"year(settlement_date) BETWEEN {dds.FIRST_YEAR} AND {dds.LAST_YEAR}",
    },
    defaults=zero_defaults("orders_count", *SETTLEMENT_AMOUNTS),
    partition_by="trunc(settlement_date, 'MONTH')",
)

COURIER_PAYOUTS = Table(
    "cdm",
    "courier_payouts",
    {
        "id": "bigint",
        "courier_id": "bigint",
        "courier_key": "string",
        "courier_name": "string",
        "settlement_year": "int",
        "settlement_month": "int",
        "orders_count": "bigint",
        "orders_total_sum": TOTAL_TYPE,
        "rate_avg": "decimal(3,2)",
        "order_processing_fee": TOTAL_TYPE,
        "courier_order_sum": TOTAL_TYPE,
        "courier_tips_sum": TOTAL_TYPE,
        "courier_reward_sum": TOTAL_TYPE,
    },
    key=("settlement_year", "settlement_month", "courier_id"),
    generated_id=True,
    checks={"settlement_month_range": "settlement_month BETWEEN 1 AND 12"},
    foreign_keys={"courier_id": dds.DM_COURIER},
    partition_by="make_date(settlement_year, settlement_month, 1)",
)

TABLES = (SETTLEMENT_REPORT, COURIER_PAYOUTS)
