"""Bonus programme reports: balances, earned ranks, and actual versus expected grants."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import stg
from tiffinhouse.catalog.table import TOTAL_TYPE
from tiffinhouse.functions.sql import named_exprs, union_all
from tiffinhouse.functions.times import month_start
from tiffinhouse.operators.ordered import (
    as_of_join,
    next_non_null,
    previous_non_null,
    running_sum,
    scan_groups,
)
from tiffinhouse.operators.ranking import keep_max_per_key
from tiffinhouse.sources.folder import open_tables
from tiffinhouse.staging import records

MAX_BROADCAST_RANKS = 256

_NET_PAID_SQL = f"CAST(sum(order_total - spent) AS {TOTAL_TYPE})"


def get_latest_valid_payments(events: DataFrame) -> DataFrame:
    """Deduplicate resent and corrected transactions, keeping the latest with a valid line per account and order."""
    payments = records.with_line_totals(records.transactions(events)).selectExpr(
        "id AS event_id",
        "user_id",
        "order_key",
        "event_ts",
        "total_sum AS order_total",
        "bonus_payment AS spent",
        "bonus_grant AS granted",
        "line_count",
    )
    valid_payments = payments.filter(
        "user_id IS NOT NULL AND order_key IS NOT NULL AND line_count > 0"
    ).drop("line_count")
    return keep_max_per_key(
        valid_payments, ["user_id", "order_key"], ["event_id"]
    ).select(valid_payments.columns)


def bonus_balance_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's running bonus balance in event-time order and flag payments that overdraw it.

    Balances start at zero and may go negative.
    """
    payments = get_latest_valid_payments(
        open_tables(spark, folder).read(stg.BONUS_EVENTS)
    )
    ledger = scan_groups(
        payments,
        ["user_id"],
        ["event_ts", "event_id"],
        balance=running_sum("granted - spent"),
    )
    return ledger.selectExpr(
        *payments.columns,
        f"CAST(balance AS {TOTAL_TYPE}) AS balance",
        "spent > 0 AND spent > balance - (granted - spent) AS overdrawn",
    )


def _assign_ranks_by_broadcast(accounts: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add the `earned` rank and `next_threshold` to each account by broadcasting the rank thresholds as an array."""
    rank_thresholds = ranks.agg(
        *named_exprs(ladder="collect_list(struct(amount, rank))")
    ).scalar()
    return accounts.withColumn("ladder", rank_thresholds).selectExpr(
        "*",
        "array_max(filter(ladder, step -> step.amount <= amount)).rank AS earned",
        "array_min(filter(ladder.amount, threshold -> threshold > amount)) AS next_threshold",
    )


def _assign_ranks_by_sort(accounts: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add `earned` and `next_threshold` by sorting accounts and ranks together by amount; scales to any rank count."""
    rank_lookups = {
        "earned": previous_non_null("rank"),
        "next_threshold": next_non_null("IF(rank IS NULL, NULL, amount)"),
    }
    ranked = scan_groups(
        union_all([accounts, ranks]), [], ["amount", "user_id", "rank"], **rank_lookups
    )
    return ranked.filter("rank IS NULL")


def bonus_rank_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bonus account's rank from its net spend, and the additional spend needed for the next rank."""
    tables = open_tables(spark, folder)
    net_spend = (
        get_latest_valid_payments(tables.read(stg.BONUS_EVENTS))
        .groupBy("user_id")
        .agg(*named_exprs(paid=_NET_PAID_SQL))
    )
    users_with_spend = (
        tables.read(stg.BONUS_USERS)
        .withColumnRenamed("id", "user_id")
        .join(net_spend, "user_id", "left")
    )
    accounts = users_with_spend.selectExpr(
        "user_id", "order_user_id", "coalesce(paid, 0) AS amount"
    )
    ranks = tables.read(stg.BONUS_RANKS).selectExpr(
        "min_payment_threshold AS amount", "struct(id, name) AS rank"
    )
    assign_ranks = (
        _assign_ranks_by_broadcast
        if ranks.count() <= MAX_BROADCAST_RANKS
        else _assign_ranks_by_sort
    )
    return assign_ranks(accounts, ranks).selectExpr(
        "user_id",
        "order_user_id",
        f"CAST(amount AS {TOTAL_TYPE}) AS money_paid",
        "earned.id AS rank_id",
        "earned.name AS rank_name",
        "CAST(next_threshold - amount AS decimal(23,5)) AS to_next_rank",
    )


def bonus_grants_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile granted bonuses with the amount expected from the rank's percentage, per rank and month.

    Each payment is attributed to the account's rank as of the payment time, or to a null rank if it had none.
    """
    tables = open_tables(spark, folder)
    events = tables.read(stg.BONUS_EVENTS)
    rank_changes = records.rank_changes(events).selectExpr(
        "user_id", "event_ts", "struct(event_id, rank_id) AS held"
    )
    payments = as_of_join(
        get_latest_valid_payments(events).drop("order_key"),
        rank_changes,
        ["user_id"],
        "event_ts",
        "held",
    )
    monthly_totals = payments.groupBy(
        *named_exprs(rank_id="held.rank_id", month_start=month_start("event_ts"))
    ).agg(
        *named_exprs(
            payments="count(*)",
            money_paid=_NET_PAID_SQL,
            granted=f"CAST(sum(granted) AS {TOTAL_TYPE})",
        )
    )
    ranks = tables.read(stg.BONUS_RANKS).selectExpr(
        "id AS rank_id", "name AS rank_name", "bonus_percent"
    )
    # Amount times percent gives cents. Multiply by 0.01 because dividing by 100 would round twice.
    grant_due = f"CAST(round(money_paid * bonus_percent) * 0.01 AS {TOTAL_TYPE})"
    return monthly_totals.join(ranks, "rank_id", "left").selectExpr(
        "rank_id",
        "month_start",
        "rank_name",
        "payments",
        "money_paid",
        "granted",
        f"{grant_due} AS grant_due",
    )
