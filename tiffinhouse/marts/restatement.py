"""Restate the settlement mart by month.

The hourly upsert never deletes, so it leaves a stale row when all of a day's orders are cancelled.
"""

from pyspark.sql import DataFrame

from tiffinhouse.catalog import Table, cdm
from tiffinhouse.catalog.table import AMOUNT_TYPE
from tiffinhouse.detail.load import LoadInputs
from tiffinhouse.marts.settlement import SETTLEMENT
from tiffinhouse.operators.constraints import drop_rejected_rows, flag_invalid_rows
from tiffinhouse.operators.merge import replace_period_partitions
from tiffinhouse.storage.scratch import checkpoint
from tiffinhouse.storage.warehouse import Warehouse

ADJUSTMENTS = Table(
    "cdm",
    "settlement_adjustments",
    {
        "restaurant_id": "string",
        "settlement_date": "date",
        "old_reward": AMOUNT_TYPE,
        "new_reward": AMOUNT_TYPE,
        "adjustment": AMOUNT_TYPE,
        "kind": "string",
    },
    key=(),
    nullable=("old_reward", "new_reward"),
)


def restate_settlement(warehouse: Warehouse) -> None:
    """Recompute the mart, overwrite the changed monthly partitions, and append reward deltas to `ADJUSTMENTS`.

    Retained rows keep their ids, and files in unchanged partitions are not rewritten.
    """
    mart = cdm.SETTLEMENT_REPORT
    key_columns = list(mart.key)
    values_sql = f"struct({', '.join(name for name in mart.columns if name not in ('id', *key_columns))})"
    with warehouse.transaction() as transaction:
        transaction.lock(mart)
        flagged_df = checkpoint(
            flag_invalid_rows(mart, SETTLEMENT.candidates(LoadInputs(warehouse)))
        )
        SETTLEMENT.set_aside(transaction, flagged_df)
        old_df = transaction.read(mart).selectExpr(
            "id", *key_columns, f"{values_sql} AS old"
        )
        new_df = drop_rejected_rows(flagged_df).selectExpr(
            *key_columns, f"{values_sql} AS new"
        )
        comparison_df = checkpoint(old_df.join(new_df, key_columns, "full"))
        transaction.write(ADJUSTMENTS, _compute_adjustments(comparison_df))
        restated_df = comparison_df.filter("new IS NOT NULL").select(
            "id", *key_columns, "new.*"
        )
        replace_period_partitions(
            transaction, mart, comparison_df.filter("NOT old <=> new"), restated_df
        )


def _compute_adjustments(comparison_df: DataFrame) -> DataFrame:
    rewards_df = comparison_df.selectExpr(
        "restaurant_id",
        "settlement_date",
        "old.restaurant_reward_sum AS old_reward",
        "new.restaurant_reward_sum AS new_reward",
    )
    return rewards_df.filter("NOT old_reward <=> new_reward").selectExpr(
        "*",
        "coalesce(new_reward, 0) - coalesce(old_reward, 0) AS adjustment",
        "CASE WHEN old_reward IS NULL THEN 'added' WHEN new_reward IS NULL THEN 'removed' ELSE 'corrected' END AS kind",
    )
