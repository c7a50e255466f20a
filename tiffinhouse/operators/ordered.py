"""Skew-resistant row numbering and window calculations over ordered groups.

A window function processes each group in a single task. Here rows are range-partitioned into slices of similar
size, so a large group can span several partitions. Each partition is processed independently, and per-partition
summaries carry the result across partition boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tiffinhouse.functions.sql import named_exprs
from tiffinhouse.storage.scratch import checkpoint

_MAX_ROWS_PER_PARTITION = 2**33
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows and add each row's partition id (`_slice`) and offset within the partition (`_place`).

    Range boundaries are sampled, so the result is checkpointed immediately to keep them stable.
    """
    sorted_df = df.orderBy(*map(expr, order_by))
    offset_sql = f"monotonically_increasing_id() % {_MAX_ROWS_PER_PARTITION}"
    return checkpoint(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _slice", f"{offset_sql} AS _place"
        )
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at `first`, in ascending order of the SQL expressions `order_by`."""
    partitioned_df = _range_partition(df, order_by)
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=first,
    )
    row_number_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice] + _place"
    )
    return partitioned_df.withColumn(output_col, expr(row_number_sql)).drop(
        "_slice", "_place"
    )


class WindowScan(NamedTuple):
    """A window calculation that can span partitions, defined as SQL templates over `{value}` and `{window}`."""

    value: str
    within_slice: str
    slice_summary: str
    across_slices: str
    combined: str = "coalesce({within}, {across})"


def running_sum(value: str) -> WindowScan:
    """Build a scan for the sum of `value` up to and including the current row."""
    within, across = (
        f"sum({{value}}) OVER ({{window}} {frame})"
        for frame in (_CUMULATIVE_FRAME, _PRECEDING_FRAME)
    )
    return WindowScan(
        value,
        within,
        "sum({value})",
        across,
        "coalesce({within}, 0) + coalesce({across}, 0)",
    )


def running_max(value: str) -> WindowScan:
    """Build a scan for the maximum `value` up to and including the current row."""
    within, across = (
        f"max({{value}}) OVER ({{window}} {frame})"
        for frame in (_CUMULATIVE_FRAME, _PRECEDING_FRAME)
    )
    return WindowScan(
        value, within, "max({value})", across, "greatest({within}, {across})"
    )


def group_sum(value: str) -> WindowScan:
    """Build a scan for the sum of `value` over the current row's entire group."""
    total_sql = f"sum({{value}}) OVER ({{window}} {_UNBOUNDED_FRAME})"
    return WindowScan(
        value, total_sql, "sum({value})", total_sql, "coalesce({across}, {within})"
    )


def previous_non_null(value: str) -> WindowScan:
    """Build a scan for the last non-null `value` before the current row."""
    lag_sql = "lag({value}) IGNORE NULLS OVER ({window})"
    return WindowScan(
        value,
        lag_sql,
        "max_by({value}, _place) FILTER (WHERE {value} IS NOT NULL)",
        lag_sql,
    )


def next_non_null(value: str) -> WindowScan:
    """Build a scan for the first non-null `value` after the current row."""
    lead_sql = "lead({value}) IGNORE NULLS OVER ({window})"
    return WindowScan(
        value,
        lead_sql,
        "min_by({value}, _place) FILTER (WHERE {value} IS NOT NULL)",
        lead_sql,
    )


def scan_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Add one column per scan, computed within each group of `keys` sorted ascending by `order_by`.

    If `keys` is empty, all rows form a single group.
    """
    group_cols = list(keys) or ["_group"]
    partitioned_df = _range_partition(
        df if keys else df.withColumn("_group", lit(0)), [*keys, *order_by]
    )
    window = f"PARTITION BY {', '.join(group_cols)}, _slice ORDER BY _place"
    within_exprs = {
        f"_within_{name}": s.within_slice.format(value=s.value, window=window)
        for name, s in scans.items()
    }
    join_condition = " AND ".join(
        f"{column} <=> _piece.{column}" for column in (*group_cols, "_slice")
    )
    joined_df = partitioned_df.select("*", *named_exprs(**within_exprs)).join(
        broadcast(_compute_partition_carries(partitioned_df, group_cols, scans)),
        expr(join_condition),
        "left",
    )
    result_exprs = {
        name: s.combined.format(within=f"_within_{name}", across=f"_across_{name}")
        for name, s in scans.items()
    }
    return joined_df.select(*df.columns, *named_exprs(**result_exprs))


def _compute_partition_carries(
    partitioned_df: DataFrame, group_cols: Sequence[str], scans: dict[str, WindowScan]
) -> DataFrame:
    """For groups that span partitions, compute the values carried into each partition from the others.

    Only a partition's first and last groups can cross a boundary, so there are at most two rows per partition.
    """
    summary_exprs = {
        f"_summary_{name}": s.slice_summary.format(value=s.value)
        for name, s in scans.items()
    }
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY _slice"
    across_exprs = {
        f"_across_{name}": s.across_slices.format(
            value=f"_summary_{name}", window=window
        )
        for name, s in scans.items()
    }
    summaries_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        *named_exprs(**summary_exprs)
    )
    carries_df = summaries_df.select(
        *named_exprs(
            _piece=f"struct({', '.join(group_cols)}, _slice)",
            _pieces=f"count(*) OVER ({window} {_UNBOUNDED_FRAME})",
            **across_exprs,
        )
    )
    return carries_df.filter("_pieces > 1")


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add `value_col` from the latest version of each row's key at or before its `time_col`, or null if none exists.

    Ties between versions with the same timestamp are broken by the greatest value.
    """
    tagged_versions_df = versions_df.selectExpr(
        *keys, time_col, f"struct({value_col}) AS _version"
    )
    timeline_df = df.unionByName(tagged_versions_df, allowMissingColumns=True)
    # The hash acts as a salt, so many rows with the same key and timestamp can still be split across partitions.
    order_by = [
        time_col,
        "_version IS NULL",
        "_version",
        f"xxhash64({', '.join(df.columns)})",
    ]
    filled_df = scan_groups(
        timeline_df, keys, order_by, _valid=previous_non_null("_version")
    )
    return filled_df.filter("_version IS NULL").selectExpr(
        *df.columns, f"_valid.{value_col}"
    )
