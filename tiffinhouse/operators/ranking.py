"""Select the top rows per key. Each task reduces its rows map-side, which shrinks hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by` values. Nulls sort lowest."""
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    fields = ", ".join(f"`{name}`" for name in (*order_by, *other_cols))
    return (
        df.groupBy(*keys)
        .agg(expr(f"max(struct({fields})) AS winner"))
        .selectExpr(*keys, "winner.*")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group by the SQL ordering `order_by`, numbered from 1 in `rank_col`.

    Spark optimizes a constant bound on a row number into a window group limit that also runs before the shuffle.
    """
    ranked_df = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_col}",
    )
    return ranked_df.filter(f"{rank_col} <= {n}")
