"""Helpers for writing DataFrame code with SQL expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns from `name="SQL"` pairs, for use in `select` and `agg`."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column and keep its name as the alias, for use in `agg`."""
    return named_exprs(**{column: f"sum(`{column}`)" for column in columns})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    combined_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier, so that every column is evaluated once.

    Predicate pushdown moves a filter below the projection that defines its columns and evaluates them twice, which is
    expensive for parsed JSON. Nothing is pushed through a generator, and a one-row generator has negligible overhead.
    """
    return df.selectExpr("inline(array(struct(*)))")


def with_barrier_column(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add a column that is evaluated once (see `add_optimizer_barrier`), keeping pushdown and pruning for the others.

    The value is computed in a projection, not in the generator: Spark's size estimate ignores generator output,
    and would be low enough for large inputs to be broadcast.
    """
    projected_df = df.selectExpr("*", f"{sql} AS _value")
    return projected_df.selectExpr(
        "* EXCEPT (_value)", f"explode(array(_value)) AS {name}"
    )


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike `createDataFrame`, reading it starts no Python worker."""
    fields = ", ".join(f"`{name}`: {sql_type}" for name, sql_type in schema.items())
    rows_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{fields}>>"))
    )
