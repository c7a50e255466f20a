"""Validate rows against their table's declared constraints."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tiffinhouse.catalog import Table
from tiffinhouse.functions.sql import named_exprs, union_all
from tiffinhouse.operators.joins import prefilter_if_large
from tiffinhouse.storage.quarantine import REJECTION_COLUMN
from tiffinhouse.storage.warehouse import Snapshot, Transaction


class ConstraintViolation(ValueError):
    """Raised when a load would violate constraints. `broken` maps rule names to counts of offending rows or keys."""

    def __init__(self, table: Table, violation_counts: Mapping[str, int]) -> None:
        summary = ", ".join(
            f"{rule} ({count})" for rule, count in sorted(violation_counts.items())
        )
        super().__init__(f"{table.full_name} would break {summary}")
        self.table = table
        self.broken = violation_counts


def row_rules(table: Table, columns: Iterable[str]) -> dict[str, str]:
    """Map each not-null and check rule to a SQL predicate that is true when a row with these columns violates it."""
    required_columns = [
        name for name in columns if name in table.columns and name not in table.nullable
    ]
    return {
        **{f"{name}_not_null": f"`{name}` IS NULL" for name in required_columns},
        **{rule: f"({condition}) IS FALSE" for rule, condition in table.checks.items()},
    }


def flag_invalid_rows(table: Table, df: DataFrame) -> DataFrame:
    """Add a `rejection` column listing the not-null and check rules each row violates, or null if there are none."""
    rule_exprs = "".join(
        f", IF({predicate}, '{rule}', NULL)"
        for rule, predicate in row_rules(table, df.columns).items()
    )
    return df.selectExpr(
        "*", f"nullif(concat_ws(','{rule_exprs}), '') AS {REJECTION_COLUMN}"
    )


def count_rejections(flagged_df: DataFrame) -> tuple[int, Counter[str]]:
    """Return the total number of rejected rows and the count per violated rule."""
    rejection_counts = (
        flagged_df.filter(f"{REJECTION_COLUMN} IS NOT NULL")
        .groupBy(REJECTION_COLUMN)
        .count()
        .collect()
    )
    counts_by_rule: Counter[str] = Counter()
    for rules, row_count in rejection_counts:
        counts_by_rule.update(dict.fromkeys(rules.split(","), row_count))
    return sum(row_count for _, row_count in rejection_counts), counts_by_rule


def drop_rejected_rows(flagged_df: DataFrame) -> DataFrame:
    """Drop the rows flagged as invalid, along with the rejection column."""
    return flagged_df.filter(f"{REJECTION_COLUMN} IS NULL").drop(REJECTION_COLUMN)


def filter_valid_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the rows that pass the not-null and check rules, for readers that do not quarantine invalid rows."""
    return df.filter(
        " AND ".join(
            f"NOT ({predicate})" for predicate in row_rules(table, df.columns).values()
        )
    )


def with_defaults(table: Table, df: DataFrame) -> DataFrame:
    """Cast columns to the table's types and fill missing columns with their declared default, or null."""
    input_columns = df.columns
    cast_exprs = [
        f"CAST({f'`{name}`' if name in input_columns else table.defaults.get(name, 'NULL')} AS {sql_type}) AS `{name}`"
        for name, sql_type in table.columns.items()
        if not (name == "id" and table.generated_id)
    ]
    return df.selectExpr(
        *cast_exprs,
        *(f"`{name}`" for name in input_columns if name not in table.columns),
    )


def repeated_keys(df: DataFrame, key: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Return duplicate keys with their `row_count` and any extra aggregates. Keys containing a null are ignored."""
    non_null_df = df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in key))
    return (
        non_null_df.groupBy(*key)
        .agg(*named_exprs(row_count="count(*)", **agg_exprs))
        .filter("row_count > 1")
    )


def unique_rules(table: Table) -> dict[str, tuple[str, ...]]:
    """Map each uniqueness rule name to its key columns."""
    return {
        f"{'_'.join(key)}_unique": key for key in (table.primary_key, table.key) if key
    }


def foreign_key_rules(table: Table) -> dict[str, str]:
    """Map each foreign key rule name to its referencing column."""
    return {f"{column}_foreign_key": column for column in table.foreign_keys}


def violations(table: Table, df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Count the `violations` of each failed `rule`: invalid rows, duplicate keys, or distinct orphaned foreign keys.

    All rules are checked in one pass. Each row is unpivoted into one record per applicable rule, keyed by two
    bigints, and the records are aggregated together.
    """
    row_checks = row_rules(table, df.columns)
    unique_keys = unique_rules(table)
    foreign_keys = foreign_key_rules(table)
    checks = [(rule, predicate, "0L", "0L") for rule, predicate in row_checks.items()]
    for rule, key in unique_keys.items():
        columns = ", ".join(f"`{name}`" for name in key)
        key_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in key)
        checks.append(
            (rule, key_not_null, f"xxhash64(1, {columns})", f"xxhash64(2, {columns})")
        )
    checks += [
        (rule, f"{column} IS NOT NULL", f"bigint({column})", "0L")
        for rule, column in foreign_keys.items()
    ]
    stack_args = ", ".join(
        f"'{rule}', {predicate}, {high}, {low}" for rule, predicate, high, low in checks
    )
    check_dfs = [
        df.selectExpr(
            f"stack({len(checks)}, {stack_args}) AS (rule, is_claim, high, low)"
        ).filter("is_claim")
    ]
    for rule, column in foreign_keys.items():
        parent = table.foreign_keys[column]
        referenced_ids = df.select(column).toDF("id")
        parent_df = prefilter_if_large(
            snapshot.read(parent), snapshot.version(parent).size, referenced_ids, ["id"]
        )
        check_dfs.append(
            parent_df.select(
                *named_exprs(rule=f"'{rule}'", is_claim="false", high="id", low="0L")
            )
        )
    count_exprs = named_exprs(
        claims="count_if(is_claim)", parents="count_if(NOT is_claim)"
    )
    key_counts = union_all(check_dfs).groupBy("rule", "high", "low").agg(*count_exprs)
    violation_count = (
        when(col("rule").isin(*unique_keys), expr("int(claims > 1)"))
        .when(col("rule").isin(*foreign_keys), expr("int(parents = 0)"))
        .otherwise(col("claims"))
    )
    return (
        key_counts.groupBy("rule")
        .agg(F.sum(violation_count).alias("violations"))
        .filter("violations > 0")
    )


def enforce_constraints(transaction: Transaction, table: Table) -> None:
    """Raise `ConstraintViolation` if the rows the transaction wrote to the table violate a constraint."""
    if (written := transaction.written(table)).parts:
        written_df = written.read(transaction.spark, table)
        snapshot = transaction.warehouse.snapshot()
        if violation_counts := dict(violations(table, written_df, snapshot).collect()):
            raise ConstraintViolation(table, violation_counts)
