"""Detect changes between two warehouse snapshots and look up the stored rows they may affect."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tiffinhouse.catalog import Table
from tiffinhouse.functions.sql import named_exprs, union_all, with_barrier_column
from tiffinhouse.operators.joins import lookup_join, prefilter_if_large
from tiffinhouse.storage.versions import read_files
from tiffinhouse.storage.warehouse import Snapshot


@dataclass(frozen=True)
class SnapshotDiff:
    """Diff between an earlier snapshot and the current one. Only added and removed files are compared."""

    before: Snapshot
    now: Snapshot

    def affect(self, table: Table) -> bool:
        """Return whether the table was written to between the snapshots."""
        return self.before.pointers.get(table.full_name) != self.now.pointers.get(
            table.full_name
        )

    def rewritten(self, table: Table) -> tuple[DataFrame, DataFrame]:
        """Return the rows of removed files and the rows of added files. Rows copied unchanged appear in both."""
        spark = self.now.warehouse.spark
        old = self.before.version(table)
        new = self.now.version(table)
        removed_df = (
            old.folders_not_in(new)
            .read(spark, table)
            .union(read_files(spark, table, new.replaced_since(old)))
        )
        return removed_df, new.folders_not_in(old).read(spark, table)

    def rows(self, table: Table, *columns: str) -> DataFrame:
        """Return the symmetric difference of the old and new rows, projected to `columns`.

        The columns must uniquely identify a row.
        """
        combined_df = union_all(df.select(*columns) for df in self.rewritten(table))
        return (
            combined_df.groupBy(*columns)
            .agg(*named_exprs(_sides="count(*)"))
            .filter("_sides = 1")
            .drop("_sides")
        )

    def near(self, table: Table, key_expr: str, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the current rows whose SQL `key_expr` is in the single-column `keys_df`."""
        return self._keyed_near(table, key_expr, keys_df).drop("_key")

    def matching(self, table: Table, key_expr: str, keys_df: DataFrame) -> DataFrame:
        """Return exactly the current rows whose SQL `key_expr` is in the single-column `keys_df`."""
        candidates = self._keyed_near(table, key_expr, keys_df)
        return lookup_join(
            candidates, keys_df.toDF("_key").distinct(), "_key", "left_semi"
        ).drop("_key")

    def _keyed_near(self, table: Table, key_expr: str, keys_df: DataFrame) -> DataFrame:
        df = self.now.read(table)
        # Range filters on a computed key cannot be pushed down, and Spark would inline the expression for every bound.
        keyed_df = (
            df.selectExpr("*", f"{key_expr} AS _key")
            if key_expr in table.columns
            else with_barrier_column(df, "_key", key_expr)
        )
        return prefilter_if_large(
            keyed_df, self.now.version(table).size, keys_df.toDF("_key"), ["_key"]
        )
