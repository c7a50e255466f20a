"""Shared steps for dimension, fact and mart loads: validate, quarantine, deduplicate and upsert."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from tiffinhouse.catalog import Table
from tiffinhouse.concurrency import run_concurrently
from tiffinhouse.operators.changes import SnapshotDiff
from tiffinhouse.operators.constraints import (
    drop_rejected_rows,
    row_rules,
    flag_invalid_rows,
)
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.merge import replace_groups, upsert
from tiffinhouse.operators.ranking import keep_max_per_key
from tiffinhouse.storage.quarantine import get_quarantine_table, get_rejected_rows
from tiffinhouse.storage.scratch import checkpoint
from tiffinhouse.storage.warehouse import Tables, Transaction


@dataclass(frozen=True)
class RecordSource:
    """A source of parsed records: a staging table, its parser and the output column holding the staging id."""

    name: str
    table: Table
    parse: Callable[[DataFrame], DataFrame]
    id_column: str = "source_id"

    def read(self, tables: Tables) -> DataFrame:
        """Read and parse the staging table."""
        return self.parse(tables.read(self.table))


class Lookup(NamedTuple):
    """A lookup that joins the SQL expression `key` on `table` to `record_key` on the source records.

    The result depends only on the lookup table's id and `columns`.
    """

    table: Table
    key: str
    record_key: str
    columns: tuple[str, ...]


class IncrementalScope(NamedTuple):
    """The subset of a load affected by upstream changes.

    Attributes:
        rows: Input subsets sufficient to build all candidate rows for every key they touch.
        origins: Single-column DataFrame with the origins of the candidates whose validation result may have changed.
    """

    rows: Mapping[Table | RecordSource, DataFrame]
    origins: DataFrame


@dataclass(frozen=True)
class Load:
    """The load definition for one target table.

    Attributes:
        candidates: Builds all candidate rows, including invalid and superseded ones.
        source: The staging source of the candidates, or None for a mart.
        newest: Deduplication ordering columns; the valid candidate with the greatest values is kept per key.
        id_order: Sort order for assigning surrogate keys to new rows. Defaults to the table key.
        reads: Upstream tables to load first, in addition to those referenced by foreign keys.
        origin: SQL expression identifying a candidate's source, used to track it in quarantine.
        lookups: All dependencies of a record's candidates other than the record itself.
        rivals: The column that groups records whose candidates may share a key.
        repeated: Selects the records that are reinserted on every load because their null key never matches.
        reach: For a mart, finds the groups affected by changes in the detail layer.
    """

    table: Table
    candidates: Callable[[LoadInputs], DataFrame]
    source: RecordSource | None = None
    newest: tuple[str, ...] = ()
    id_order: tuple[str, ...] = ()
    reads: tuple[Table, ...] = ()
    origin: str = "source_id"
    lookups: tuple[Lookup, ...] = ()
    rivals: str | None = None
    repeated: Callable[[DataFrame], DataFrame] | None = None
    reach: Callable[[SnapshotDiff], IncrementalScope] | None = None

    @property
    def needs(self) -> set[Table]:
        """The upstream tables that must be loaded first."""
        return {*self.reads, *self.table.foreign_keys.values()}

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate valid candidates to one row per key."""
        key_columns = self.table.key
        if set(self.table.columns) == {"id", *key_columns}:
            return df.select(*key_columns).distinct()
        if not self.newest:
            return df
        if not (
            nullable_keys := [
                name for name in key_columns if name in self.table.nullable
            ]
        ):
            return keep_max_per_key(df, key_columns, self.newest)
        # Null keys never match, so put each null-key record in its own group.
        has_null_key = " OR ".join(f"{name} IS NULL" for name in nullable_keys)
        tagged_df = df.selectExpr(
            "*", f"IF({has_null_key}, source_id, NULL) AS _keyless"
        )
        return keep_max_per_key(
            tagged_df, [*key_columns, "_keyless"], self.newest
        ).drop("_keyless")

    def store(
        self, transaction: Transaction, df: DataFrame, list_unchanged: bool = True
    ) -> DataFrame:
        """Deduplicate and upsert valid candidates, and return the change set."""
        required_columns = [
            name
            for name in df.columns
            if name in self.table.columns or name in self.newest
        ]
        deduped_df = self.winners(df.select(*required_columns))
        return upsert(
            transaction,
            self.table,
            deduped_df,
            id_order=self.id_order,
            list_unchanged=list_unchanged,
        )

    def set_aside(
        self,
        transaction: Transaction,
        flagged_df: DataFrame,
        origins: DataFrame | None = None,
    ) -> None:
        """Overwrite the quarantine table with the rejected rows, replacing only the rows for `origins` if given."""
        quarantine = get_quarantine_table(self.table)
        rejected_df = get_rejected_rows(flagged_df, self.origin)
        if origins is None:
            transaction.overwrite(quarantine, rejected_df)
        else:
            groups = (
                origins.toDF("origin").selectExpr("string(origin) AS origin").distinct()
            )
            replace_groups(
                transaction,
                quarantine,
                groups,
                lookup_join(rejected_df, groups, "origin", "left_semi"),
            )

    def run(
        self,
        transaction: Transaction,
        inputs: LoadInputs,
        origins: DataFrame | None = None,
        list_unchanged: bool = True,
    ) -> DataFrame:
        """Load the table, quarantine candidates that fail validation, and return the change set.

        If the inputs are limited to an `IncrementalScope`, pass its `origins`.
        """
        candidates = self.candidates(inputs)
        if not row_rules(self.table, candidates.columns):
            return self.store(transaction, candidates, list_unchanged)
        flagged_df = checkpoint(flag_invalid_rows(self.table, candidates))
        tasks = [
            partial(
                self.store, transaction, drop_rejected_rows(flagged_df), list_unchanged
            ),
            partial(self.set_aside, transaction, flagged_df, origins),
        ]
        return run_concurrently(transaction.spark, tasks)[0]


class Loader(Protocol):
    """A strategy for executing loads."""

    def prepare(self, load: Load) -> None:
        """Run any setup that does not depend on the load's upstream tables."""

    def fill(self, transaction: Transaction, load: Load) -> DataFrame | None:
        """Write the load's rows and return the row-level change set, if available."""


class LoadInputs(Loader):
    """The inputs for all loads in one run. JSON shared by multiple loads is parsed only once."""

    def __init__(
        self,
        tables: Tables,
        loads: Sequence[Load] = (),
        staging: Tables | None = None,
        given: Mapping[Table | RecordSource, DataFrame] | None = None,
    ) -> None:
        """Read from `tables`, using `staging` for staged records if provided. Entries in `given` override both."""
        self._tables = tables
        self._staging = staging or tables
        self._readers = Counter(load.source for load in loads if load.source)
        self._locks = {source: threading.Lock() for source in self._readers}
        self._rows = dict(given or {})

    def read(self, table: Table) -> DataFrame:
        """Return the table's current contents, or its override if one was provided."""
        return self._rows[table] if table in self._rows else self._tables.read(table)

    def records(self, source: RecordSource) -> DataFrame:
        """Return the source's parsed records, checkpointing them if multiple loads share the source."""
        if self._readers[source] > 1:
            with self._locks[source]:
                if source not in self._rows:
                    self._rows[source] = checkpoint(source.read(self._staging))
        return (
            self._rows[source] if source in self._rows else source.read(self._staging)
        )

    def fill(self, transaction: Transaction, load: Load) -> DataFrame:
        """Run a full load from these inputs and return the change set, including unchanged rows."""
        return load.run(transaction, self)
