"""Run full loads and reloads from staging, reusing parsed records so that no document is parsed twice."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tiffinhouse.catalog import Table
from tiffinhouse.detail.load import LoadInputs, Load, Loader, RecordSource
from tiffinhouse.functions.sql import union_all
from tiffinhouse.operators.joins import (
    MAX_BROADCAST_KEYS,
    is_large_table,
    lookup_join,
    split_by_keys,
)
from tiffinhouse.storage.scratch import spill
from tiffinhouse.storage.warehouse import Snapshot, Tables, Transaction, Warehouse


class FullLoader(Loader):
    """Loads tables from all parsed records, caching them in the shared scratch directory for later runs."""

    def __init__(
        self,
        warehouse: Warehouse,
        parse: Callable[[RecordSource], DataFrame],
        listed: Table | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._parse = parse
        self._listed = listed
        self._records: dict[RecordSource, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = defaultdict(threading.Lock)

    @classmethod
    def of(cls, warehouse: Warehouse, staging: Tables) -> FullLoader:
        """Create a loader for an initial run over `staging`."""
        return cls(warehouse, lambda source: spill(source.read(staging)))

    def after(
        self, staging_changes: Mapping[Table, DataFrame], listed: Table | None = None
    ) -> FullLoader:
        """Create a loader for the next run over the current snapshot of the warehouse's staging layer.

        Args:
            staging_changes: The `upsert` change set for each staging table written since this loader's run.
            listed: The table whose change set should also include unchanged rows.
        """
        staging = self._warehouse.snapshot()

        def parse(source: RecordSource) -> DataFrame:
            cached_records = self.records(source)
            return (
                _refresh_records(
                    cached_records, source, staging, staging_changes[source.table]
                )
                if source.table in staging_changes
                else cached_records
            )

        return FullLoader(self._warehouse, parse, listed)

    def records(self, source: RecordSource) -> DataFrame:
        """Return the source's records, parsing and caching them on first access."""
        with self._locks[source.name]:
            if source not in self._records:
                self._records[source] = self._parse(source)
            return self._records[source]

    def prepare(self, load: Load) -> None:
        """Parse the load's records."""
        if load.source:
            self.records(load.source)

    def fill(self, transaction: Transaction, load: Load) -> DataFrame:
        """Run a full load of the table and return the change set."""
        inputs = LoadInputs(
            self._warehouse,
            given={load.source: self.records(load.source)} if load.source else {},
        )
        return load.run(transaction, inputs, list_unchanged=load.table is self._listed)


def _refresh_records(
    cached_records: DataFrame,
    source: RecordSource,
    staging: Snapshot,
    changes: DataFrame,
) -> DataFrame:
    """Refresh `cached_records` by reparsing only the upserted staging documents."""
    id_column = source.id_column
    docs = staging.read(source.table)
    unaffected_parts = []
    upserted_ids = spill(changes.filter("after IS NOT NULL").select("id"))
    if (
        is_large_table(staging.version(source.table).size)
        and upserted_ids.count() <= MAX_BROADCAST_KEYS
    ):
        docs, _ = split_by_keys(docs, upserted_ids, ["id"])
        cached_records, *unaffected_parts = split_by_keys(
            cached_records, upserted_ids.toDF(id_column), [id_column]
        )
    # Repartition to avoid skew: new documents are clustered in a few files, whose tasks would do most of the parsing.
    reparsed_records = spill(
        source.parse(
            lookup_join(docs, upserted_ids, "id", "left_semi").repartition("id")
        )
    )
    return union_all(
        [
            reparsed_records,
            lookup_join(
                cached_records, upserted_ids.toDF(id_column), id_column, "left_anti"
            ),
            *unaffected_parts,
        ]
    )
