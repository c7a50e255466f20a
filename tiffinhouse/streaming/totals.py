"""Incrementally maintain payouts, settlements and hourly totals.

Each job tracks which version of a delivery, sale or event it has aggregated. A batch is converted to signed
deltas (the new version minus the one it replaces), which are added to the stored totals. The cost of a batch
therefore does not grow with the size of the affected groups.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import Table, cdm, dds, stg
from tiffinhouse.catalog.table import AMOUNT_TYPE, TIMESTAMP_TYPE, TOTAL_TYPE
from tiffinhouse.concurrency import run_concurrently
from tiffinhouse.detail import deliveries, orders
from tiffinhouse.detail.views import DetailViews
from tiffinhouse.functions.sql import named_exprs, sum_columns, union_all
from tiffinhouse.marts import payouts, settlement
from tiffinhouse.operators.constraints import (
    drop_rejected_rows,
    flag_invalid_rows,
    filter_valid_rows,
)
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.merge import (
    is_newer,
    replace_groups,
    read_candidate_rows,
    upsert,
)
from tiffinhouse.sources.folder import Folder
from tiffinhouse.staging import records
from tiffinhouse.storage.quarantine import REJECTION_COLUMN
from tiffinhouse.storage.scratch import checkpoint
from tiffinhouse.storage.warehouse import Tables, Transaction, Warehouse
from tiffinhouse.streaming.backfill import backfill
from tiffinhouse.streaming.job import StreamJob

_EXACT_DECIMAL_TYPE = "decimal(28,2)"


def _define_live_mart(
    mart: Table, key: tuple[str, ...], exact_types: Mapping[str, str]
) -> Table:
    """Define a live mart that also stores unrounded totals. Invalid rows are retained with a `rejection` reason."""
    mart_columns = {
        name: sql_type
        for name, sql_type in mart.columns.items()
        if name not in ("id", *mart.foreign_keys)
    }
    exact_fields = ", ".join(
        f"{name}: {sql_type}" for name, sql_type in exact_types.items()
    )
    columns = {
        **mart_columns,
        "exact": f"struct<{exact_fields}>",
        REJECTION_COLUMN: "string",
    }
    return Table("live", mart.name, columns, key=key, sorted_by=key[0])


LIVE_PAYOUTS = _define_live_mart(
    cdm.COURIER_PAYOUTS,
    ("courier_key", *payouts.MONTH),
    {
        **dict.fromkeys(payouts.CONTRIBUTIONS, "bigint"),
        "courier_order_sum": _EXACT_DECIMAL_TYPE,
    },
)

LIVE_SETTLEMENTS = _define_live_mart(
    cdm.SETTLEMENT_REPORT,
    cdm.SETTLEMENT_REPORT.key,
    {"orders_count": "bigint", **dict.fromkeys(records.LINE_SUMS, _EXACT_DECIMAL_TYPE)},
)

COUNTED_DELIVERIES = Table(
    "live",
    "counted_deliveries",
    {
        "delivery_key": "string",
        "seen_ts": TIMESTAMP_TYPE,
        "source_id": "bigint",
        "courier_key": "string",
        "delivery_ts": TIMESTAMP_TYPE,
        **dict.fromkeys(dds.DELIVERY_MEASURES, "int"),
    },
    key=("delivery_key",),
    sorted_by="delivery_key",
    nullable=("seen_ts", "courier_key", "delivery_ts", *dds.DELIVERY_MEASURES),
)

COUNTED_SALES = Table(
    "live",
    "counted_sales",
    {
        "order_key": "string",
        "restaurant_id": "bigint",
        "product_id": "string",
        "settlement_date": "date",
        "event_id": "bigint",
        "position": "int",
        **dict.fromkeys(records.LINE_SUMS, AMOUNT_TYPE),
    },
    key=("order_key", "restaurant_id", "product_id"),
    sorted_by="order_key",
)

COUNTED_EVENTS = Table(
    "live",
    "counted_events",
    {"event_ts": TIMESTAMP_TYPE, "digest": "binary"},
    key=("event_ts", "digest"),
    sorted_by="event_ts",
)

HOURLY_TOTALS = Table(
    "live",
    "hourly_bonus_totals",
    {
        "window_start": TIMESTAMP_TYPE,
        "transactions": "bigint",
        "line_count": "bigint",
        **dict.fromkeys(records.LINE_SUMS, TOTAL_TYPE),
    },
    key=("window_start",),
)


def _signed_versions(changes: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot upsert changes into new versions (`sign` 1) and the versions they replaced (`sign` -1)."""
    versions = changes.selectExpr(
        *passthrough_columns, "stack(2, 1, after, -1, before) AS (sign, version)"
    )
    return versions.filter("version IS NOT NULL").selectExpr(
        *passthrough_columns, "sign", "version.*"
    )


def _apply_mart_deltas(
    transaction: Transaction,
    table: Table,
    deltas: DataFrame,
    build_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """Add deltas to a live mart's exact totals and rebuild the affected rows, deleting those with no orders left."""
    key_columns = list(table.key)
    measures = [name for name in deltas.columns if name not in key_columns]
    transaction.lock(table)
    net_deltas = checkpoint(deltas.groupBy(*key_columns).agg(*sum_columns(*measures)))
    affected_keys = net_deltas.select(*key_columns)
    stored_totals = (
        read_candidate_rows(transaction, table, affected_keys, key_columns)
        .join(affected_keys, key_columns, "left_semi")
        .select(*key_columns, "exact.*")
    )
    totals = (
        union_all([stored_totals, net_deltas])
        .groupBy(*key_columns)
        .agg(*sum_columns(*measures))
        .filter("orders_count > 0")
    )
    exact_totals = totals.selectExpr(
        *key_columns,
        f"CAST(struct({', '.join(measures)}) AS {table.columns['exact']}) AS exact",
    )
    replace_groups(
        transaction,
        table,
        affected_keys,
        build_rows(exact_totals.select("*", "exact.*")),
    )


class LivePayouts(StreamJob):
    """Maintains monthly courier payouts. A correction fully retracts the delivery's previous contribution."""

    name = "courier_payouts"
    inputs = (stg.DELIVERY_DOCS,)
    outputs = (COUNTED_DELIVERIES, LIVE_PAYOUTS)

    def __init__(self, warehouse: Warehouse, staging: Tables | None = None) -> None:
        """Snapshot the couriers from `staging`, defaulting to the warehouse's staging layer."""
        super().__init__(warehouse)
        self._couriers = checkpoint(DetailViews(staging or warehouse).couriers)

    def prepare(self, docs: DataFrame) -> DataFrame:
        """Parse delivery documents into typed columns."""
        return records.deliveries(docs).select(*COUNTED_DELIVERIES.columns)

    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        """Update payouts with each delivery's latest version, retracting the version it replaces."""
        latest_versions = deliveries.get_latest_delivery_versions(batch)
        changes = upsert(
            transaction,
            COUNTED_DELIVERIES,
            latest_versions,
            only_if=is_newer(*deliveries.VERSION_ORDER),
        )
        facts = filter_valid_rows(dds.FCT_DELIVERY, _signed_versions(changes))
        deltas = facts.filter(
            "courier_key IS NOT NULL AND delivery_ts IS NOT NULL"
        ).select(
            "courier_key",
            *named_exprs(**payouts.MONTH),
            *named_exprs(
                **{
                    name: f"bigint(sign) * {expr}"
                    for name, expr in payouts.CONTRIBUTIONS.items()
                }
            ),
        )
        _apply_mart_deltas(transaction, LIVE_PAYOUTS, deltas, self._pay_out)

    def _pay_out(self, totals: DataFrame) -> DataFrame:
        enriched_totals = lookup_join(totals, self._couriers, "courier_key")
        return flag_invalid_rows(
            cdm.COURIER_PAYOUTS,
            payouts.pay_out(enriched_totals, "courier_key", "courier_name", "exact"),
        )

    def result(self) -> DataFrame:
        """Return the payouts that pass validation."""
        return drop_rejected_rows(self.warehouse.read(LIVE_PAYOUTS)).drop("exact")


class LiveSettlements(StreamJob):
    """Maintains daily restaurant settlements. A settlement is excluded from the result while its reward is negative."""

    name = "settlement_report"
    inputs = (stg.BONUS_EVENTS,)
    outputs = (COUNTED_SALES, LIVE_SETTLEMENTS)

    def __init__(self, warehouse: Warehouse, staging: Tables | None = None) -> None:
        """Snapshot orders, products and restaurants from `staging`, defaulting to the warehouse's staging layer."""
        super().__init__(warehouse)
        dimensions = DetailViews(staging or warehouse)
        snapshot_tasks = (
            lambda: checkpoint(
                dimensions.closed_orders.selectExpr(
                    "order_key", "order_date AS settlement_date"
                )
            ),
            lambda: checkpoint(dimensions.product_keys),
            lambda: checkpoint(dimensions.restaurants),
        )
        self._closed_orders, self._product_keys, self._restaurants = run_concurrently(
            warehouse.spark, snapshot_tasks
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        """Explode events into payment lines and keep the valid ones."""
        return filter_valid_rows(
            dds.FCT_PRODUCT_SALES, orders.to_sale_lines(records.lines(events))
        ).drop("count", "price")

    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        """Update settlements with each sale's latest line, counting an order once per restaurant, on its first sale."""
        transaction.lock(COUNTED_SALES)
        existing_sales = read_candidate_rows(
            transaction, COUNTED_SALES, batch, ["order_key"]
        )
        closed_order_lines = lookup_join(
            batch, self._closed_orders, "order_key", "inner"
        )
        sales = orders.get_latest_sales_by_natural_key(
            closed_order_lines, self._product_keys
        )
        changes = upsert(
            transaction,
            COUNTED_SALES,
            sales,
            only_if=is_newer(*orders.LINE_VERSION_ORDER),
        )

        join_keys = ["order_key", "restaurant_id"]
        order_deltas = (
            _signed_versions(changes, *join_keys)
            .groupBy(*join_keys, "settlement_date")
            .agg(
                *named_exprs(
                    **{name: f"sum(sign * {name})" for name in records.LINE_SUMS}
                )
            )
        )
        counted_orders = existing_sales.selectExpr(
            *join_keys, "true AS was_counted"
        ).distinct()
        deltas = order_deltas.join(counted_orders, join_keys, "left").selectExpr(
            "settlement_date",
            "string(restaurant_id) AS restaurant_id",
            "IF(was_counted, 0, 1) AS orders_count",
            *records.LINE_SUMS,
        )
        _apply_mart_deltas(transaction, LIVE_SETTLEMENTS, deltas, self._settle)

    def _settle(self, totals: DataFrame) -> DataFrame:
        typed_totals = totals.selectExpr(
            "* EXCEPT (restaurant_id)", "bigint(restaurant_id) AS restaurant_id"
        )
        return flag_invalid_rows(
            cdm.SETTLEMENT_REPORT,
            settlement.settle(typed_totals, self._restaurants, "exact"),
        )

    def result(self) -> DataFrame:
        """Return the settlements that pass validation."""
        return drop_rejected_rows(self.warehouse.read(LIVE_SETTLEMENTS)).drop("exact")


class HourlyBonusTotals(StreamJob):
    """Aggregates payments by event-time hour. Events resent under a new ID are deduplicated by timestamp and payload."""

    name = "hourly_bonus_totals"
    inputs = (stg.BONUS_EVENTS,)
    outputs = (COUNTED_EVENTS, HOURLY_TOTALS)

    def prepare(self, events: DataFrame) -> DataFrame:
        """Sum each transaction's lines and replace its payload with a SHA-256 digest."""
        return records.with_line_totals(records.transactions(events)).selectExpr(
            "event_ts",
            "unhex(sha2(event_value, 256)) AS digest",
            "line_count",
            *records.LINE_SUMS,
        )

    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        """Deduplicate the batch against processed events and add the new ones to the hourly totals."""
        key_columns = list(COUNTED_EVENTS.key)
        transaction.lock(COUNTED_EVENTS)
        processed_events = read_candidate_rows(
            transaction, COUNTED_EVENTS, batch, key_columns
        )
        new_events = checkpoint(
            batch.distinct()
            .join(processed_events, key_columns, "left")
            .filter("_file IS NULL")
        )
        transaction.write(COUNTED_EVENTS, new_events)
        hour_expr = f"timestampadd(HOUR, hour(event_ts), CAST(date(event_ts) AS {TIMESTAMP_TYPE}))"
        hourly_deltas = new_events.groupBy(*named_exprs(window_start=hour_expr)).agg(
            *named_exprs(transactions="count(*)"),
            *sum_columns("line_count", *records.LINE_SUMS),
        )
        assignments = {
            name: f"stored.{name} + incoming.{name}" for name in hourly_deltas.columns
        }
        upsert(transaction, HOURLY_TOTALS, hourly_deltas, assign=assignments)

    def result(self) -> DataFrame:
        """Return one row for each hour with at least one transaction."""
        return self.warehouse.read(HOURLY_TOTALS)


def stream_courier_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Run `LivePayouts` over the folder's deliveries in micro-batches; the result matches the batch mart."""
    tables = Folder(spark, folder)
    return backfill(LivePayouts(Warehouse.scratch(spark), tables), tables)


def stream_settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run `LiveSettlements` over the folder's events in micro-batches; the result matches the batch mart."""
    tables = Folder(spark, folder)
    return backfill(LiveSettlements(Warehouse.scratch(spark), tables), tables)


def stream_hourly_bonus_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Run `HourlyBonusTotals` over the folder's events and return hourly payment and bonus totals, excluding duplicates."""
    return backfill(HourlyBonusTotals(Warehouse.scratch(spark)), Folder(spark, folder))
