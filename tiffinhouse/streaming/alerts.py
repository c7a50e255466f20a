"""Detect unpaid and stalled orders. Each micro-batch recomputes affected orders, so late data can retract alerts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tiffinhouse.catalog import Table, src, stg
from tiffinhouse.catalog.table import TIMESTAMP_TYPE
from tiffinhouse.functions.json_fields import TEXT, parse_json_fields, unwrap_timestamp
from tiffinhouse.functions.sql import add_optimizer_barrier, named_exprs, union_all
from tiffinhouse.functions.times import period_index, time_literal
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.merge import replace_groups, read_candidate_rows
from tiffinhouse.sources.folder import Folder
from tiffinhouse.sources.increments import ORDERS
from tiffinhouse.staging import records
from tiffinhouse.storage.scratch import checkpoint
from tiffinhouse.storage.warehouse import Transaction, Warehouse
from tiffinhouse.streaming.backfill import backfill
from tiffinhouse.streaming.job import StreamJob

PAYMENT_WINDOW = "INTERVAL '30' MINUTE"
STALL_SECONDS = 2 * 3600
UNFINISHED_STATUSES = ("OPEN", "COOKING", "DELIVERING")
FINAL_STATUSES = ("CLOSED", "CANCELLED")

_STALL_INTERVAL = f"INTERVAL '{STALL_SECONDS}' SECOND"
_MATCH_COLUMNS = {
    "order_key": "string",
    "closed_ts": TIMESTAMP_TYPE,
    "event_id": "bigint",
    "event_ts": TIMESTAMP_TYPE,
}


def _define_order_table(
    name: str, columns: Mapping[str, str], key: tuple[str, ...], *nullable: str
) -> Table:
    """Define a table sorted by `order_key` for looking up the orders affected by a micro-batch."""
    return Table(
        "live", name, columns, key=key, nullable=nullable, sorted_by="order_key"
    )


# Each row is either an order closure (`closed_ts` is set) or a payment (`event_id` and `event_ts` are set).
CLOSINGS_AND_PAYMENTS = _define_order_table(
    "closings_and_payments", _MATCH_COLUMNS, (), "closed_ts", "event_id", "event_ts"
)

PAYMENT_MATCHES = _define_order_table(
    "payment_matches", _MATCH_COLUMNS, ("order_key", "event_id"), "event_id", "event_ts"
)

STATUS_HISTORY = _define_order_table(
    "status_history",
    {"order_key": "string", "status": "string", "dttm": TIMESTAMP_TYPE},
    (),
)

STALLED_ORDERS = _define_order_table(
    "stalled_orders",
    {
        "order_key": "string",
        "order_status": "string",
        "since_ts": TIMESTAMP_TYPE,
        "resumed_ts": TIMESTAMP_TYPE,
    },
    ("order_key", "order_status", "since_ts"),
    "resumed_ts",
)


def _append_and_get_history(
    transaction: Transaction, log_table: Table, new_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Append `new_df` to `log_table` and return its union with the existing rows for the orders in `keys_df`."""
    existing_df = lookup_join(
        read_candidate_rows(transaction, log_table, keys_df, ["order_key"]),
        keys_df,
        "order_key",
        "left_semi",
    )
    transaction.write(log_table, new_df)
    return existing_df.drop("_file").unionByName(new_df)


class PaymentMatch(StreamJob):
    """Matches closed orders to payments made within 30 minutes of closing, regardless of arrival order."""

    name = "payment_match"
    inputs = (stg.ORDER_DOCS, stg.BONUS_EVENTS)
    outputs = (CLOSINGS_AND_PAYMENTS, PAYMENT_MATCHES)

    def prepare(self, order_docs: DataFrame, events: DataFrame) -> DataFrame:
        """Union order closures and payments into a single stream."""
        closures_df = records.orders(order_docs).selectExpr(
            "object_id AS order_key",
            f"{records.first_status_time_sql('CLOSED')} AS closed_ts",
        )
        payments_df = parse_json_fields(
            events.filter(records.TRANSACTION_FILTER), "event_value", {"order_id": TEXT}
        ).selectExpr("doc.order_id AS order_key", "id AS event_id", "event_ts")
        return union_all(
            [
                add_optimizer_barrier(closures_df).filter("closed_ts IS NOT NULL"),
                payments_df.filter("order_key IS NOT NULL"),
            ]
        )

    def apply(self, transaction: Transaction, batch_df: DataFrame) -> None:
        """Recompute payment matches for the orders in the micro-batch."""
        affected_keys_df = checkpoint(batch_df.select("order_key").distinct())
        history_df = _append_and_get_history(
            transaction, CLOSINGS_AND_PAYMENTS, batch_df, affected_keys_df
        )
        closures_df = history_df.filter("closed_ts IS NOT NULL").select(
            "order_key", "closed_ts"
        )
        payments_df = history_df.filter("closed_ts IS NULL").selectExpr(
            "order_key AS paid_key", "event_id", "event_ts"
        )
        join_condition = expr(
            f"paid_key = order_key AND abs(event_ts - closed_ts) <= {PAYMENT_WINDOW}"
        )
        # An inner join lets Spark split skewed payment partitions; a left outer join from the orders would not.
        paid_df = checkpoint(
            payments_df.join(closures_df, join_condition).drop("paid_key")
        )
        unpaid_df = closures_df.join(
            paid_df.select(closures_df.columns).distinct(),
            closures_df.columns,
            "left_anti",
        )
        replace_groups(
            transaction,
            PAYMENT_MATCHES,
            affected_keys_df,
            union_all([paid_df, unpaid_df]),
        )

    def result(self) -> DataFrame:
        """Return one row per order-payment match, plus one with null payment columns per unmatched order."""
        return self.warehouse.read(PAYMENT_MATCHES)


def find_stalls(history_df: DataFrame, clock_sql: str) -> DataFrame:
    """Find unfinished statuses with no subsequent update for over two hours, as of the timestamp `clock_sql`.

    Only the last timestamp in a two-hour bucket can precede such a gap. Pre-aggregating each order by bucket
    keeps window partitions small, regardless of how many statuses an order has.
    """
    last_ts_by_status_sql = ", ".join(
        f"'{name}', max(dttm) FILTER (WHERE status = '{name}')"
        for name in UNFINISHED_STATUSES
    )
    buckets_df = history_df.groupBy(
        "order_key", *named_exprs(period=period_index("dttm", STALL_SECONDS))
    ).agg(
        *named_exprs(
            first_ts="min(dttm)",
            last_ts="max(dttm)",
            last_of=f"map({last_ts_by_status_sql})",
            finishes=f"bool_or(status IN {FINAL_STATUSES})",
        )
    )
    window_sql = "OVER (PARTITION BY order_key ORDER BY period)"
    windowed_df = buckets_df.selectExpr(
        "*",
        f"lead(first_ts) {window_sql} AS resumed_ts",
        f"bool_or(finishes) {window_sql} AS is_finished",
    )
    gaps_df = windowed_df.filter(
        f"NOT is_finished AND coalesce(resumed_ts, {clock_sql}) - last_ts > {_STALL_INTERVAL}"
    )
    candidates_df = gaps_df.selectExpr(
        "order_key",
        "explode(last_of) AS (order_status, since_ts)",
        "resumed_ts",
        "last_ts",
    )
    return candidates_df.filter("since_ts = last_ts").drop("last_ts")


class StalledOrders(StreamJob):
    """Raises an alert for each order that stays in an unfinished status for over two hours.

    The event-time clock is the maximum `update_ts` across all orders, so orders that stop updating are still detected.
    """

    name = "stalled_orders"
    inputs = (src.DOC_FEED,)
    outputs = (STATUS_HISTORY, STALLED_ORDERS)

    def prepare(self, versions_df: DataFrame) -> DataFrame:
        """Parse the statuses from each order version."""
        parsed_df = parse_json_fields(
            versions_df.filter(f"collection_name = '{ORDERS.name}'"),
            "document",
            records.STATUSES_FIELD,
        )
        status_sql = (
            f"struct(entry.status AS status, {unwrap_timestamp('entry.dttm')} AS dttm)"
        )
        return parsed_df.selectExpr(
            "object_id AS order_key",
            "update_ts",
            f"transform(doc.statuses, entry -> {status_sql}) AS statuses",
        )

    def apply(self, transaction: Transaction, batch_df: DataFrame) -> None:
        """Recompute stalls for orders that received a status or crossed the two-hour threshold since the last batch."""
        previous_clock_sql, clock_sql = self._advance_clock(transaction, batch_df)
        statuses_df = checkpoint(
            batch_df.selectExpr("order_key", "inline(statuses)").dropna().distinct()
        )
        timed_out_df = transaction.read(STATUS_HISTORY).filter(
            f"status IN {UNFINISHED_STATUSES} AND dttm < {clock_sql} - {_STALL_INTERVAL} "
            f"AND ({previous_clock_sql} IS NULL OR dttm >= {previous_clock_sql} - {_STALL_INTERVAL})"
        )
        affected_keys_df = checkpoint(
            statuses_df.unionByName(timed_out_df).select("order_key").distinct()
        )
        history_df = _append_and_get_history(
            transaction, STATUS_HISTORY, statuses_df, affected_keys_df
        )
        replace_groups(
            transaction,
            STALLED_ORDERS,
            affected_keys_df,
            find_stalls(history_df, clock_sql),
        )

    def _advance_clock(
        self, transaction: Transaction, batch_df: DataFrame
    ) -> tuple[str, str]:
        """Advance the event-time clock and return its previous and new values as SQL literals."""
        clock_key = f"stream.{self.name}.clock"
        previous_clock_sql = time_literal(self.warehouse.mark(clock_key))
        new_clock = batch_df.selectExpr(
            f"string(greatest(max(update_ts), {previous_clock_sql}))"
        ).first()[0]
        transaction.set_mark(clock_key, new_clock)
        return previous_clock_sql, time_literal(new_clock)

    def result(self) -> DataFrame:
        """Return one row per stall; `resumed_ts` is null for ongoing stalls."""
        return self.warehouse.read(STALLED_ORDERS)


def stream_order_payment_match(spark: SparkSession, folder: str) -> DataFrame:
    """Run `PaymentMatch` on the folder's orders and events, returning closed orders with any matching payments."""
    return backfill(PaymentMatch(Warehouse.scratch(spark)), Folder(spark, folder))


def stream_stalled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run `StalledOrders` on the folder's change feed, returning stalls over two hours with start and end times."""
    return backfill(StalledOrders(Warehouse.scratch(spark)), Folder(spark, folder))
