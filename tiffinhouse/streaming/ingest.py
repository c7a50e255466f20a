"""Streaming ingestion for the three sources. Duplicate or out-of-order rows do not affect the final tables."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import Table, src, stg
from tiffinhouse.catalog.table import TIMESTAMP_TYPE
from tiffinhouse.functions.sql import named_exprs
from tiffinhouse.operators.constraints import drop_rejected_rows, flag_invalid_rows
from tiffinhouse.operators.merge import is_newer, upsert
from tiffinhouse.operators.ranking import keep_max_per_key
from tiffinhouse.sources.api_pages import page_records, with_problems, with_record_keys
from tiffinhouse.sources.folder import Folder
from tiffinhouse.staging.bonus_system import READ_ORDER, frozen_up_to
from tiffinhouse.staging.order_system import newest_versions, screen_versions
from tiffinhouse.storage.quarantine import REJECTION_COLUMN, append_rejects
from tiffinhouse.storage.scratch import checkpoint
from tiffinhouse.storage.warehouse import Transaction, Warehouse
from tiffinhouse.streaming.backfill import backfill
from tiffinhouse.streaming.job import StreamJob

DOCUMENTS = Table(
    "live",
    "documents",
    {
        "collection_name": "string",
        "object_id": "string",
        "object_value": "string",
        "update_ts": TIMESTAMP_TYPE,
        "first_update_ts": TIMESTAMP_TYPE,
        "document": "string",
    },
    key=("object_id", "collection_name"),
    sorted_by="object_id",
)

# The digest identifies a record. Sort by the record key first because, unlike the digest, it correlates with time.
API_RECORDS = Table(
    "live",
    "api_records",
    {
        "sort_key": "string",
        "digest": "binary",
        "resource": "string",
        "record_key": "string",
        "data": "string",
        "first": f"struct<fetched_at: {TIMESTAMP_TYPE}, run_id: bigint, page_offset: bigint, position: int>",
        "last_seen": TIMESTAMP_TYPE,
    },
    key=("sort_key", "digest", "resource"),
    nullable=("record_key",),
    sorted_by="sort_key",
)


class OutboxIngest(StreamJob):
    """Upserts outbox reads into the staged events.

    Events staged at or below the cursor when the job first started are never updated. For all other events, the
    latest read is kept, and its timestamp is stored in `stream_read_ts` for comparison with later arrivals.
    """

    name = "outbox_ingest"
    inputs = (src.OUTBOX_FEED,)
    outputs = (stg.BONUS_EVENTS,)

    def prepare(self, outbox_reads: DataFrame) -> DataFrame:
        """Flag incomplete outbox reads."""
        return flag_invalid_rows(stg.BONUS_EVENTS, outbox_reads)

    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        """Upsert the latest read of each event, replacing a stored row only if it is older and not frozen."""
        cutoff_key = f"stream.{self.name}.frozen_up_to"
        if (cutoff_id := self.warehouse.mark(cutoff_key)) is None:
            cutoff_id = frozen_up_to(transaction)
            transaction.set_mark(cutoff_key, cutoff_id)
        append_rejects(transaction, stg.BONUS_EVENTS, batch)
        latest_reads = keep_max_per_key(
            drop_rejected_rows(batch), ["id"], READ_ORDER
        ).withColumnRenamed("read_ts", "stream_read_ts")
        newer_condition = is_newer("stream_read_ts", *READ_ORDER[1:])
        update_condition = f"IF(stored.stream_read_ts IS NULL, stored.id > {cutoff_id}, {newer_condition})"
        upsert(
            transaction,
            stg.BONUS_EVENTS,
            latest_reads,
            only_if=update_condition,
            list_unchanged=False,
        )

    def result(self) -> DataFrame:
        """Return the staged events without lineage columns."""
        return self.warehouse.read(stg.BONUS_EVENTS).drop(*stg.BONUS_EVENTS.lineage)


class DocumentUpsert(StreamJob):
    """Upserts the latest version of each order-system document. The raw exported text is stored as a tiebreaker."""

    name = "document_upsert"
    inputs = (src.DOC_FEED,)
    outputs = (DOCUMENTS,)

    def prepare(self, versions: DataFrame) -> DataFrame:
        """Flag versions with a missing timestamp or invalid JSON."""
        return screen_versions(versions)

    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        """Upsert newer versions; an older version can only move `first_update_ts` earlier."""
        latest_versions = checkpoint(newest_versions(drop_rejected_rows(batch)))
        append_rejects(
            transaction,
            DOCUMENTS,
            batch.unionByName(latest_versions.select(batch.columns)),
        )
        newer_condition = is_newer("update_ts", "document")
        assignments = {
            name: f"IF({newer_condition}, incoming.{name}, stored.{name})"
            for name in ("update_ts", "document", "object_value")
        }
        assignments["first_update_ts"] = (
            "least(incoming.first_update_ts, stored.first_update_ts)"
        )
        upsert(
            transaction,
            DOCUMENTS,
            drop_rejected_rows(latest_versions),
            assign=assignments,
            list_unchanged=False,
        )

    def result(self) -> DataFrame:
        """Return one row per collection and object ID."""
        return self.warehouse.read(DOCUMENTS).drop("document")


class PageIngest(StreamJob):
    """Ingests and deduplicates courier API records. Valid pages are loaded regardless of their run's outcome."""

    name = "page_ingest"
    inputs = (src.API_PAGES,)
    outputs = (API_RECORDS,)

    def prepare(self, pages: DataFrame) -> DataFrame:
        """Flag failed and malformed pages; empty pages are valid."""
        return with_problems(pages).selectExpr(
            *pages.columns, f"nullif(problem, 'end') AS {REJECTION_COLUMN}"
        )

    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        """Upsert each record, updating its first occurrence and last-seen timestamp."""
        append_rejects(transaction, API_RECORDS, batch)
        agg_exprs = named_exprs(
            first="min(struct(fetched_at, run_id, page_offset, position))",
            last_seen="max(fetched_at)",
        )
        records = with_record_keys(
            page_records(drop_rejected_rows(batch))
            .groupBy("resource", "data")
            .agg(*agg_exprs)
        )
        keyed_records = records.selectExpr(
            "*",
            "left(nvl(record_key, ''), 32) AS sort_key",
            "unhex(sha2(data, 256)) AS digest",
        )
        assignments = {
            "first": "least(incoming.first, stored.first)",
            "last_seen": "greatest(incoming.last_seen, stored.last_seen)",
        }
        upsert(
            transaction,
            API_RECORDS,
            keyed_records,
            assign=assignments,
            keep=["record_key", "data"],
            list_unchanged=False,
        )

    def result(self) -> DataFrame:
        """Return one row per record, with the run, page offset and position of its first occurrence."""
        return self.warehouse.read(API_RECORDS).selectExpr(
            "resource",
            "first.run_id",
            "first.page_offset",
            "first.position",
            "record_key",
            "data",
            "first.fetched_at AS first_seen",
            "last_seen",
        )


def stream_outbox_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run `OutboxIngest` over the folder's outbox reads and return the same staged events as the batch load."""
    tables = Folder(spark, folder)
    return backfill(OutboxIngest(tables.as_warehouse()), tables)


def stream_document_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Run `DocumentUpsert` over the folder's change feed and return the latest documents, regardless of arrival order."""
    return backfill(DocumentUpsert(Warehouse.scratch(spark)), Folder(spark, folder))


def stream_api_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run `PageIngest` over the folder's pages and return distinct courier API records with first/last-seen times."""
    return backfill(PageIngest(Warehouse.scratch(spark)), Folder(spark, folder))
