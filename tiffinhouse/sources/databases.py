"""Parallel, incremental readers for the live bonus database and order document store.

`LiveSources` exposes the same tables as an export folder, so every staging load can run against either. The
PostgreSQL JDBC driver and the MongoDB Spark connector must be on the cluster's classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import Table, src
from tiffinhouse.catalog.table import NOW, TIMESTAMP_TYPE
from tiffinhouse.functions.sql import union_all
from tiffinhouse.sources.api_pages import read_new_pages
from tiffinhouse.sources.folder import Folder
from tiffinhouse.sources.increments import (
    ACCOUNTS_WORKFLOW,
    COLLECTIONS,
    EVENTS_WORKFLOW,
    RANKS_WORKFLOW,
    rows_after_id,
    versions_after,
)
from tiffinhouse.storage.state import INITIAL_ID_CURSOR, Cursors
from tiffinhouse.storage.warehouse import Tables

_ID_WORKFLOWS = {
    src.BONUS_RANKS: RANKS_WORKFLOW,
    src.BONUS_USERS: ACCOUNTS_WORKFLOW,
    src.OUTBOX_FEED: EVENTS_WORKFLOW,
}
_MIN_ID_CURSOR = -(2**63)
_SOURCE_TABLE_NAMES = {
    src.BONUS_RANKS: "ranks",
    src.BONUS_USERS: "users",
    src.OUTBOX_FEED: "outbox",
}


@dataclass(frozen=True)
class BonusDatabase:
    """JDBC reader for the bonus system's relational database.

    Attributes:
        options: Spark JDBC reader options, such as `url`, `user` and `password`.
        connections: Maximum number of connections per read.
        ids_per_connection: Size of the id range required for each additional connection.
    """

    options: Mapping[str, str] = field(repr=False)
    connections: int = 16
    ids_per_connection: int = 500_000
    format: str = "jdbc"

    def read(
        self, spark: SparkSession, table: Table, after_id: int = INITIAL_ID_CURSOR
    ) -> DataFrame:
        """Read rows with an id greater than `after_id`, partitioning only the unread id range."""
        table_name = _SOURCE_TABLE_NAMES[table]
        bounds_query = f"SELECT min(id) AS low, max(id) AS high FROM {table_name} WHERE id > {after_id}"
        min_id, max_id = self._load(spark, query=bounds_query).first()
        if min_id is None:
            min_id = max_id = after_id
        num_partitions = min(
            self.connections, (max_id - min_id) // self.ids_per_connection + 1
        )
        df = self._load(
            spark,
            dbtable=table_name,
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id + 1,
            numPartitions=num_partitions,
        )
        # The upper bound keeps a retried task from picking up rows that the first attempt did not see.
        bounded = (
            rows_after_id(df, after_id)
            .filter(f"id <= {max_id}")
            .selectExpr("*", f"{NOW} AS read_ts")
        )
        return bounded.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in table.columns.items()
            )
        )

    def _load(self, spark: SparkSession, **options: str | int) -> DataFrame:
        defaults = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
        return (
            spark.read.format(self.format)
            .options(**{**defaults, **self.options, **options})
            .load()
        )


@dataclass(frozen=True)
class DocumentStore:
    """MongoDB reader for the order system's document store.

    Attributes:
        options: MongoDB connector options, such as `connection.uri` and `database`.
    """

    options: Mapping[str, str] = field(repr=False)
    format: str = "mongodb"

    def read(self, spark: SparkSession, collection: str, after_time: str) -> DataFrame:
        """Read documents updated after `after_time` (UTC) as JSON strings, using the feed schema."""
        since = f'{{"$date": "{after_time.replace(" ", "T")}Z"}}'
        pipeline = (
            f'[{{"$match": {{"update_ts": {{"$gt": {since}}}}}}}, '
            '{"$project": {"update_ts": 1, "document": "$$ROOT"}}]'
        )
        options = {
            "collection": collection,
            "aggregation.pipeline": pipeline,
            "outputExtendedJson": "false",
        }
        reader = spark.read.format(self.format).schema(
            "_id string, update_ts timestamp, document string"
        )
        return (
            reader.options(**self.options, **options)
            .load()
            .selectExpr(
                "_id AS object_id",
                f"'{collection}' AS collection_name",
                "timestampadd(MICROSECOND, unix_micros(update_ts), TIMESTAMP_NTZ'1970-01-01') AS update_ts",
                "document",
            )
        )


@dataclass(frozen=True)
class LiveSources:
    """Reader for the three live source systems that resumes from the given cursors and skips processed page files."""

    spark: SparkSession
    cursors: Cursors
    bonus_database: BonusDatabase
    document_store: DocumentStore
    page_folder: str
    finished_files: DataFrame

    def read(self, table: Table) -> DataFrame:
        """Read new rows from a source table. The outbox is read in full because ids may commit out of order."""
        if table is src.API_PAGES:
            return read_new_pages(self.spark, self.page_folder, self.finished_files)
        if table is src.DOC_FEED:
            return union_all(
                self.document_store.read(
                    self.spark, coll.name, self.cursors.time(coll.workflow)
                )
                for coll in COLLECTIONS
            )
        after_id = (
            _MIN_ID_CURSOR
            if table is src.OUTBOX_FEED
            else self.cursors.id(_ID_WORKFLOWS[table])
        )
        return self.bonus_database.read(self.spark, table, after_id)


def extract(sources: Tables, cursors: Cursors) -> DataFrame:
    """Extract rows after the cursors from all six tables and collections into one DataFrame of JSON payloads.

    The six reads are branches of one query plan, so their tasks run concurrently.
    """
    extracts = [
        rows_after_id(sources.read(table), cursors.id(workflow)).selectExpr(
            "'bonus_system' AS source_system",
            f"'{_SOURCE_TABLE_NAMES[table]}' AS source_name",
            "string(id) AS record_key",
            "id AS cursor_id",
            f"CAST(NULL AS {TIMESTAMP_TYPE}) AS cursor_ts",
            """to_json(struct(*), map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))
               AS payload""",
        )
        for table, workflow in _ID_WORKFLOWS.items()
    ]
    feed = sources.read(src.DOC_FEED)
    extracts += [
        versions_after(feed, coll, cursors.time(coll.workflow)).selectExpr(
            "'order_system' AS source_system",
            "collection_name AS source_name",
            "object_id AS record_key",
            "update_ts AS cursor_ts",
            "document AS payload",
        )
        for coll in COLLECTIONS
    ]
    return union_all(extracts)


def source_database_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the rows after each cursor from exports of the bonus database and the order document store."""
    tables = Folder(spark, folder)
    return extract(tables, Cursors(tables))
