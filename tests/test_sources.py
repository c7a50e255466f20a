"""Test cursor-based incremental reads from files and live sources."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from tests.bruteforce import sources as brute_force
from tests.compare import collect_dicts, collect_sorted_tuples, assert_same_rows
from tests.datasets import write_dataset
from tiffinhouse.catalog import src
from tiffinhouse.functions.sql import union_all
from tiffinhouse.sources.backlog import plan_catch_up_runs, get_next_batch
from tiffinhouse.sources.databases import (
    BonusDatabase,
    DocumentStore,
    LiveSources,
    extract,
    source_database_extract,
)
from tiffinhouse.sources.folder import Folder
from tiffinhouse.sources.increments import COLLECTIONS, ORDERS
from tiffinhouse.storage.state import Cursors


@pytest.mark.parametrize(
    ("size", "cursor"),
    [(3, "2024-03-10 02:30:00.25"), (15, "2024-03-10 02:30:00.5"), (45, None)],
)
def test_small_catch_up_batches_match_reference(spark, dataset, tmp_path, size, cursor):
    state = [
        {
            "id": 1,
            "workflow_key": ORDERS.workflow,
            "workflow_settings": json.dumps({"last_loaded_ts": cursor}),
        }
    ]
    inputs = write_dataset(
        tmp_path, doc_feed=dataset("awkward-1").data["doc_feed"], load_state=state
    )
    tables = Folder(spark, inputs.folder)
    feed = tables.read(src.DOC_FEED)
    cursors = Cursors(tables)
    assert_same_rows(
        collect_dicts(plan_catch_up_runs(feed, cursors, size)),
        brute_force.document_catch_up_runs(inputs.data, size),
    )
    batches = union_all(
        get_next_batch(feed, collection, cursors.time(collection.workflow), size)
        for collection in COLLECTIONS
    )
    assert_same_rows(
        collect_dicts(batches), brute_force.document_next_batch(inputs.data, size)
    )


def test_cursor_predicates_are_pushed_down_to_scans(spark, dataset, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    plan = (
        source_database_extract(spark, dataset("awkward-1").folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("GreaterThan(id,"), plan.count("GreaterThan(update_ts,")) == (
        3,
        3,
    )


class RecordingSession:
    """Fake SparkSession that records reader options and returns preset DataFrames instead of querying a database."""

    def __init__(self, *answers):
        self.answers = list(answers)
        self.requests = []
        self.read = self

    def format(self, name):
        self.requests.append({"format": name})
        return self

    def schema(self, _):
        return self

    def options(self, **options):
        self.requests[-1].update(options)
        return self

    def load(self):
        return self.answers.pop(0)


def test_jdbc_read_partitions_only_ids_after_cursor(spark):
    users = spark.range(1, 120).selectExpr("int(id) AS id", "'u' AS order_user_id")
    session = RecordingSession(spark.sql("SELECT 101, 110"), users)
    # The URL and password are dummy test values.
    database = BonusDatabase(
        {"url": "jdbc:postgresql://bonus.invalid/db", "password": "swordfish"},
        ids_per_connection=4,
    )
    assert collect_sorted_tuples(
        database.read(session, src.BONUS_USERS, after_id=100)
    ) == [(user_id, "u") for user_id in range(101, 111)]
    bounds_request, scan_request = session.requests
    assert bounds_request["query"].endswith("FROM users WHERE id > 100")
    assert [
        scan_request[name]
        for name in ("dbtable", "lowerBound", "upperBound", "numPartitions")
    ] == ["users", 101, 111, 3]
    assert "swordfish" not in repr(database)


def test_live_sources_read_incrementally_from_each_cursor(spark, dataset):
    inputs = dataset("awkward-1")
    exports = Folder(spark, inputs.folder)
    cursors = Cursors(exports)
    database = SimpleNamespace(
        read=lambda _, table, after_id: exports.read(table).filter(f"id > {after_id}")
    )
    feed = exports.read(src.DOC_FEED)
    store = SimpleNamespace(
        read=lambda _, name, after: feed.filter(
            f"collection_name = '{name}' AND update_ts > '{after}'"
        )
    )
    live_sources = LiveSources(
        spark, cursors, database, store, page_folder="", finished_files=None
    )
    assert_same_rows(
        collect_dicts(extract(live_sources, cursors)),
        brute_force.source_database_extract(inputs.data),
    )


def test_document_read_pushes_down_filter_and_preserves_utc(spark):
    session = RecordingSession(
        spark.sql(
            "SELECT 'a' AS _id, TIMESTAMP'2024-03-10 02:30:01Z' AS update_ts, '{}' AS document"
        )
    )
    documents = DocumentStore({"database": "orders"}).read(
        session, "users", "2024-03-10 02:30:00"
    )
    assert collect_sorted_tuples(documents) == [
        ("a", "users", datetime(2024, 3, 10, 2, 30, 1), "{}")
    ]
    match_stage, _ = json.loads(session.requests[0]["aggregation.pipeline"])
    assert match_stage == {
        "$match": {"update_ts": {"$gt": {"$date": "2024-03-10T02:30:00Z"}}}
    }
