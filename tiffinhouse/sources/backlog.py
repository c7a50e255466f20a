"""Inspect the order system's backlog after each timestamp cursor and plan batched catch-up runs.

Cursors are truncated to whole seconds and used as exclusive lower bounds, so later rows in that second are reread.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tiffinhouse.catalog import src
from tiffinhouse.catalog.table import TIMESTAMP_TYPE
from tiffinhouse.concurrency import run_concurrently
from tiffinhouse.functions.sql import create_literal_df, named_exprs, union_all
from tiffinhouse.functions.times import truncate_to_second, time_literal
from tiffinhouse.operators.chains import traverse_chains
from tiffinhouse.operators.ordered import (
    as_of_join,
    group_sum,
    number_rows,
    running_sum,
    scan_groups,
)
from tiffinhouse.sources.folder import Folder
from tiffinhouse.sources.increments import (
    COLLECTIONS,
    Collection,
    collection_cursor_sql,
    versions_after,
)
from tiffinhouse.storage.scratch import checkpoint
from tiffinhouse.storage.state import Cursors, save_state
from tiffinhouse.storage.warehouse import Transaction

BATCH_SIZE = 10_000


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate feed rows, comparing documents by hash to avoid shuffling their full text."""
    return versions.selectExpr(
        "collection_name", "object_id", "update_ts", "unhex(sha2(document, 256))"
    ).distinct()


def get_next_batch(
    feed: DataFrame, collection: Collection, cursor: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the `batch_size` oldest distinct versions after the cursor, with their `batch_position`.

    Versions are ordered by timestamp, object id and document text. The cutoff second is found first from per-second
    counts, to avoid sorting later documents.
    """
    pending = versions_after(feed, collection, cursor)
    counts = (
        _count_versions_per_second(pending.drop("document").distinct())
        .orderBy("second")
        .limit(batch_size)
    )
    cutoff_second, running_count = None, 0
    for second, version_count in counts.selectExpr(
        "string(second)", "versions"
    ).collect():
        if running_count < batch_size:
            cutoff_second = second
            running_count = running_count + version_count
    sort_columns = ["update_ts", "object_id", "document"]
    candidates = pending.filter(
        f"update_ts < {time_literal(cutoff_second)} + INTERVAL '1' SECOND"
    )
    batch = number_rows(candidates.distinct(), sort_columns, "number").filter(
        f"number <= {batch_size}"
    )
    return batch.selectExpr(
        "collection_name",
        "int(number) AS batch_position",
        "object_id",
        "update_ts",
        "document",
    )


def advance_cursors(transaction: Transaction, feed: DataFrame) -> DataFrame:
    """Advance each cursor to the latest pending second and report cursors and pending counts per collection."""
    cursors = Cursors(transaction)
    cursors_before = create_literal_df(
        transaction.spark,
        {
            "collection_name": "string",
            "cursor_before": "string",
            "is_default": "boolean",
        },
        [
            (
                coll.name,
                cursors.time(coll.workflow),
                not cursors.has_time(coll.workflow),
            )
            for coll in COLLECTIONS
        ],
    )
    pending = union_all(
        versions_after(feed, coll, cursors.time(coll.workflow)) for coll in COLLECTIONS
    )
    row_stats = (
        _count_versions_per_second(_deduplicate_versions(pending))
        .groupBy("collection_name")
        .agg(
            *named_exprs(
                pending_rows="sum(versions)",
                last="max(second)",
                reread="max_by(versions - on_second, second)",
            )
        )
    )
    object_counts = pending.groupBy("collection_name").agg(
        *named_exprs(pending_objects="count(DISTINCT object_id)")
    )
    report = checkpoint(
        cursors_before.join(
            row_stats.join(object_counts, "collection_name"), "collection_name", "left"
        ).selectExpr(
            "collection_name",
            f"CAST(cursor_before AS {TIMESTAMP_TYPE}) AS cursor_before",
            "is_default",
            "coalesce(pending_rows, 0) AS pending_rows",
            "coalesce(pending_objects, 0) AS pending_objects",
            f"coalesce(last, CAST(cursor_before AS {TIMESTAMP_TYPE})) AS cursor_after",
            "coalesce(reread, 0) AS reread_rows",
        )
    )
    new_cursors = dict(
        report.filter("pending_rows > 0")
        .selectExpr("collection_name", "string(cursor_after)")
        .collect()
    )
    save_state(
        transaction,
        {
            coll.workflow: {"last_loaded_ts": new_cursors[coll.name]}
            for coll in COLLECTIONS
            if coll.name in new_cursors
        },
    )
    return report


def _count_versions_per_second(versions: DataFrame, **measures: str) -> DataFrame:
    """Count `versions` per second. `on_second` counts those exactly on the second, which a cursor there excludes."""
    with_second = versions.withColumn("second", expr(truncate_to_second("update_ts")))
    agg_exprs = named_exprs(
        versions="count(*)", on_second="count_if(update_ts = second)", **measures
    )
    return with_second.groupBy("collection_name", "second").agg(*agg_exprs)


def _build_candidate_runs(
    feed: DataFrame, initial_cursor_sql: str, batch_size: int
) -> DataFrame:
    """Build one candidate run for each possible starting cursor.

    With a collection's versions numbered in order, a cursor maps to an offset, `node`: the number of versions at or
    before it. The run reads through `last_read`, whose truncated timestamp gives the next cursor and `next_node`.
    """
    versions = _deduplicate_versions(
        feed.filter(f"update_ts > {truncate_to_second(initial_cursor_sql)}")
    )
    counts = checkpoint(
        scan_groups(
            _count_versions_per_second(
                versions, behind=f"count_if(update_ts <= {initial_cursor_sql})"
            ),
            ["collection_name"],
            ["second"],
            through=running_sum("versions"),
            total=group_sum("versions"),
            first_node=group_sum("behind"),
        ).selectExpr("*", "through - versions + on_second AS second_node")
    )
    nodes_sql = (
        "explode(array(second_node, IF(through = versions, first_node, NULL))) AS node"
    )
    runs = (
        counts.selectExpr("collection_name", "total", "first_node", nodes_sql)
        .filter("node < total")
        .distinct()
    )
    end_cursors = counts.selectExpr(
        "collection_name",
        "through - versions + 1 AS last_read",
        "struct(second AS cursor_after, second_node AS next_node) AS ending",
    )
    ranges = runs.selectExpr("*", f"least(node + {batch_size}, total) AS last_read")
    return as_of_join(
        ranges, end_cursors, ["collection_name"], "last_read", "ending"
    ).select(*ranges.columns, "ending.*")


def plan_catch_up_runs(
    feed: DataFrame, cursors: Cursors, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Plan runs of `batch_size` versions for each backlog, stopping at the first that would read no new rows.

    `rows_left` can stay above zero in two cases: the cursor stalls when a single second fills an entire batch, and
    a batch that ends partway through versions timestamped exactly on a whole second skips the rest of them.
    """
    initial_cursor_sql = collection_cursor_sql(cursors)
    candidate_runs = checkpoint(
        _build_candidate_runs(feed, initial_cursor_sql, batch_size)
    )
    edges = candidate_runs.selectExpr("*", "greatest(next_node - last_read, 0) AS cost")
    reachable = traverse_chains(
        candidate_runs.filter("node = first_node"), edges, ["collection_name"]
    )
    runs = reachable.withColumnRenamed("cost", "lost").join(
        candidate_runs, ["collection_name", "node"]
    )
    previous_runs = runs.selectExpr(
        "collection_name",
        "step + 1 AS step",
        "struct(node, last_read, cursor_after) AS prior",
    )
    reread_count_sql = "IF(prior IS NULL, 0, greatest(least(last_read, prior.last_read) - greatest(node, prior.node), 0))"
    report = runs.join(previous_runs, ["collection_name", "step"], "left").selectExpr(
        "collection_name",
        "int(step + 1) AS run_number",
        f"coalesce(prior.cursor_after, {initial_cursor_sql}) AS cursor_before",
        "cursor_after",
        "last_read - node AS rows_read",
        f"last_read - node - {reread_count_sql} AS new_rows",
        "total - greatest(last_read, prior.last_read) + lost AS rows_left",
    )
    return report.filter("new_rows > 0")


def document_next_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the next batch of up to 10,000 versions per collection, numbered in load order."""
    tables = Folder(spark, folder)
    feed = tables.read(src.DOC_FEED)
    cursors = Cursors(tables)
    tasks = [
        lambda coll=coll: get_next_batch(feed, coll, cursors.time(coll.workflow))
        for coll in COLLECTIONS
    ]
    return union_all(run_concurrently(spark, tasks))


def document_cursor_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Advance the timestamp cursors in a copy of the state and count the rows that the next run will reread."""
    tables = Folder(spark, folder)
    with tables.as_warehouse().transaction() as transaction:
        return advance_cursors(transaction, tables.read(src.DOC_FEED))


def document_catch_up_runs(spark: SparkSession, folder: str) -> DataFrame:
    """List the catch-up runs of up to 10,000 versions for each collection's backlog, with their cursors."""
    tables = Folder(spark, folder)
    return plan_catch_up_runs(tables.read(src.DOC_FEED), Cursors(tables))
