"""Completeness checks for changes missed by incremental cursors and for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import src, stg
from tiffinhouse.functions.sql import named_exprs, union_all
from tiffinhouse.functions.times import seconds_between
from tiffinhouse.operators.ordered import previous_non_null, running_max, scan_groups
from tiffinhouse.sources.folder import Folder, open_tables
from tiffinhouse.sources.increments import COLLECTIONS, collection_cursor_sql
from tiffinhouse.storage.state import Cursors
from tiffinhouse.storage.warehouse import Tables

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def find_missed_changes(feed_df: DataFrame, staging: Tables) -> DataFrame:
    """Find objects with no version past their cursor that are 'absent' from staging, 'outdated' there, or 'undated'."""
    cursor_sql = collection_cursor_sql(Cursors(staging))
    grouped_by_object = feed_df.filter(f"{cursor_sql} IS NOT NULL").groupBy(
        "collection_name", "object_id"
    )
    source_df = grouped_by_object.agg(
        *named_exprs(
            source_ts="max(update_ts)", has_undated="bool_or(update_ts IS NULL)"
        )
    )
    staged_df = union_all(
        staging.read(table).selectExpr(
            f"'{name}' AS collection_name", "object_id", "update_ts AS staged_ts"
        )
        for name, table in COLLECTIONS
    )
    problem_sql = """CASE
        WHEN staged_ts IS NULL THEN 'absent'
        WHEN source_ts > staged_ts THEN 'outdated'
        WHEN has_undated THEN 'undated'
    END"""
    behind_cursor_df = source_df.filter(f"(source_ts > {cursor_sql}) IS NOT TRUE").join(
        staged_df, ["collection_name", "object_id"], "left"
    )
    classified_df = behind_cursor_df.selectExpr(
        "collection_name",
        "object_id",
        f"{problem_sql} AS problem",
        "source_ts",
        "staged_ts",
    )
    return classified_df.filter("problem IS NOT NULL")


def find_id_gaps(events_df: DataFrame, outbox_df: DataFrame) -> DataFrame:
    """Find gaps in the staged event ids, and count the distinct ids in each gap that are still in the outbox.

    Staged and outbox ids are sorted together and grouped by the preceding staged id, which avoids a range join.
    """
    ids_df = union_all([events_df.select("id", "event_ts"), outbox_df.select("id")])
    distinct_ids_df = ids_df.groupBy("id").agg(*named_exprs(event_ts="max(event_ts)"))
    with_previous_df = scan_groups(
        distinct_ids_df,
        [],
        ["id"],
        before=previous_non_null("IF(event_ts IS NULL, NULL, struct(id, event_ts))"),
    )
    gap_aggs = named_exprs(
        next_id="min(id) FILTER (WHERE event_ts IS NOT NULL)",
        after_ts="max(event_ts)",
        recoverable_ids="count_if(event_ts IS NULL)",
    )
    gap_rows_df = with_previous_df.filter(
        "before IS NOT NULL AND (event_ts IS NULL OR id - 1 > before.id)"
    )
    gaps_df = gap_rows_df.groupBy(
        *named_exprs(gap_start="before.id + 1", before_ts="before.event_ts")
    ).agg(*gap_aggs)
    return gaps_df.filter("next_id IS NOT NULL").selectExpr(
        "gap_start",
        "next_id - 1 AS gap_end",
        "next_id - gap_start AS missing_ids",
        "before_ts",
        "after_ts",
        "recoverable_ids",
    )


def compute_event_lags(events_df: DataFrame) -> DataFrame:
    """Aggregate event lag by event type and day, measured against the running maximum event time in id order."""
    with_latest_ts_df = scan_groups(
        events_df.select("id", "event_ts", "event_type"),
        [],
        ["id"],
        latest_ts=running_max("event_ts"),
    )
    lags_df = with_latest_ts_df.selectExpr(
        "event_type",
        "date(event_ts) AS event_date",
        f"{seconds_between('event_ts', 'latest_ts')} AS lag",
    )
    return lags_df.groupBy("event_type", "event_date").agg(
        *named_exprs(
            event_count="count(*)",
            over_hour=f"count_if(lag > {_SECONDS_PER_HOUR})",
            over_day=f"count_if(lag > {_SECONDS_PER_DAY})",
            max_lag_seconds="max(lag)",
        )
    )


def changes_missed_by_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """List documents that need a manual reload because their changes are behind the cursor or have no timestamp."""
    tables = Folder(spark, folder)
    return find_missed_changes(tables.read(src.DOC_FEED), tables)


def outbox_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report each range of event ids missing from staging, and how many of them another outbox load would recover."""
    tables = Folder(spark, folder)
    return find_id_gaps(tables.read(stg.BONUS_EVENTS), tables.read(src.OUTBOX_FEED))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count events that arrived over an hour or a day late, to help decide how long to wait before closing a day.

    Lateness is how far an event's timestamp lags behind the maximum timestamp of the preceding outbox events.
    """
    return compute_event_lags(open_tables(spark, folder).read(stg.BONUS_EVENTS))
