"""Insert, upsert and replace rows of a warehouse table.

Writes are copy-on-write: new rows go into new files, and only files containing a changed row are rewritten.
A batch with no changes writes nothing.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.catalog import Table
from tiffinhouse.functions.sql import union_all
from tiffinhouse.operators.constraints import with_defaults
from tiffinhouse.operators.joins import (
    MAX_BROADCAST_KEYS,
    is_large_table,
    lookup_join,
    prefilter_if_large,
    split_by_keys,
)
from tiffinhouse.operators.ordered import number_rows
from tiffinhouse.storage.scratch import checkpoint
from tiffinhouse.storage.versions import read_files
from tiffinhouse.storage.warehouse import Transaction

_IS_INSERTED = "action = 'inserted'"
_NEEDS_WRITE = f"after IS NOT NULL OR {_IS_INSERTED}"

# A file URI is longer than most rows, so shuffle its hash instead. On a hash collision, both files are rewritten.
_FILE_ID_EXPR = "xxhash64(_file)"


def insert(
    transaction: Transaction, table: Table, df: DataFrame, id_order: Sequence[str] = ()
) -> DataFrame:
    """Append rows without checking for conflicts and return them as stored.

    Generated ids continue after the maximum stored id, ordered by `id_order` or, by default, the table key.
    """
    transaction.lock(table)
    new_rows = _assign_ids(transaction, table, with_defaults(table, df), id_order)
    transaction.write(table, new_rows)
    return new_rows


def upsert(
    transaction: Transaction,
    table: Table,
    batch_df: DataFrame,
    *,
    assign: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
    only_if: str = "true",
    id_order: Sequence[str] = (),
    list_unchanged: bool = True,
) -> DataFrame:
    """Merge a batch into the table. The batch must not contain duplicate keys.

    Rows whose key is new or contains a null are inserted. Matched rows are updated from the batch's non-key columns
    and keep their id and any columns missing from the batch, so a key-only batch just inserts missing keys.

    Args:
        assign: SQL update expressions over `stored.*` and `incoming.*`, by column, overriding the batch's values.
        keep: Batch columns that are set on insert but never updated.
        only_if: SQL update condition over the same aliases. Matched rows that do not satisfy it are left unchanged.
        id_order: See `insert`.
        list_unchanged: Whether the result includes matched rows that were not written.

    Returns:
        The primary key of each inserted or matched row, its `action` ('inserted', 'changed', 'same' or
        'frozen'), and, for written rows, the updatable columns as the structs `before` and `after`.
    """
    transaction.lock(table)
    update_columns = [
        name
        for name in batch_df.columns
        if name in table.columns and name not in (*table.key, "id", *keep)
    ]
    if not (version := transaction.version(table)).parts:
        return _to_insert_changes(
            table, insert(transaction, table, batch_df, id_order), update_columns
        )

    incoming_df = with_defaults(table, batch_df)
    if is_large_table(version.size):
        incoming_df = checkpoint(incoming_df)
    update_exprs = {
        name: (assign or {}).get(name, f"incoming.`{name}`") for name in update_columns
    }
    stored_df = read_candidate_rows(
        transaction, table, incoming_df, table.key
    ).withColumn("_file", F.expr(_FILE_ID_EXPR))
    joined_df = _compute_changes(table, incoming_df, stored_df, update_exprs, only_if)
    diff_df = checkpoint(
        joined_df if list_unchanged else joined_df.filter(_NEEDS_WRITE)
    )

    changes = diff_df.filter(f"NOT {_IS_INSERTED}").drop("_file", "_new_row")
    update_counts = _count_rows_per_file(diff_df.filter(_NEEDS_WRITE))
    insert_count = update_counts.pop(None, 0)
    output_dfs, stale_files = [], {}
    if update_counts:
        stale_files = _count_rows_per_file(
            version.scan(transaction.spark, table).filter(
                F.expr(_FILE_ID_EXPR).isin(*update_counts)
            )
        )
        use_bloom_filter = (
            is_large_table(version.size)
            and sum(update_counts.values()) <= MAX_BROADCAST_KEYS
        )
        output_dfs.append(
            _apply_updates(
                table,
                read_files(transaction.spark, table, stale_files),
                changes,
                use_bloom_filter,
            )
        )
    if insert_count:
        new_rows = _assign_ids(
            transaction,
            table,
            diff_df.filter(_IS_INSERTED).select("_new_row.*"),
            id_order,
        )
        output_dfs.append(new_rows)
        changes = changes.unionByName(
            _to_insert_changes(table, new_rows, update_columns)
        )
    if output_dfs:
        transaction.write(table, union_all(output_dfs), replacing=stale_files)
    return changes


def is_newer(*order_by: str) -> str:
    """Build an `upsert` condition that the incoming row sorts after the stored row by `order_by`, with nulls first."""
    incoming, stored = (
        ", ".join(f"{alias}.`{name}`" for name in order_by)
        for alias in ("incoming", "stored")
    )
    return f"struct({incoming}) > struct({stored})"


def replace_groups(
    transaction: Transaction, table: Table, groups: DataFrame, df: DataFrame
) -> None:
    """Delete stored rows that match one of the distinct `groups` on all its columns, and append `df`."""
    transaction.lock(table)
    keys = groups.columns
    deleted_df = lookup_join(
        read_candidate_rows(transaction, table, groups, keys), groups, keys, "left_semi"
    )
    stale_files = _count_rows_per_file(deleted_df)
    retained_df = lookup_join(
        read_files(transaction.spark, table, stale_files), groups, keys, "left_anti"
    )
    transaction.write(table, union_all([retained_df, df]), replacing=stale_files)


def replace_period_partitions(
    transaction: Transaction, table: Table, affected_df: DataFrame, df: DataFrame
) -> None:
    """Overwrite each period partition that appears in `affected_df` with the corresponding rows of `df`.

    Rows with a null id are assigned a new one.
    """
    transaction.lock(table)
    period = F.expr(f"string({table.partition_by})")
    periods = [value for (value,) in affected_df.select(period).distinct().collect()]
    if periods:
        stored_df = transaction.version(table).scan(transaction.spark, table)
        stale_files = _count_rows_per_file(stored_df.filter(period.isin(periods)))
        replacement_df = df.filter(period.isin(periods))
        new_rows = _assign_ids(
            transaction, table, replacement_df.filter("id IS NULL"), id_order=()
        )
        transaction.write(
            table,
            replacement_df.filter("id IS NOT NULL").unionByName(new_rows),
            replacing=stale_files,
        )


def read_candidate_rows(
    transaction: Transaction, table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read a superset of the stored rows matching the batch's keys, each with its source `_file`.

    Joining to these instead of the full table avoids shuffling a large table for a small batch.
    """
    version = transaction.version(table)
    return prefilter_if_large(
        version.scan(transaction.spark, table), version.size, batch_df, keys
    )


def with_upsert_actions(
    df: DataFrame, changes: DataFrame, column: str, untouched: str, **action_labels: str
) -> DataFrame:
    """Add each row's upsert action as `column`, renamed by `action_labels`. Rows not in `changes` get `untouched`."""
    when_clauses = "".join(
        f"WHEN action = '{action}' THEN '{label}' "
        for action, label in action_labels.items()
    )
    label_expr = (
        f"CASE WHEN action IS NULL THEN '{untouched}' {when_clauses}ELSE action END"
    )
    return df.join(changes.select("id", "action"), "id", "left").selectExpr(
        *df.columns, f"{label_expr} AS {column}"
    )


def _count_rows_per_file(df: DataFrame) -> dict[str | None, int]:
    return dict(df.groupBy("_file").count().collect())


def _assign_ids(
    transaction: Transaction, table: Table, df: DataFrame, id_order: Sequence[str]
) -> DataFrame:
    if not table.generated_id:
        return df
    max_id = (
        transaction.read(table).selectExpr("max(id)").first()[0]
        if transaction.version(table).parts
        else None
    )
    return number_rows(df, id_order or table.key, "id", first=(max_id or 0) + 1)


def _compute_changes(
    table: Table,
    incoming_df: DataFrame,
    stored_df: DataFrame,
    update_exprs: Mapping[str, str],
    only_if: str,
) -> DataFrame:
    """Diff the batch against the stored rows. Values and `_file` are populated only for rows that need writing."""

    def any_changed_expr(columns: Sequence[str]) -> str:
        return " OR ".join(
            [
                "false",
                *(
                    f"NOT (stored.`{name}` <=> ({update_exprs[name]}))"
                    for name in columns
                ),
            ]
        )

    action_expr = f"""CASE
        WHEN _file IS NULL THEN 'inserted'
        WHEN ({only_if}) IS NOT TRUE THEN 'frozen'
        WHEN {any_changed_expr([name for name in update_exprs if name not in table.lineage])} THEN 'changed'
        ELSE 'same'
    END"""
    needs_update = f"_file IS NOT NULL AND ({only_if}) AND ({any_changed_expr(list(update_exprs))})"
    before_fields = ", ".join(f"stored.`{name}` AS `{name}`" for name in update_exprs)
    after_fields = ", ".join(
        f"CAST({expr} AS {table.columns[name]}) AS `{name}`"
        for name, expr in update_exprs.items()
    )
    join_condition = " AND ".join(
        f"incoming.`{name}` = stored.`{name}`" for name in table.key
    )
    joined_df = incoming_df.alias("incoming").join(
        stored_df.alias("stored"), F.expr(join_condition), "left"
    )
    return joined_df.selectExpr(
        *(f"stored.`{name}`" for name in table.primary_key),
        f"{action_expr} AS action",
        f"IF({needs_update}, struct({before_fields}), NULL) AS before",
        f"IF({needs_update}, struct({after_fields}), NULL) AS after",
        "IF(_file IS NULL, struct(incoming.*), NULL) AS _new_row",
        f"IF({needs_update}, _file, NULL) AS _file",
    )


def _apply_updates(
    table: Table, stored_df: DataFrame, changes: DataFrame, use_bloom_filter: bool
) -> DataFrame:
    """Apply updates to the stored rows. With few updates, a Bloom filter lets most unchanged rows skip the shuffle."""
    primary_key = list(table.primary_key)
    updates = changes.filter("after IS NOT NULL").select(*primary_key, "after")
    update_columns = updates.schema["after"].dataType.names
    select_exprs = [
        (
            f"IF(after IS NULL, `{name}`, after.`{name}`) AS `{name}`"
            if name in update_columns
            else f"`{name}`"
        )
        for name in table.columns
    ]
    candidates, *unchanged_dfs = (
        split_by_keys(stored_df, updates, primary_key)
        if use_bloom_filter
        else [stored_df]
    )
    return union_all(
        [
            candidates.join(updates, primary_key, "left").selectExpr(*select_exprs),
            *unchanged_dfs,
        ]
    )


def _to_insert_changes(
    table: Table, new_rows: DataFrame, update_columns: Sequence[str]
) -> DataFrame:
    after_expr = f"struct({', '.join(f'`{name}`' for name in update_columns)})"
    return new_rows.selectExpr(
        *table.primary_key,
        "'inserted' AS action",
        f"IF(false, {after_expr}, NULL) AS before",
        f"{after_expr} AS after",
    )
