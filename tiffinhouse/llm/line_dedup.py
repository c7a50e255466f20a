"""Deduplicate runs of consecutive lines across the corpus. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    split,
    when,
)

from tiffinhouse.functions.sql import named_exprs
from tiffinhouse.llm.corpus import document_key, key_by_document, read_table

WINDOW_LINES = 3


def remove_duplicate_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate windows of `window_lines` consecutive lines, keeping the first occurrence in the corpus.

    Lines are split on line feeds and matched exactly, using a 128-bit hash of each window. Occurrences are ordered by
    `doc_id` (nulls last) and then by position, so duplicates within a document count too. A line is removed if any
    duplicate window covers it. Windows containing only blank lines are kept.

    Null texts and texts with too few lines are unchanged. A text with every line removed becomes empty. Rows with the
    same id and text are treated as one document: they get the same result and are not duplicates of each other.

    Returns:
        One row per input row: the original columns in the `row` struct, the remaining `text`, `n_lines`,
        `n_removed_lines`, and `removed_spans`, the merged zero-based line ranges from `start` to `end` (exclusive).
    """
    first_occurrences_df = _find_first_occurrences(docs, window_lines)
    lines_df = (
        key_by_document(docs)
        .join(first_occurrences_df.hint("shuffle_hash"), "doc", "left")
        .select("row", "firsts", _split_lines("row.text").alias("lines"))
    )
    window_starts = expr(
        f"slice(sequence(0, size(lines)), 1, {_window_count(window_lines)})"
    )
    duplicate_starts = F.filter(
        array_except(window_starts, coalesce("firsts", array())),
        lambda start: exists(
            F.slice("lines", start + 1, window_lines), lambda line: line.rlike(r"\S")
        ),
    )
    # Using a generator stops the optimizer from inlining these array expressions into the lambdas that index them.
    flagged_df = lines_df.select(
        "row", "lines", explode(array(duplicate_starts)).alias("later")
    )
    spans_df = flagged_df.select(
        "row",
        "lines",
        explode(array(_merge_duplicate_spans(window_lines))).alias("spans"),
    )
    retained_slices_sql = """transform(sequence(0, size(spans)), i -> slice(
        lines, nvl(get(spans, i - 1).end, 0) + 1, nvl(get(spans, i).start, size(lines)) - nvl(get(spans, i - 1).end, 0)
    ))"""
    return spans_df.select(
        "row",
        *named_exprs(
            text=f"if(size(spans) = 0, row.text, array_join(flatten({retained_slices_sql}), '\\n'))",
            n_lines="size(lines)",
            n_removed_lines="aggregate(spans, 0, (total, span) -> total + span.end - span.start)",
            removed_spans="spans",
        ),
    )


def _split_lines(text_col: str) -> Column:
    return when(col(text_col) != "", split(text_col, "\n")).otherwise(array())


def _window_count(window_lines: int) -> str:
    return f"greatest(size(lines) - {window_lines - 1}, 0)"


def _find_first_occurrences(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return, per document, the start positions of the windows that are first occurrences in the corpus.

    Every other window is a duplicate. Finding first occurrences needs only an aggregation, so a window that appears
    in most documents costs one row per task, and the window hash is never used as a join key.
    """
    shifted_slices = (
        f"slice(lines, {shift + 1}, {_window_count(window_lines)})"
        for shift in range(window_lines)
    )
    windows_df = (
        docs.select(document_key().alias("doc"), _split_lines("text").alias("lines"))
        .selectExpr(
            "doc",
            f"posexplode(arrays_zip({', '.join(shifted_slices)})) AS (start, lines)",
        )
        .select(
            *named_exprs(
                high="xxhash64(1, lines)",
                low="xxhash64(2, lines)",
                place="struct(doc, start)",
            )
        )
    )
    first_occurrences_df = (
        windows_df.groupBy("high", "low")
        .agg(F.min("place").alias("place"))
        .select("place.*")
    )
    return first_occurrences_df.groupBy("doc").agg(
        collect_list("start").alias("firsts")
    )


def _merge_duplicate_spans(window_lines: int) -> Column:
    """Merge overlapping or adjacent windows into spans, given their sorted start positions in the `later` column."""
    first_starts_sql = f"filter(later, (start, i) -> nvl(start - get(later, i - 1) > {window_lines}, true))"
    last_starts_sql = f"filter(later, (start, i) -> nvl(get(later, i + 1) - start > {window_lines}, true))"
    return expr(
        f"zip_with({first_starts_sql}, {last_starts_sql}, (a, b) -> struct(a AS start, b + {window_lines} AS end))"
    )


def deduplicate_document_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Apply `remove_duplicate_lines`, preserving the input columns and dropping documents with every line removed."""
    deduped_df = remove_duplicate_lines(docs, window_lines).filter(
        "n_removed_lines < n_lines OR n_lines = 0"
    )
    return deduped_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document with duplicate three-line windows removed, along with the removed line ranges."""
    deduped_df = remove_duplicate_lines(read_table(spark, folder, "documents"))
    return deduped_df.select(
        "row.doc_id", "text", "n_lines", "n_removed_lines", "removed_spans"
    )
