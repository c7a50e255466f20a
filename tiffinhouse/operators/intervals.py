"""Flatten overlapping intervals into one timeline."""

from pyspark.sql import DataFrame

from tiffinhouse.functions.sql import named_exprs
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.ordered import number_rows
from tiffinhouse.storage.scratch import checkpoint


def min_value_over_time(intervals: DataFrame) -> DataFrame:
    """Return the minimum `value` in effect per `key` from each `time`, or null if no interval [`start`, `end`) applies.

    A range join of intervals to the boundaries they contain would be quadratic for a key with many intervals.
    Instead, boundaries are numbered and each interval is decomposed into a few aligned power-of-two blocks, as in a
    segment tree. Each boundary then looks up its enclosing block at each level. `intervals` is read twice.
    """
    times = intervals.selectExpr("key", "explode(array(start, end)) AS time").distinct()
    boundaries = number_rows(times, ["key", "time"], "border")
    for time_col, index_col in (("start", "low"), ("end", "high")):
        boundary_indexes = boundaries.selectExpr(
            "key", f"time AS {time_col}", f"border AS {index_col}"
        )
        intervals = lookup_join(intervals, boundary_indexes, ["key", time_col], "inner")
    index_ranges = checkpoint(intervals.select("low", "high", "value"))
    max_length = index_ranges.selectExpr("greatest(max(high - low), 1)").first()[0]
    levels_expr = f"explode(sequence(0, {max_length.bit_length() - 1})) AS level"

    block_ranges = index_ranges.selectExpr("*", levels_expr).selectExpr(
        "value",
        "level",
        "shiftright(low - 1, level) + 1 AS first",
        "shiftright(high, level) AS beyond",
    )
    unpaired_expr = "explode(array_compact(array(IF(first % 2 = 1, first, NULL), IF(beyond % 2 = 1, beyond - 1, NULL))))"
    blocks = block_ranges.filter("first < beyond").selectExpr(
        "value", "level", f"{unpaired_expr} AS block"
    )
    block_mins = blocks.groupBy("level", "block").agg(*named_exprs(value="min(value)"))
    probes = boundaries.selectExpr("*", levels_expr).selectExpr(
        "key", "time", "level", "shiftright(border, level) AS block"
    )
    return (
        lookup_join(probes, block_mins, ["level", "block"])
        .groupBy("key", "time")
        .agg(*named_exprs(value="min(value)"))
    )
