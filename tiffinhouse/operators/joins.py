"""Join helpers for large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    width_bucket,
    xxhash64,
)

from tiffinhouse.functions.sql import add_optimizer_barrier
from tiffinhouse.storage.scratch import checkpoint

MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_KEY_RANGES = 64

# Bloom filter size in 64-bit words. At `MAX_BROADCAST_KEYS` keys, the false positive rate is about 1 in 7.
BLOOM_FILTER_WORDS = 2**17

# Below this size, joining the whole table is cheaper than prefiltering it by the batch's keys.
LARGE_TABLE_BYTES = 64 * 2**20

# SQL mapping a key to a numeric ordinal, by data type. Source string keys are hexadecimal with a timestamp prefix.
_KEY_ORDINAL_EXPRS = {
    "string": "conv(rpad({key}, 13, '0'), 16, 10)",
    "date": "unix_date({key})",
    "timestamp_ntz": "unix_timestamp({key})",
}


def lookup_join(
    df: DataFrame, dimension_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a dimension with few rows per key.

    Spark broadcasts the dimension if it is small enough, and otherwise splits skewed partitions. Skew join
    optimization requires both sides to come directly from their own shuffle, which is not true of a dimension
    just aggregated by the join key. The optimizer barrier hides that partitioning so the join can always be split.
    """
    return df.join(
        add_optimizer_barrier(dimension_df),
        on if isinstance(on, str) else list(on),
        how,
    )


def broadcast_if_small(df: DataFrame, size_bound_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured upper bound on size allows it. Use when Spark cannot estimate the size."""
    return broadcast(df) if size_bound_bytes <= MAX_BROADCAST_BYTES else df


def prefilter_by_keys(
    large_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows of `large_df` whose keys are not in `batch_df`, during the scan and without a shuffle.

    Up to `MAX_KEY_RANGES` ranges covering the batch's first key column are pushed down, so a single old key scans
    only its own range rather than everything after it. If the batch is small enough, a Bloom filter of its keys is
    also broadcast. False positives may remain, so an exact join must follow.
    """
    first_key = keys[0]
    key_type = large_df.schema[keys[0]].dataType
    ordinal_expr = f"double({_KEY_ORDINAL_EXPRS.get(key_type.simpleString(), '{key}').format(key=f'`{first_key}`')})"
    keys_df = checkpoint(batch_df.select(*keys).dropna().distinct())
    key_count, low, high = keys_df.selectExpr(
        "count(*)", f"min({ordinal_expr})", f"max({ordinal_expr})"
    ).first()
    bucket = width_bucket(
        expr(ordinal_expr), lit(low), lit(high), lit(MAX_KEY_RANGES - 1)
    )
    ranges = (
        keys_df.groupBy(bucket)
        .agg(*(F.hex(agg_fn(first_key).cast("string")) for agg_fn in (F.min, F.max)))
        .collect()
    )
    in_range_df = large_df.filter(
        _in_any_range(
            first_key, key_type.simpleString(), [bounds for _, *bounds in ranges]
        )
    )
    return (
        in_range_df
        if key_count > MAX_BROADCAST_KEYS
        else split_by_keys(in_range_df, keys_df, keys)[0]
    )


def _in_any_range(column: str, sql_type: str, ranges: Sequence[Sequence[str]]) -> str:
    """Build a SQL predicate testing whether a column is in any inclusive range. Bounds are hex-encoded strings.

    Spark parses the SQL into a balanced expression tree, whereas chaining Columns would add one level per range.
    """
    bounds = (
        [f"CAST(string(X'{hex_bound}') AS {sql_type})" for hex_bound in pair]
        for pair in ranges
    )
    return (
        " OR ".join(
            f"(`{column}` >= {low} AND `{column}` <= {high})" for low, high in bounds
        )
        or "false"
    )


def is_large_table(size_bytes: int) -> bool:
    """Return whether a table is large enough to be worth prefiltering before a join."""
    return size_bytes > LARGE_TABLE_BYTES


def prefilter_if_large(
    stored_df: DataFrame, size_bytes: int, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply `prefilter_by_keys` if the table is large enough to benefit; otherwise return it unfiltered."""
    return (
        prefilter_by_keys(stored_df, batch_df, keys)
        if is_large_table(size_bytes)
        else stored_df
    )


def split_by_keys(
    large_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `large_df`, without a shuffle, into rows that may match a key in `keys_df` and rows that cannot.

    The Bloom filter is built on the executors, so the driver holds at most `BLOOM_FILTER_WORDS` small rows regardless
    of the key count. Above `MAX_BROADCAST_KEYS` keys, the false positive rate is too high to be useful.
    """
    word_index, mask = _bloom_word_and_mask(
        xxhash64(*(col(key).cast(large_df.schema[key].dataType) for key in keys))
    )
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = _bloom_word_and_mask(xxhash64(*keys))
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return large_df.join(bloom_filter, might_contain, "left_semi"), large_df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and three-bit mask for a key hash."""
    offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    return pmod(key_hash, lit(BLOOM_FILTER_WORDS)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)
