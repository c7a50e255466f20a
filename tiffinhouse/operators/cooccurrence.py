"""Count item co-occurrences in baskets without generating all pairs for the largest baskets.

An item's *tail* is its `min_support - 1` largest baskets. A pair that shares `min_support` baskets must share at
least one that is in neither item's tail. Candidate pairs are therefore generated only outside the tails, and the
tails are then probed for just those candidates. Rare items and an outlier basket generate no pairs at all, and
the counts remain exact.
"""

from pyspark.sql import DataFrame

from tiffinhouse.functions.sql import named_exprs
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.ranking import top_n_per_group
from tiffinhouse.storage.scratch import checkpoint

CHUNK_SIZE = 200


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return item pairs `a` < `b` that share at least `min_support` (2 or more) baskets, with the count as `baskets`.

    `basket_items` must have distinct (`basket`, `item`) rows and is read several times.
    """
    basket_sizes = (
        basket_items.groupBy("basket")
        .agg(*named_exprs(size="count(*)"))
        .filter("size > 1")
    )
    items_with_size = checkpoint(
        lookup_join(basket_items, basket_sizes, "basket", "inner")
    )
    top_baskets = top_n_per_group(
        items_with_size, ["item"], "size DESC, basket DESC", min_support - 1, "rank"
    )
    tails = checkpoint(
        top_baskets.groupBy("item").agg(
            *named_exprs(tail="sort_array(collect_list(struct(size, basket)))")
        )
    )
    non_tail_items = lookup_join(items_with_size, tails, "item", "inner").filter(
        "struct(size, basket) < tail[0]"
    )
    pairs = _count_pairs(non_tail_items, chunk_size)

    # The partial counts stop where the earlier of the two tails begins, so any uncounted baskets are in that tail.
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            tails.selectExpr(f"item AS {side}", f"tail AS tail_{side}"),
            side,
            "inner",
        )
    probes = pairs.selectExpr(
        "a",
        "b",
        "counted",
        "IF(tail_a[0] <= tail_b[0], b, a) AS item",
        "explode(IF(tail_a[0] <= tail_b[0], tail_a, tail_b).basket) AS basket",
    )
    probe_results = lookup_join(
        probes,
        basket_items.selectExpr("item", "basket", "true AS found"),
        ["item", "basket"],
    )
    pair_counts = probe_results.groupBy("a", "b").agg(
        *named_exprs(baskets="max(counted) + count(found)")
    )
    return pair_counts.filter(f"baskets >= {min_support}")


def _count_pairs(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    """Count item pairs, splitting large baskets into chunks so each chunk pair (tile) can run in a separate task."""
    chunked_items = basket_items.selectExpr(
        "basket", "item", f"ceil(size / {chunk_size}) AS chunks"
    )
    chunks = chunked_items.groupBy(
        "basket", "chunks", *named_exprs(chunk="pmod(xxhash64(item), chunks)")
    ).agg(*named_exprs(items="sort_array(collect_list(item))"))
    left = chunks.selectExpr(
        "basket",
        "chunk AS x",
        "explode(sequence(chunk, chunks - 1)) AS y",
        "items AS firsts",
    )
    right = chunks.selectExpr(
        "basket", "explode(sequence(0, chunk)) AS x", "chunk AS y", "items AS seconds"
    )
    # Expand identical baskets only once, weighted by their count.
    tiles = (
        left.join(right, ["basket", "x", "y"])
        .groupBy("firsts", "seconds", *named_exprs(diagonal="x = y"))
        .count()
    )
    left_items = tiles.selectExpr(
        "count", "seconds", "diagonal", "posexplode(firsts) AS (index, one)"
    )
    right_items_expr = "IF(diagonal, slice(seconds, index + 2, size(seconds)), seconds)"
    pairs = left_items.selectExpr(
        "count", "one", f"explode({right_items_expr}) AS other"
    )
    return pairs.groupBy(
        *named_exprs(a="least(one, other)", b="greatest(one, other)")
    ).agg(*named_exprs(counted="sum(count)"))
