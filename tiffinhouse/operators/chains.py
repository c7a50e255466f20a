"""Traverse long chains of edges in a logarithmic number of joins using pointer jumping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.storage.scratch import spill


def traverse_chains(
    start_nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return every `node` reachable from a start node, with its zero-based `step` and cumulative `cost`.

    `start_nodes` has the columns `keys` and `node`. `edges` also has `next_node` and `cost`, and must have at most
    one row per node and no cycles other than self-loops. Each iteration doubles the number of steps per jump.
    """
    join_keys = [*keys, "node"]
    visited = spill(start_nodes.selectExpr(*join_keys, "0L AS step", "0L AS cost"))
    jumps = edges.filter("next_node != node").selectExpr(
        *join_keys, "next_node", "cost AS jump_cost"
    )
    advance_exprs = (*keys, "next_node AS node", "cost + jump_cost AS cost")
    jump_length = 1
    while True:
        new_nodes = spill(
            visited.join(jumps, join_keys).selectExpr(
                *advance_exprs, f"step + {jump_length} AS step"
            )
        )
        visited = visited.unionByName(new_nodes)
        if new_nodes.filter(f"step = {2 * jump_length - 1}").isEmpty():
            return visited
        midpoints = jumps.selectExpr(
            *keys, "node AS origin", "next_node AS node", "jump_cost AS cost"
        )
        doubled_jumps = lookup_join(midpoints, jumps, join_keys, "inner")
        jumps = spill(
            doubled_jumps.selectExpr(
                *keys, "origin AS node", "next_node", "cost + jump_cost AS jump_cost"
            )
        )
        jump_length *= 2
