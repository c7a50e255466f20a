"""Find connected components by iterative graph contraction."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tiffinhouse.functions.sql import named_exprs
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.storage.scratch import spill

MAX_SINGLE_TASK_EDGES = 200_000


def connected_components(
    edges: DataFrame, max_single_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Label each node of the undirected edges (`a`, `b`) with a representative node of its `component`.

    Each iteration merges every node into its neighbour with the lowest hash, if that is below its own. The hash
    is reseeded each time, so an iteration removes a constant fraction of the nodes regardless of topology, and even
    a long chain needs only O(log n) iterations (Bögeholz, Brand and Todor, 2020). Fully contracted components drop
    out. Once the remaining graph is small enough, a single-task union-find avoids many short final iterations.

    Returns:
        A DataFrame with `node` and `component`. Nodes with no edge to another node may be omitted.
    """
    remaining_edges = spill(edges.filter("a != b").select("a", "b"))
    mappings = []
    while True:
        mappings.append(
            spill(_find_min_neighbours(remaining_edges, seed=len(mappings)))
        )
        remaining_edges = spill(_contract_edges(remaining_edges, mappings[-1]))
        if (edge_count := remaining_edges.count()) <= max_single_task_edges:
            break
    labels = spill(_union_find(remaining_edges)) if edge_count else mappings.pop()
    for mapping in reversed(mappings):
        roots = labels.selectExpr("node AS component", "component AS final")
        labels = spill(
            lookup_join(mapping, roots, "component").selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        )
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_expr(column: str) -> str:
        return f"struct(xxhash64({seed}, {column}) AS rank, {column} AS node)"

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    return adjacency.groupBy("node").agg(
        *named_exprs(
            component=f"least(min({rank_expr('neighbour')}), {rank_expr('node')}).node"
        )
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        edges = lookup_join(
            edges,
            mapping.selectExpr(f"node AS {side}", f"component AS new_{side}"),
            side,
            "inner",
        )
    cross_edges = edges.filter("new_a != new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _union_find(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: object) -> object:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        table = pa.Table.from_batches(list(batches))
        for a, b in zip(table["a"].to_pylist(), table["b"].to_pylist(), strict=True):
            parents[find_root(a)] = find_root(b)
        columns = (list(parents), [find_root(node) for node in parents])
        yield pa.record_batch(
            [pa.array(column, table["a"].type) for column in columns],
            ["node", "component"],
        )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.repartition(1).mapInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )
