"""Group near duplicates into connected components without shuffling every pair in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tiffinhouse.operators.components import connected_components
from tiffinhouse.operators.joins import lookup_join


class SpanningForest:
    """A union-find structure that reduces a task's edges to at most one per node while preserving connectivity."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = nodes
        self._roots = np.arange(len(nodes))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Add edges between the nodes at indices `a` and the corresponding nodes at indices `b`."""
        while (is_disjoint := self._roots[a] != self._roots[b]).any():
            a = self._roots[a[is_disjoint]]
            b = self._roots[b[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                self._roots, grandparents := self._roots[self._roots]
            ):
                self._roots = grandparents

    def anchors(self) -> np.ndarray:
        """Return the root node of each node's component."""
        return self._nodes[self._roots]


def with_component_min(
    nodes_df: DataFrame, edges_df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the minimum `value_col` in each distinct `node`'s connected component over edges (`a`, `b`)."""
    components_df = nodes_df.select("node", value_col).join(
        connected_components(edges_df), "node"
    )
    component_min_df = components_df.groupBy("component").agg(
        F.min(value_col).alias(output_col)
    )
    node_min_df = lookup_join(
        components_df, component_min_df, "component", "inner"
    ).select("node", output_col)
    return nodes_df.join(node_min_df, "node", "left").withColumn(
        output_col, coalesce(output_col, value_col)
    )
