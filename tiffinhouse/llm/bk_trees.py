"""Link 64-bit fingerprints within a given Hamming distance using BK-trees.

A single tree prunes uniformly distributed fingerprints so poorly that an all-pairs search is nearly quadratic.
The bits are therefore split into blocks. Two fingerprints within the radius differ in at most `radius` blocks, so
each combination of all but `radius` blocks is a blocking key, and only fingerprints with the same key need to share
a tree (Manku, Jain and Das Sarma, 2007). This introduces no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, collect_list, count, expr, size

from tiffinhouse.llm.corpus import limit_arrow_batch_size
from tiffinhouse.llm.linking import SpanningForest
from tiffinhouse.llm.ragged import expand_ranges
from tiffinhouse.operators.joins import broadcast_if_small, lookup_join
from tiffinhouse.storage.scratch import spill

SHARD_SIZE = 1024
_NUM_DISTANCES = 65
_MAX_KEYS = 128
_BYTES_PER_NODE = 24


class BKForest(NamedTuple):
    """One BK-tree per blocking key, stored in flat arrays.

    `edges` is sorted and holds `parent * 65 + distance`; the child at that Hamming distance from the parent is stored
    at the same index in `children`. `roots` is sorted by key. Parents, children and roots are indices into `nodes`.
    """

    nodes: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, nodes: np.ndarray, mask: int) -> Self:
        """Bulk-insert fingerprints level by level. The first fingerprint routed to an edge becomes its child node."""
        _, roots, tree_ids = np.unique(
            nodes & mask, return_index=True, return_inverse=True
        )
        pending = np.arange(len(nodes))
        parents = roots[tree_ids]
        edges, children = [pending[:0]], [pending[:0]]
        while (is_pending := pending != parents).any():
            pending = pending[is_pending]
            parents = parents[is_pending]
            edge_keys = parents * _NUM_DISTANCES + _hamming_distance(
                nodes[pending], nodes[parents]
            )
            level_edges, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(level_edges)
            children.append(pending[first_idx])
            parents = children[-1][edge_idx]
        order = np.argsort(all_edges := np.concatenate(edges))
        return cls(nodes, roots, all_edges[order], np.concatenate(children)[order])

    def search(
        self, probes: np.ndarray, mask: int, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each level, yield the (probe indices, node indices) of pairs that share a key and are within `radius`.

        By the triangle inequality, a probe at distance d from a node only needs to follow edges within d +/- radius.
        """
        keys = self.nodes[self.roots] & mask
        tree_ids = np.minimum(keys.searchsorted(probes & mask), len(keys) - 1)
        probe_idx = np.flatnonzero(keys[tree_ids] == probes & mask)
        node_idx = self.roots[tree_ids[probe_idx]]
        while len(probe_idx):
            distances = _hamming_distance(probes[probe_idx], self.nodes[node_idx])
            is_match = distances <= radius
            yield probe_idx[is_match], node_idx[is_match]
            min_edge = node_idx * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            max_edge = node_idx * _NUM_DISTANCES + np.minimum(
                distances + radius, _NUM_DISTANCES - 1
            )
            range_idx, edge_idx = expand_ranges(
                self.edges.searchsorted(min_edge),
                self.edges.searchsorted(max_edge, "right"),
            )
            probe_idx = probe_idx[range_idx]
            node_idx = self.children[edge_idx]


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_key_masks(num_nodes: int, radius: int, tree_size: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within `radius` are equal under at least one mask.

    Larger inputs get more and longer keys, limiting trees to about `tree_size` for uniformly distributed fingerprints.
    """
    num_blocks = radius + 1
    while (
        num_nodes > tree_size * 2 ** (64 * (num_blocks - radius) / num_blocks)
        and math.comb(num_blocks + 1, radius) <= _MAX_KEYS
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, num_blocks - radius)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def find_hamming_edges(
    fingerprints_df: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs of the distinct `node`s within `radius`.

    Each shard searches its own trees locally. A bucket skewed by near-duplicates is split into several shards, which
    also search each other's trees. Those trees are broadcast if their measured size allows, otherwise shuffle-joined.
    """
    if not 0 <= radius < 64:
        raise ValueError(f"The radius must be from 0 to 63 bits, not {radius}.")
    shards_df = spill(_build_shard_forests(fingerprints_df, radius, shard_size))
    targets_df = shards_df.filter("shard < shards - 1").drop("shards")
    target_bytes = targets_df.select(F.sum(size("nodes")) * _BYTES_PER_NODE).first()[0]
    searches_df = shards_df.drop("shards").withColumn("probes", col("nodes"))
    if target_bytes:
        probes_df = shards_df.filter("shard > 0").selectExpr(
            "mask",
            "bucket",
            "nodes AS probes",
            "explode(sequence(0, shard - 1)) AS shard",
        )
        cross_shard_df = probes_df.hint("rebalance").join(
            broadcast_if_small(targets_df, target_bytes), ["mask", "bucket", "shard"]
        )
        searches_df = searches_df.unionByName(cross_shard_df)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask, *list_scalars in zip(*batch.columns, strict=True):
                probes, *forest_arrays = (
                    scalar.values.to_numpy() for scalar in list_scalars
                )
                forest = BKForest(*forest_arrays)
                nodes, inverse_idx = np.unique(
                    np.concatenate([probes, forest.nodes]), return_inverse=True
                )
                components = SpanningForest(nodes)
                for probe_idx, node_idx in forest.search(probes, mask.as_py(), radius):
                    components.add(
                        inverse_idx[probe_idx], inverse_idx[len(probes) + node_idx]
                    )
                if (is_non_root := nodes != (roots := components.anchors())).any():
                    yield pa.record_batch(
                        [nodes[is_non_root], roots[is_non_root]], ["a", "b"]
                    )

    return searches_df.select("mask", "probes", *BKForest._fields).mapInArrow(
        search_partition, "a long, b long"
    )


def _build_shard_forests(
    fingerprints_df: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return one row per shard with its forest. Keys are hashed into buckets, each of which is split into `shards`."""
    num_nodes = fingerprints_df.count()
    masks_sql = ", ".join(
        f"{mask}L"
        for mask in build_key_masks(num_nodes, radius, max(shard_size // 4, 1))
    )
    bucketed_df = fingerprints_df.selectExpr(
        "node", f"explode(array({masks_sql})) AS mask"
    ).selectExpr(
        "*", f"pmod(xxhash64(node & mask), {2 * num_nodes // shard_size + 1}) AS bucket"
    )
    shard_counts_df = bucketed_df.groupBy("mask", "bucket").agg(
        ceil(count("*") / shard_size).alias("shards")
    )
    members_df = (
        lookup_join(
            bucketed_df, shard_counts_df.filter("shards > 1"), ["mask", "bucket"]
        )
        .fillna(1, ["shards"])
        .groupBy(
            "mask",
            "bucket",
            "shards",
            expr("pmod(xxhash64(node, mask), shards) AS shard"),
        )
        .agg(collect_list("node").alias("members"))
    )

    @arrow_udf(", ".join(f"{field} array<long>" for field in BKForest._fields))
    def build_forests(node_lists: pa.Array, masks: pa.Array) -> pa.Array:
        forests = (
            BKForest.grow(row.values.to_numpy(), mask.as_py())
            for row, mask in zip(node_lists, masks, strict=True)
        )
        return pa.array(
            forests, pa.struct(dict.fromkeys(BKForest._fields, pa.list_(pa.int64())))
        )

    forests_df = limit_arrow_batch_size(members_df).withColumn(
        "forest", build_forests("members", "mask")
    )
    return forests_df.select("mask", "bucket", "shards", "shard", "forest.*")
