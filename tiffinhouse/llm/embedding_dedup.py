"""Find near-duplicate embeddings by comparing vectors within each k-means cell (Abbas et al., 2023).

A task holds at most two blocks of a cell, regardless of skew. Identical vectors are deduplicated first, near duplicates
clustered around a centroid are linked without pairwise comparison, and tasks emit only counts and spanning edges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    struct,
)

from tiffinhouse.functions.sql import named_exprs, sum_columns
from tiffinhouse.llm.cells import assign_cells, fit_centroids, iter_row_chunks
from tiffinhouse.llm.corpus import read_table
from tiffinhouse.llm.linking import SpanningForest, with_component_min
from tiffinhouse.llm.ragged import from_lists, offsets_to_row_indices
from tiffinhouse.llm.vectors import is_valid_vector, to_matrix, normalize_rows
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.storage.scratch import spill

COSINE_THRESHOLD = 0.9


def group_near_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    cell_size: int = 256,
    overlap: float = 2.0,
    block_size: int = 4096,
) -> DataFrame:
    """Group vectors into connected components, linking pairs found to have cosine similarity of at least `threshold`.

    Similarities use double precision, and shorter vectors are zero-padded. Rows with a null id, and vectors that are
    null, zero or have a null or non-finite element, are never linked. Duplicate rows are linked like any identical
    vectors. Columns other than `vec_id` and `embedding` are ignored.

    Args:
        overlap: How much neighbouring cells overlap, which controls recall; see `assign_cells`. With infinity,
            every matching pair is found.

    Returns:
        One row per input row: `vec_id`, `n_links` (the number of other rows linked directly), `component_id` (the
        smallest id in its component), and `kept` (whether it is the component's representative).
    """
    digest = struct(
        *named_exprs(high="xxhash64(1, embedding)", low="xxhash64(2, embedding)")
    )
    vectors_df = embeddings.select(col("vec_id").cast("long"), "embedding")
    grouped_df = (
        vectors_df.filter(is_valid_vector())
        .groupBy("embedding")
        .agg(*named_exprs(first_id="min(vec_id)", weight="count(*)"))
    )
    distinct_df = spill(grouped_df.withColumn("node", monotonically_increasing_id()))
    centroids = fit_centroids(distinct_df, cell_size, threshold)
    assigned_df = spill(
        assign_cells(distinct_df.drop("first_id"), centroids, threshold, overlap)
    )
    edges_df = spill(
        _compare_within_tiles(
            _assign_tiles(assigned_df, block_size), centroids.shape[1], threshold
        ).unionByName(_summarize_core_edges(assigned_df))
    )

    nodes_df = distinct_df.select("node", "first_id", "weight", digest.alias("digest"))
    components_df = (
        with_component_min(
            nodes_df,
            edges_df.selectExpr("node AS a", "anchor AS b"),
            "first_id",
            "component_id",
        )
        .join(edges_df.groupBy("node").agg(*sum_columns("n_links")), "node", "left")
        .selectExpr("digest", "nvl(n_links, 0) + weight - 1 AS n_links", "component_id")
    )
    valid_df = lookup_join(
        vectors_df.filter(is_valid_vector()).select("vec_id", digest.alias("digest")),
        components_df,
        "digest",
        "inner",
    )
    invalid_df = vectors_df.filter(~is_valid_vector()).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        valid_df.drop("digest")
        .unionByName(invalid_df)
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _assign_tiles(assigned_df: DataFrame, block_size: int) -> DataFrame:
    """Hash each cell into blocks, core blocks last, and replicate each vector to the tiles that include its block.

    A tile is a pair of blocks. Pairs of core blocks need no comparison and are skipped. The block counts are
    broadcast because they have only one row per centroid.
    """
    members_df = assigned_df.selectExpr("*", "explode(cells) AS cell").withColumn(
        "core", expr("core AND cell = home")
    )
    block_counts_df = members_df.groupBy("cell").agg(
        *named_exprs(
            outer=f"ceil(count_if(NOT core) / {block_size})",
            inner=f"ceil(count_if(core) / {block_size})",
        )
    )
    replicated_df = members_df.join(
        broadcast(block_counts_df.filter("outer > 0")), "cell"
    ).selectExpr(
        "*",
        "if(core, outer, 0) + pmod(xxhash64(node), if(core, inner, outer)) AS block",
        "explode(sequence(0, outer + if(core, 0, inner) - 1)) AS partner",
    )
    return replicated_df.select(
        *members_df.columns,
        "block",
        *named_exprs(low="least(block, partner)", high="greatest(block, partner)"),
    )


def _compare_within_tiles(tiles_df: DataFrame, dim: int, threshold: float) -> DataFrame:
    """Return each matched `node` per tile, with its count of linked rows `n_links` and its component root `anchor`."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        nodes, weights, home_cells, blocks = (
            tile[name].to_numpy() for name in ("node", "weight", "home", "block")
        )
        unit_vectors = normalize_rows(
            to_matrix(tile["embedding"].combine_chunks(), dim)
        )
        cells, offsets = from_lists(tile["cells"].combine_chunks())
        row_cell_keys = offsets_to_row_indices(offsets) << 32 | cells
        n_links = np.zeros(len(tile), np.int64)
        forest = SpanningForest(nodes)
        cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
        for query_block, candidate_block in sorted({(low, high), (high, low)}):
            query_rows = np.flatnonzero((blocks == query_block) & (home_cells == cell))
            candidate_rows = np.flatnonzero(blocks == candidate_block)
            candidate_matrix = unit_vectors[candidate_rows].T
            for chunk in iter_row_chunks(len(query_rows), len(candidate_rows)):
                a, b = (
                    unit_vectors[query_rows[chunk]] @ candidate_matrix >= threshold
                ).nonzero()
                a, b = query_rows[chunk][a], candidate_rows[b]
                # Count a pair found in both directions only once, from the smaller node id.
                is_canonical = (nodes[a] < nodes[b]) | ~np.isin(
                    a << 32 | home_cells[b], row_cell_keys
                )
                a, b = a[is_canonical], b[is_canonical]
                np.add.at(n_links, a, weights[b])
                np.add.at(n_links, b, weights[a])
                forest.add(a, b)
        return pa.table(
            {"node": nodes, "n_links": n_links, "anchor": forest.anchors()}
        ).filter(n_links > 0)

    return tiles_df.groupBy("cell", "low", "high").applyInArrow(
        compare_tile, "node long, n_links long, anchor long"
    )


def _summarize_core_edges(assigned_df: DataFrame) -> DataFrame:
    """Derive the edges within each cell's core from its totals, in the same schema as `_compare_within_tiles`."""
    core_df = assigned_df.filter("core")
    totals_df = core_df.groupBy("home").agg(
        *named_exprs(total="sum(weight)", anchor="min(node)")
    )
    return core_df.join(broadcast(totals_df), "home").selectExpr(
        "node", "total - weight AS n_links", "anchor"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's link count, component id and `kept` flag at a cosine similarity threshold of 0.9."""
    return group_near_duplicate_embeddings(read_table(spark, folder, "embeddings"))
