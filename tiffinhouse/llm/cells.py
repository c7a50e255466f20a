"""Partition embeddings into Voronoi cells with spherical k-means and find candidate cells for neighbour search."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, xxhash64

from tiffinhouse.llm.corpus import limit_arrow_batch_size
from tiffinhouse.llm.ragged import lengths_to_offsets, to_lists
from tiffinhouse.llm.vectors import to_matrix, normalize_rows
from tiffinhouse.storage.scratch import spill

# Centroids are broadcast, so they are capped at 32 MB. Beyond that limit, cells hold more vectors instead.
MAX_CENTROID_VALUES = 2**22
SAMPLES_PER_CELL = 64
ITERATIONS = 4
MIN_CELLS_TO_WIDEN = 128
_MAX_PRODUCTS_PER_CHUNK = 2**20


def iter_row_chunks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices that split a matrix product into chunks of bounded size."""
    chunk_size = max(_MAX_PRODUCTS_PER_CHUNK // max(num_columns, 1), 1)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def fit_centroids(
    vectors_df: DataFrame, cell_size: int, threshold: float
) -> np.ndarray:
    """Fit unit centroids to the `embedding` column, using a hash sample of about `SAMPLES_PER_CELL` rows per cell.

    Cells hold about `cell_size` vectors, or more when cell assignment would cost more than within-cell comparisons.
    """
    num_vectors, dim = vectors_df.selectExpr(
        "count(*)", "nvl(max(size(embedding)), 1)"
    ).first()
    num_cells = max(
        min(
            num_vectors // cell_size,
            2 * math.isqrt(num_vectors),
            MAX_CENTROID_VALUES // dim,
        ),
        1,
    )
    uniform_hash = xxhash64("embedding") / 2.0**64 + 0.5
    sample_df = spill(
        vectors_df.select("embedding").filter(
            uniform_hash * num_vectors <= num_cells * SAMPLES_PER_CELL
        )
    )
    seeds = (
        sample_df.orderBy(uniform_hash)
        .limit(num_cells)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    centroids = _deduplicate_seeds(normalize_rows(to_matrix(seeds, dim)), threshold)
    for _ in range(min(ITERATIONS, len(centroids))):
        centroids = _update_centroids(centroids, limit_arrow_batch_size(sample_df))
    return centroids


def _deduplicate_seeds(seeds: np.ndarray, threshold: float) -> np.ndarray:
    """Keep one seed per cluster of near-duplicates. Extra seeds would only split it into mutually adjacent cells."""
    keep_mask = np.ones(len(seeds), bool)
    for chunk in iter_row_chunks(len(seeds), len(seeds)):
        keep_mask[chunk] = ~np.tril(
            seeds[chunk] @ seeds[: chunk.stop].T >= threshold, chunk.start - 1
        ).any(axis=1)
    return seeds[keep_mask]


def _update_centroids(centroids: np.ndarray, sample_df: DataFrame) -> np.ndarray:
    """Run one k-means iteration, setting each centroid to the normalized sum of its assigned unit vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        for batch in batches:
            unit_vectors = normalize_rows(
                to_matrix(batch["embedding"], centroids.shape[1])
            )
            for chunk in iter_row_chunks(len(unit_vectors), len(centroids)):
                np.add.at(
                    sums,
                    (unit_vectors[chunk] @ centroids.T).argmax(axis=1),
                    unit_vectors[chunk],
                )
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"place": nonzero_idx, "sum": sums.flat[nonzero_idx]})

    totals = (
        sample_df.mapInArrow(compute_partial_sums, "place long, sum double")
        .groupBy("place")
        .agg(F.sum("sum"))
        .toArrow()
    )
    cell_sums = np.zeros_like(centroids)
    cell_sums.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return normalize_rows(
        np.where(cell_sums.any(axis=1, keepdims=True), cell_sums, centroids)
    )


def assign_cells(
    vectors_df: DataFrame, centroids: np.ndarray, threshold: float, overlap: float
) -> DataFrame:
    """Add each vector's nearest cell (`home`), all assigned `cells`, and whether it is in its nearest cell's `core`.

    If two vectors with cosine similarity `threshold` lie on opposite sides of a cell boundary, one is within half their
    distance of it. In high dimensions it is much closer, as only one component of their difference is normal to the
    boundary. A vector is assigned to every cell whose boundary is within `overlap / 2` standard deviations of that
    component.

    With more cells a pair can straddle more boundaries, and the largest such component grows as sqrt(log(cell count)).
    Above `MIN_CELLS_TO_WIDEN` cells, the overlap grows at the same rate to maintain recall.

    The core lies within half the threshold angle of the centroid, so any two vectors in it meet the threshold.
    """
    gram_matrix = centroids.T @ centroids
    effective_dim = (
        np.trace(gram_matrix) ** 2 / (gram_matrix**2).sum() if len(centroids) else 1
    )
    overlap_scale = math.sqrt(
        math.log(max(len(centroids), MIN_CELLS_TO_WIDEN), MIN_CELLS_TO_WIDEN)
    )
    margin = (
        math.sqrt(2 - 2 * threshold)
        / 2
        * min(overlap * overlap_scale / math.sqrt(effective_dim), 1)
    )
    core_threshold = math.sqrt((1 + threshold) / 2) + 1e-9

    def assign_chunk(unit_vectors: np.ndarray) -> pa.StructArray:
        similarities = unit_vectors @ centroids.T
        nearest_cells = similarities.argmax(axis=1)
        max_similarity = similarities.max(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[nearest_cells] @ centroids.T, 0)
        )
        within_margin = (
            max_similarity[:, None] - similarities <= margin * centroid_distances
        )
        cells = to_lists(
            within_margin.nonzero()[1], lengths_to_offsets(within_margin.sum(axis=1))
        )
        return pa.StructArray.from_arrays(
            [nearest_cells, cells, max_similarity >= core_threshold],
            ["home", "cells", "core"],
        )

    @arrow_udf("home long, cells array<long>, core boolean")
    def assign_batch(embeddings: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(to_matrix(embeddings, centroids.shape[1]))
        return pa.concat_arrays(
            [
                assign_chunk(unit_vectors[chunk])
                for chunk in iter_row_chunks(len(unit_vectors), len(centroids))
            ]
        )

    return (
        limit_arrow_batch_size(vectors_df)
        .withColumn("place", assign_batch("embedding"))
        .select(*vectors_df.columns, "place.*")
    )
