"""Approximate nearest neighbour search by inner product, using collision-counting LSH.

Each hash function is one random projection, stored as a sorted array. A vector collides with a query when it falls in
a window centred on the query's projection. Widening the windows simulates rehashing at a larger radius (virtual
rehashing), and vectors that reach the collision threshold are scored exactly (Gan et al., 2012; Huang et al., 2015).

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do not cause skew. Each
task holds one query block in memory and streams through many shards, building one index at a time. The neighbours
found so far bound the search radius in the next shard, and the task emits only the top k for each query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from tiffinhouse.llm.corpus import limit_arrow_batch_size, read_table
from tiffinhouse.llm.ragged import find_runs
from tiffinhouse.llm.vectors import is_valid_vector, to_matrix, normalize_rows
from tiffinhouse.storage.scratch import spill

_NUM_NEIGHBOURS = 20
_QUERY_STRIDE = 20
_MIN_RADIUS, _DIAMETER = 0.01, 2.0
_TRIAL_QUERIES = 16
_NUM_RUNS = 256
_ROUNDING_TOLERANCE = 1e-9
_RESULT_SCHEMA = "query_id long, vec_id long, score double"

# Sentinel shard id for query rows, so that they sort before all vector shards.
_QUERY_SHARD_ID = -1
# Limits each task to about 64 MB of queries and their neighbours, regardless of the vector dimension.
_VALUES_PER_BLOCK = 2**23
# Number of (query, shard) searches needed to justify the overhead of a task.
_SEARCHES_PER_TASK = 1024


@dataclass(frozen=True)
class SearchSettings:
    """Accuracy and partitioning settings for the search.

    Attributes:
        projections: Number of random projections. More projections produce fewer false-positive candidates.
        half_width: Half-width of a collision window, as a multiple of the search radius.
        recall: Probability that a vector exactly at the search radius becomes a candidate. Higher for closer vectors.
        growth: Maximum factor by which the radius grows in one round of virtual rehashing.
        shard_size: Approximate number of vectors per index.
        block_size: Approximate maximum number of queries per task.
    """

    projections: int = 128
    half_width: float = 1.8
    recall: float = 0.95
    growth: float = 1.1
    shard_size: int = 8192
    block_size: int = 65536
    seed: int = 42

    @property
    def threshold(self) -> int:
        """Minimum number of collisions for a vector to become a candidate."""
        prob = 2 * NormalDist().cdf(self.half_width) - 1
        collision_dist = NormalDist(
            self.projections * prob, math.sqrt(self.projections * prob * (1 - prob))
        )
        return math.ceil(collision_dist.inv_cdf(1 - self.recall))


class Neighbours(NamedTuple):
    """Ids and exact inner products of a query's top matches, nearest first."""

    ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)


class CollisionIndex:
    """LSH index over the sorted projections of one shard.

    An extra coordinate maps every vector onto the unit sphere. That coordinate is zero for queries, so minimising the
    distance on the sphere maximises the inner product of the original vectors (Neyshabur and Srebro, 2015).

    Each sorted array is split into at most `_NUM_RUNS` runs, with a prefix bitmap of the vectors before each boundary.
    Windows are expanded to whole runs, so the members of a window of any size are the XOR of two bitmaps.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, settings: SearchSettings
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._settings = settings
        self._threshold = settings.threshold
        scaled = vectors / np.abs(vectors).max()
        sq_norms = (scaled**2).sum(axis=1)
        self._scaled = scaled / np.sqrt(sq_norms.max())
        self._longest = np.abs(vectors).max() * np.sqrt(sq_norms.max())
        self._directions = _random_directions(vectors.shape[1] + 1, settings)
        projected = (
            self._directions
            @ np.column_stack([self._scaled, np.sqrt(1 - sq_norms / sq_norms.max())]).T
        )
        # Shift the projections into disjoint ranges so that all windows can be searched in a single sorted array.
        spacing = 2 * (
            math.sqrt(vectors.shape[1] + 1) + _DIAMETER * settings.half_width
        )
        self._shifts = spacing * np.arange(settings.projections)
        order = projected.argsort(axis=1)
        shifted = np.take_along_axis(projected, order, axis=1) + self._shifts[:, None]
        run_length = -(-len(ids) // _NUM_RUNS)
        starts = np.arange(0, len(ids), run_length)
        self._run_firsts = shifted[:, starts].ravel()
        self._run_lasts = shifted[:, np.append(starts[1:], 0) - 1].ravel()
        self._before = build_prefix_bitmaps(order, run_length)
        self._first_radius = self._usual_radius()

    def _usual_radius(self) -> float:
        """Estimate the k-th neighbour distance from a sample of the shard. Starting there saves search rounds."""
        products = np.sort(
            normalize_rows(self._vectors[:_TRIAL_QUERIES]) @ self._scaled.T
        )
        return max(
            _inner_product_to_distance(
                np.median(products[:, -min(self._k + 1, len(self._ids))])
            ),
            _MIN_RADIUS,
        )

    def candidates(
        self, query: np.ndarray, query_id: int, top_k: Neighbours = Neighbours()
    ) -> np.ndarray:
        """Return the indices of vectors that meet the collision threshold once the radius covers k neighbours.

        The `top_k` neighbours already found in other shards count towards k.
        """
        return self._verified(query, query_id, top_k)[0]

    def nearest(
        self, query: np.ndarray, query_id: int, top_k: Neighbours = Neighbours()
    ) -> Neighbours:
        """Merge this shard's candidates with the running `top_k` and return the k nearest."""
        indices, products = self._verified(query, query_id, top_k)
        indices = indices[products >= self._kth_largest(products) - _ROUNDING_TOLERANCE]
        ids = np.append(top_k.ids, self._ids[indices])
        # Unlike a matrix product, this rounds identical vectors the same way at any position, which preserves ties.
        scores = np.append(top_k.scores, (self._vectors[indices] * query).sum(axis=1))
        top_indices = np.lexsort((ids, -scores))[: self._k]
        return Neighbours(ids[top_indices], scores[top_indices])

    def _verified(
        self, query: np.ndarray, query_id: int, top_k: Neighbours
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate indices and their inner products with the query on the unit sphere."""
        unit_query = normalize_rows(query[None])[0]
        centres = self._directions[:, :-1] @ unit_query + self._shifts
        top_k_products = top_k.scores / (query @ unit_query) / self._longest
        radius = min(
            self._first_radius,
            max(
                _inner_product_to_distance(self._kth_largest(top_k_products)),
                _MIN_RADIUS,
            ),
        )
        unvisited = self._ids != query_id
        indices = []
        products = []
        while True:
            is_candidate = (
                radius >= _DIAMETER
                or self._collisions(centres, radius) >= self._threshold
            )
            new_indices = np.flatnonzero(unvisited & is_candidate)
            unvisited[new_indices] = False
            indices.append(new_indices)
            products.append(self._scaled.take(new_indices, axis=0) @ unit_query)
            kth_distance = _inner_product_to_distance(
                self._kth_largest(np.concatenate([top_k_products, *products]))
            )
            if kth_distance <= radius:
                return np.concatenate(indices), np.concatenate(products)
            radius = min(radius * self._settings.growth, kth_distance)

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count how many of the windows around `centres` contain each vector."""
        half_window = radius * self._settings.half_width
        low = self._run_lasts.searchsorted(centres - half_window)
        high = self._run_firsts.searchsorted(centres + half_window, "right")
        in_window = np.unpackbits(self._before[high] ^ self._before[low], axis=1)
        return in_window.sum(axis=0, dtype=np.min_scalar_type(len(centres)))[
            : len(self._ids)
        ]

    def _kth_largest(self, products: np.ndarray) -> float:
        return (
            np.partition(products, -self._k)[-self._k]
            if len(products) >= self._k
            else -math.inf
        )


def build_prefix_bitmaps(order: np.ndarray, run_length: int) -> np.ndarray:
    """Build a prefix-XOR bitmap of the vectors at each run boundary of the concatenated sorted arrays."""
    n_arrays, n_vectors = order.shape
    n_runs = -(-n_vectors // run_length)
    boundaries = (
        n_runs * np.arange(n_arrays)[:, None] + np.arange(n_vectors) // run_length + 1
    )
    bitmaps = np.zeros((n_arrays * n_runs + 1, -(-n_vectors // 64)), np.uint64)
    flat = bitmaps.view(np.uint8).ravel()
    np.add.at(
        flat,
        (boundaries * bitmaps[0].nbytes + order // 8).ravel(),
        (128 >> order % 8).astype(np.uint8).ravel(),
    )
    for previous, current in pairwise(bitmaps):
        current ^= previous
    return bitmaps.view(np.uint8)


def _inner_product_to_distance(product: float) -> float:
    return min(math.sqrt(max(2 - 2 * product, 0)), _DIAMETER)


def _random_directions(dim: int, settings: SearchSettings) -> np.ndarray:
    """Sample projection directions that give unit vectors variance 1, in orthogonal blocks to reduce redundancy."""
    rng = np.random.default_rng(settings.seed)
    basis_size = min(dim, settings.projections)
    bases = [
        np.linalg.qr(rng.normal(size=(dim, basis_size)))[0].T
        for _ in range(0, settings.projections, basis_size)
    ]
    return np.concatenate(bases)[: settings.projections] * math.sqrt(dim)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top k vectors by inner product for each query, or all vectors if there are fewer than k.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id. Rows with a
    null id are dropped, as are vectors that are null, zero or contain a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.

    Returns:
        `query_id`, 1-based `rank`, `vec_id` and double-precision `score`. Ties are broken by ascending id.
    """
    queries, vectors = _deduplicate_vectors(queries), _deduplicate_vectors(vectors)
    (n_queries, query_dim), (n_vectors, vector_dim) = (
        df.selectExpr("count(*)", "nvl(max(size(embedding)), 1)").first()
        for df in (queries, vectors)
    )
    dim = max(query_dim, vector_dim)
    n_shards = n_vectors // settings.shard_size + 1
    n_tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks, n_lanes = plan_task_grid(n_queries, n_vectors, dim, k, n_tasks, settings)

    query_df = queries.withColumn("shard", lit(_QUERY_SHARD_ID)).selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {n_blocks}) AS block",
        f"explode(sequence(0, {n_lanes - 1})) AS lane",
    )
    vector_df = vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), n_shards)
    ).selectExpr(
        "*",
        f"explode(sequence(0, {n_blocks - 1})) AS block",
        f"shard % {n_lanes} AS lane",
    )
    partitioned_df = query_df.unionByName(vector_df).repartitionById(
        n_blocks * n_lanes, expr(f"int(block * {n_lanes} + lane)")
    )
    sorted_df = (
        limit_arrow_batch_size(partitioned_df)
        .select("shard", "vec_id", "embedding")
        .sortWithinPartitions("shard", "vec_id")
    )
    candidates_df = sorted_df.mapInArrow(
        lambda batches: _search_partition(batches, dim, k, settings), _RESULT_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def plan_task_grid(
    n_queries: int,
    n_vectors: int,
    dim: int,
    k: int,
    n_tasks: int,
    settings: SearchSettings,
) -> tuple[int, int]:
    """Return the number of query blocks and lanes (groups of shards) for a grid of about `n_tasks` tasks.

    Each vector is shuffled once per block, and each query with its neighbours once per lane. Total shuffle volume is
    lowest when the two are equal. Extra blocks are used only if the queries would not otherwise fit in a task.
    """
    n_shards = n_vectors // settings.shard_size + 1
    values_per_query = dim + 3 * k
    n_tasks = min(n_tasks, n_queries * n_shards // _SEARCHES_PER_TASK + 1)
    min_blocks = (
        n_queries // min(settings.block_size, _VALUES_PER_BLOCK // values_per_query + 1)
        + 1
    )
    balanced_blocks = round(
        math.sqrt(n_tasks * n_queries * values_per_query / max(n_vectors * dim, 1))
    )
    n_blocks = max(min_blocks, min(balanced_blocks, n_tasks))
    return n_blocks, min(math.ceil(n_tasks / n_blocks), n_shards)


def _search_partition(
    batches: Iterator[pa.RecordBatch], dim: int, k: int, settings: SearchSettings
) -> Iterator[pa.RecordBatch]:
    """Find each query's top k neighbours within one partition. Query rows must precede the vector shards."""
    top_k: list[Neighbours] = []
    for shard_id, batch in _group_by_shard(batches):
        ids = batch["vec_id"].to_numpy()
        matrix = to_matrix(batch["embedding"], dim)
        if shard_id == _QUERY_SHARD_ID:
            query_ids, queries, top_k = ids, matrix, [Neighbours()] * len(ids)
        elif top_k:
            top_k = list(
                map(
                    CollisionIndex(ids, matrix, k, settings).nearest,
                    queries,
                    query_ids,
                    top_k,
                )
            )
    if top_k:
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbours.ids) for neighbours in top_k]
        )
        yield pa.record_batch(
            [repeated_query_ids, *map(np.concatenate, zip(*top_k, strict=True))],
            ["query_id", "vec_id", "score"],
        )


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(find_runs(batch["shard"].to_numpy())[1])
    )
    for shard_id, shard_batches in groupby(runs, lambda run: run["shard"][0].as_py()):
        yield shard_id, pa.concat_batches(list(shard_batches))


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(is_valid_vector()).select(
        col("vec_id").cast("long"), "embedding"
    )
    return spill(valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % _QUERY_STRIDE == 0),
        embeddings,
        _NUM_NEIGHBOURS,
    )
