from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_tuples
from tests.llm.samples import EMBEDDINGS_SCHEMA, create_df, read_rows, normalize_rows
from tiffinhouse.llm.neighbours import (
    CollisionIndex,
    SearchSettings,
    build_prefix_bitmaps,
    embedding_neighbours,
    find_nearest_neighbours,
    plan_task_grid,
)


def recall(result_df, rows, k=20):
    """Check the ranks and scores against a brute-force search, then return the mean recall@k."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    neighbours_by_query = defaultdict(list)
    recalls = []
    for query_id, *neighbour in collect_sorted_tuples(result_df):
        neighbours_by_query[query_id].append(neighbour)
    assert list(neighbours_by_query) == sorted(ids[ids % 20 == 0])
    for query_id, neighbours in neighbours_by_query.items():
        scores = dict(
            zip(ids, (vectors * vectors[ids == query_id]).sum(axis=1), strict=True)
        )
        del scores[query_id]
        ranking = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        ranks, vec_ids, actual_scores = zip(*neighbours, strict=True)
        assert ranks == tuple(range(1, k + 1)) and list(vec_ids) == [
            vec_id for vec_id in ranking if vec_id in vec_ids
        ]
        assert actual_scores == pytest.approx(
            [scores[vec_id] for vec_id in vec_ids], rel=1e-12
        )
        recalls.append(len(set(vec_ids) & set(ranking[:k])) / k)
    return np.mean(recalls)


def test_recall_on_corpus(spark, corpus):
    result_df = embedding_neighbours(spark, corpus)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(result_df, read_rows(corpus, "embeddings", "vec_id", "embedding"))
        >= 0.95
    )


def test_recall_across_shards_and_blocks_with_varying_norms_and_duplicates(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32)) * rng.lognormal(0, 0.3, (3000, 1))
    vectors[::3] = vectors[0] * 2
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"),
        embeddings_df,
        20,
        SearchSettings(shard_size=700, block_size=60),
    )
    assert recall(result_df, rows) >= 0.95


def test_recall_with_many_shards_per_task_and_small_arrow_batches(spark, set_conf):
    set_conf(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.execution.arrow.maxBytesPerBatch": "20000",
        }
    )
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 32)) * rng.lognormal(0, 0.3, (6000, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"),
        embeddings_df,
        20,
        SearchSettings(shard_size=400),
    )
    assert recall(result_df, rows) >= 0.95


def test_known_neighbours_prune_candidates_in_next_shard():
    rng = np.random.default_rng(4)
    query = rng.normal(size=64)
    far_vectors = normalize_rows(rng.normal(size=(4000, 64)))
    near_vectors = normalize_rows(query + 0.3 * rng.normal(size=(30, 64)))
    known_neighbours = CollisionIndex(
        np.arange(30), near_vectors, 20, SearchSettings()
    ).nearest(query, -1)
    index = CollisionIndex(np.arange(30, 4030), far_vectors, 20, SearchSettings())
    assert (
        len(index.candidates(query, -1)) >= 20
        and len(index.candidates(query, -1, known_neighbours)) == 0
    )
    assert (
        index.nearest(query, -1, known_neighbours).ids.tolist()
        == known_neighbours.ids.tolist()
    )


def test_vector_replication_grows_only_when_queries_exceed_task_capacity():
    grids = [
        plan_task_grid(size // 20, size, 64, 20, 200, SearchSettings())
        for size in (0, 10**6, 5 * 10**6, 10**8)
    ]
    assert grids == [(1, 1), (4, 50), (4, 50), (77, 3)]
    num_blocks, _ = plan_task_grid(50_000, 10**6, 4096, 20, 200, SearchSettings())
    assert 50_000 / num_blocks * 4096 * 8 <= 64 * 2**20


@pytest.mark.parametrize(("size", "run"), [(1, 1), (7, 1), (64, 8), (131, 5)])
def test_prefix_bitmap_xor_selects_members_in_range(size, run):
    rng = np.random.default_rng(size)
    num_runs = -(-size // run)
    permutations = np.array([rng.permutation(size) for _ in range(3)])
    prefix_bitmaps = build_prefix_bitmaps(permutations, run)
    for i, members in enumerate(permutations):
        for low, high in np.sort(rng.integers(0, num_runs + 1, (30, 2))):
            range_mask = np.unpackbits(
                prefix_bitmaps[i * num_runs + low] ^ prefix_bitmaps[i * num_runs + high]
            )
            assert np.flatnonzero(range_mask).tolist() == sorted(
                members[low * run : high * run]
            )


@pytest.mark.parametrize("size", [1, 19, 257, 1000])
@pytest.mark.parametrize("sign", [1, -1])
def test_breaks_ties_by_id_for_positive_and_negative_scores(size, sign):
    vector = np.random.default_rng(size).normal(size=5)
    index = CollisionIndex(
        np.arange(size)[::-1], np.tile(vector, (size, 1)), 20, SearchSettings()
    )
    assert index.nearest(sign * vector, 0).ids.tolist() == list(range(1, size))[:20]


def test_candidate_set_stays_small_on_unclustered_vectors():
    vectors = normalize_rows(np.random.default_rng(2).normal(size=(8000, 64)))
    index = CollisionIndex(np.arange(8000), vectors, 20, SearchSettings())
    candidates = [
        index.candidates(vectors[query_id], query_id) for query_id in range(100, 200)
    ]
    exact_neighbours = np.argsort(-vectors[100:200] @ vectors.T)[:, 1:21]
    assert np.mean([len(candidate_ids) for candidate_ids in candidates]) < 0.2 * len(
        vectors
    )
    assert (
        np.mean(
            [
                np.isin(true_ids, candidate_ids)
                for true_ids, candidate_ids in zip(
                    exact_neighbours, candidates, strict=True
                )
            ]
        )
        >= 0.95
    )


def test_handles_invalid_duplicate_and_tied_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0]),
        (4, [-1.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    conflicting_columns = {name: lit(0) for name in ("rank", "score", "shard", "block")}
    embeddings_df = create_df(
        spark, [*rows, *enumerate(invalid_vectors, 10)], EMBEDDINGS_SCHEMA
    ).withColumns(conflicting_columns)
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id = 1 OR vec_id >= 10"), embeddings_df, 20
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert (
        find_nearest_neighbours(embeddings_df, embeddings_df.filter("vec_id = 1"), 20)
        .filter("query_id = 1")
        .collect()
        == []
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert embedding_neighbours(spark, empty_corpus).collect() == []
