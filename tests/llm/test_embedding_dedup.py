import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_tuples
from tests.llm.samples import (
    EMBEDDINGS_SCHEMA,
    find_connected_components,
    create_df,
    normalize_rows,
    write_corpus,
)
from tiffinhouse.llm.cells import assign_cells
from tiffinhouse.llm.embedding_dedup import (
    embedding_groups,
    group_near_duplicate_embeddings,
)


def brute_force_dedup(vectors):
    unit_vectors = normalize_rows(vectors.astype(np.float32).astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(unit_vectors)), zip(*np.triu(adjacency).nonzero(), strict=True)
    )
    return [
        (vec_id, int(degree), components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in enumerate(adjacency.sum(axis=1))
    ]


def make_vectors_with_similarity(rng, unit_vectors, cosines):
    """For each input vector, generate a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def test_near_threshold_pairs_have_high_recall_and_no_false_positives(spark, tmp_path):
    rng = np.random.default_rng(3)
    unit_vectors = normalize_rows(rng.normal(size=(4000, 64)))
    vectors = np.concatenate(
        [
            unit_vectors,
            3
            * make_vectors_with_similarity(
                rng, unit_vectors, rng.uniform(0.89, 0.92, len(unit_vectors))
            ),
        ]
    )
    result = embedding_groups(
        spark, write_corpus(tmp_path, embeddings=enumerate(vectors.tolist()))
    )
    assert result.dtypes[1:] == [
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    actual = collect_sorted_tuples(result)
    expected = brute_force_dedup(vectors)
    assert all(
        row == expected_row or row[1:] == (0, row[0], True)
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual) >= 0.97 * sum(row[1] for row in expected) > 4000
    )


@pytest.mark.parametrize("cells", [2000, 20_000])
def test_similar_pairs_share_a_cell_at_high_cell_counts(spark, cells):
    rng = np.random.default_rng(5)
    unit_vectors = normalize_rows(rng.normal(size=(3000, 64)))
    vectors = np.concatenate(
        [
            unit_vectors,
            make_vectors_with_similarity(
                rng, unit_vectors, np.full(len(unit_vectors), 0.91)
            ),
        ]
    )
    embeddings = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    centroids = normalize_rows(rng.normal(size=(cells, 64)))
    rows = sorted(
        assign_cells(embeddings, centroids, 0.9, overlap=2.0)
        .select("vec_id", "home", "cells")
        .collect()
    )
    pairs = zip(rows[: len(unit_vectors)], rows[len(unit_vectors) :], strict=True)
    assert np.mean([a.home in b.cells or b.home in a.cells for a, b in pairs]) >= 0.985


def test_dense_clusters_chains_and_duplicates_match_brute_force_across_blocks(
    spark, many_partitions
):
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.normal(size=(400, 8)))
    cluster = make_vectors_with_similarity(
        rng, np.repeat(base_vectors[:1], 300, axis=0), rng.uniform(0.94, 1, 300)
    )
    vectors = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                cluster,
                cluster[:50],
                np.repeat(base_vectors[1:2], 200, axis=0),
            ]
        )
    )
    embeddings = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    result = group_near_duplicate_embeddings(
        embeddings, cell_size=30, overlap=math.inf, block_size=64
    )
    assert collect_sorted_tuples(result) == brute_force_dedup(vectors)


def test_handles_edge_case_vectors_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        (2, [1.0, 0.0]),
        (2, [1.0, -0.0]),
        (1, [1e-30]),
        (3, [0.0, 1e30]),
        (None, [1.0, 0.0]),
    ]
    conflicting_columns = {
        name: lit(0) for name in ("node", "weight", "cell", "kept", "n_links", "digest")
    }
    embeddings = create_df(
        spark, [*rows, *enumerate(invalid_vectors, 10)], EMBEDDINGS_SCHEMA
    ).withColumns(conflicting_columns)
    expected_valid = [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 0, 3, True),
    ]
    assert collect_sorted_tuples(
        group_near_duplicate_embeddings(embeddings)
    ) == expected_valid + [(n, 0, n, True) for n in range(10, 17)]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert embedding_groups(spark, empty_corpus).collect() == []
