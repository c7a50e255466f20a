import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    create_df,
    prose,
    read_rows,
)
from tiffinhouse.llm.bk_trees import BKForest, find_hamming_edges, build_key_masks
from tiffinhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    simhash_groups,
)
from tiffinhouse.operators import joins


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = Counter(
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    )
    hashes = [
        (xxhash.xxh64_intdigest(shingle.encode(), 42), count)
        for shingle, count in shingles.items()
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes if h >> bit & 1) > shingles.total()
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def generate_clustered_fingerprints(count):
    """Generate unique signed 64-bit fingerprints, each either random or a few bit flips from an earlier one."""
    rng, values = random.Random(count), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        values.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(values[:40]) ^ flip_mask
        )
    return np.unique(np.array(values, np.uint64).view(np.int64))


def test_corpus_groups_match_brute_force(spark, corpus):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_rows(corpus, "documents", "doc_id", "text")
    }
    components = find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
        ],
    )
    result_df = simhash_groups(spark, corpus)
    assert result_df.columns == ["doc_id", "fingerprint", "component_id"]
    assert collect_sorted_tuples(result_df) == sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in components.items()
    )


def test_fingerprint_matches_reference_for_edge_cases_ties_and_long_texts():
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "One two",
        "one two three four five",
        "to be or not " * 40_000,
    ]:
        assert fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_bk_tree_keys_children_by_distance_and_finds_all_pairs():
    nodes = generate_clustered_fingerprints(400)
    forest = BKForest.grow(nodes, mask=0)
    values = nodes.tolist()
    assert sorted([*forest.roots, *forest.children]) == list(range(len(nodes)))
    for edge, child in zip(forest.edges, forest.children, strict=True):
        assert hamming_distance(values[edge // 65], values[child]) == edge % 65
    actual_pairs = [
        pair
        for level in forest.search(nodes, 0, 4)
        for pair in zip(*level, strict=True)
    ]
    indices = range(len(nodes))
    assert sorted(actual_pairs) == [
        (a, b)
        for a in indices
        for b in indices
        if hamming_distance(values[a], values[b]) <= 4
    ]


@pytest.mark.parametrize("count", [1, 10**7, 10**11])
def test_fingerprints_within_radius_share_bucket_key_at_any_corpus_size(count):
    rng = random.Random(0)
    masks = build_key_masks(count, 4, 256)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flip_mask & mask == 0 for mask in masks)


@pytest.mark.parametrize("radius, broadcast_bytes", [(4, 2**20), (4, 0), (6, 2**20)])
def test_skewed_buckets_preserve_connected_components(
    spark, many_partitions, monkeypatch, radius, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    nodes = generate_clustered_fingerprints(900).tolist()
    edges_df = find_hamming_edges(
        spark.createDataFrame(zip(nodes), "node long"), radius, shard_size=32
    )
    expected_pairs = [
        pair for pair in combinations(nodes, 2) if hamming_distance(*pair) <= radius
    ]
    assert find_connected_components(
        nodes, edges_df.collect()
    ) == find_connected_components(nodes, expected_pairs)
    assert (
        "BroadcastExchange" in edges_df._jdf.queryExecution().executedPlan().toString()
    ) == bool(broadcast_bytes)


def test_handles_null_texts_null_ids_and_duplicate_rows(spark):
    rows = [
        (5, None),
        (3, " "),
        (9, ""),
        (None, "a b"),
        (8, "A  B"),
        (8, "A  B"),
        (None, "alone"),
    ]
    result_df = find_near_duplicate_groups(create_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_tuples(result_df) == [
        (None, None),
        (None, 8),
        (3, 3),
        (5, 3),
        (8, 8),
        (8, 8),
        (9, 3),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other_text = (prose(random.Random(seed), 3000) for seed in (1, 2))
    rows = [
        (2, text),
        (2, text),
        (2, other_text),
        (None, "alone"),
        *((n, f"{text} {n}") for n in range(3, 60)),
    ]
    docs_df = create_df(spark, rows).withColumns(
        {name: lit(name) for name in ("row", "doc", "node", "count", "stays")}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (None, "alone"),
        *sorted([(2, text), (2, other_text)]),
    ]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert simhash_groups(spark, empty_corpus).collect() == []
