import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_tuples
from tests.llm.samples import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    junk,
    prose,
    read_rows,
    write_corpus,
)
from tiffinhouse.llm.labels import sample_quality_examples
from tiffinhouse.llm.quality import (
    TrainingSettings,
    quality_scores,
    score_quality,
    train_quality_model,
)
from tiffinhouse.llm.word_ngrams import hash_ngrams


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def generate_labelled_rows(count):
    rng = random.Random(7)
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(count)]
    return [
        (doc_id, (prose if label else junk)(rng, 80)) for doc_id, label in labels
    ], labels


def test_predicts_held_out_labels(spark, corpus):
    labels = dict(read_rows(corpus, "labels", "doc_id", "quality"))
    result_df = quality_scores(spark, corpus)
    assert result_df.dtypes[1:] == [
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = result_df.collect()
    assert len(rows) == 1000
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_held_out_labels_and_metadata_columns_do_not_affect_scores(
    spark, tmp_path_factory
):
    docs, labels = generate_labelled_rows(60)
    flipped_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in labels
    ]
    docs_with_metadata = [
        (*row, str(label), str(label))
        for row, (_, label) in zip(docs, labels, strict=True)
    ]
    folders = (
        write_corpus(tmp_path_factory.mktemp("q"), *tables)
        for tables in ((docs, labels), (docs_with_metadata, flipped_labels))
    )
    expected, actual = (
        collect_sorted_tuples(quality_scores(spark, folder)) for folder in folders
    )
    assert expected == actual


def test_weights_match_reference_ftrl_updates(spark):
    text = "One example, one. ONE"
    settings = TrainingSettings(bits=8, l1=0.3)
    vector = hash_ngrams(pa.array([text]), settings.bits, settings.longest_ngram)
    features = {**dict(zip(vector.slots, vector.values, strict=True)), 256: 1.0}
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(slot):
        denominator = (
            settings.beta + math.sqrt(n[slot])
        ) / settings.alpha + settings.l2
        return (
            0.0
            if abs(z[slot]) <= settings.l1
            else (math.copysign(settings.l1, z[slot]) - z[slot]) / denominator
        )

    for _ in range(settings.epochs):
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        compute_weight(slot) * value for slot, value in features.items()
                    )
                )
            )
            - 1
        )
        for slot, value in features.items():
            gradient = error * value
            sigma = (
                math.sqrt(n[slot] + gradient**2) - math.sqrt(n[slot])
            ) / settings.alpha
            z[slot] += gradient - sigma * compute_weight(slot)
            n[slot] += gradient**2
    model = train_quality_model(
        create_df(spark, [(1, text)]),
        create_df(spark, [(1, 1)], LABELS_SCHEMA),
        settings,
    )
    assert model.weights == pytest.approx(
        [compute_weight(slot) for slot in range(257)], abs=1e-5
    )
    assert 0 < np.count_nonzero(model.weights) < len(features)


def test_feature_vector_is_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS[1:], "a", "a b"]
    batch_vectors = hash_ngrams(pa.array(texts), 12, 3)
    for text, slots in zip(
        texts, np.split(batch_vectors.slots, batch_vectors.offsets[1:-1]), strict=True
    ):
        single_vector = hash_ngrams(pa.array([text]), 12, 3)
        assert slots.tolist() == single_vector.slots.tolist()
        assert (single_vector.values**2).sum() == pytest.approx(
            1 if text.strip() else 0
        )


def test_distributed_training_and_scoring_handle_edge_case_rows(spark):
    rng, (docs, labels) = random.Random(8), generate_labelled_rows(9000)
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (-1, None),
        (-2, ""),
        (-3, prose(rng, 200_000)),
    ] * 2
    labels += [(-1, 0), (None, 1), (1, None), (2, 7), (3, 1), (5, 0), (99_999, 0)]
    model = train_quality_model(
        create_df(spark, docs + edge_case_rows).withColumn("quality", lit(0)),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    inference_df = create_df(
        spark, [*edge_case_rows, (-4, junk(rng, 100_000))]
    ).withColumn("score", lit("taken"))
    rows = score_quality(inference_df, model).select("doc_id", "score").collect()
    assert len(rows) == len(edge_case_rows) + 1 and all(
        0 <= score <= 1 for _, score in rows
    )
    scores = dict(rows)
    assert scores[-1] == scores[-2] and scores[-4] < 0.3 and scores[-3] > 0.7


def test_sampled_examples_are_unique_and_capped(spark):
    docs, labels = generate_labelled_rows(900)
    examples_df, count = sample_quality_examples(
        create_df(spark, docs), create_df(spark, labels * 2, LABELS_SCHEMA), at_most=50
    )
    assert (
        examples_df.select("doc_id").distinct().count()
        == examples_df.count()
        == count
        == 50
    )


def test_handles_unlabelled_and_empty_corpora(spark, tmp_path, empty_corpus):
    assert [
        row[2:]
        for row in quality_scores(
            spark, write_corpus(tmp_path, [(1, "A text.")])
        ).collect()
    ] == [(0.5, 0)]
    assert quality_scores(spark, empty_corpus).collect() == []
