"""Score text quality with logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates (FTRL-Proximal; McMahan et al., 2013). In each epoch,
every task trains on its own partition starting from the shared optimiser state, and the resulting states are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from tiffinhouse.functions.sql import sum_columns
from tiffinhouse.llm.corpus import (
    in_fold,
    limit_arrow_batch_size,
    read_documents,
    read_table,
    valid_text,
)
from tiffinhouse.llm.labels import sample_quality_examples
from tiffinhouse.llm.ragged import slices_by_size
from tiffinhouse.llm.word_ngrams import SparseRows, hash_ngrams
from tiffinhouse.storage.scratch import checkpoint

QUALITY_THRESHOLD = 0.7
_HELD_OUT_FOLD, _FOLDS = 2, 4

# Each task transfers the full optimiser state every epoch, regardless of how few examples it has.
_EXAMPLES_PER_TASK = 8192


@dataclass(frozen=True)
class TrainingSettings:
    """Feature extraction settings and training hyperparameters.

    Attributes:
        bits: Number of feature hash bits. The model has `2 ** bits` weights and a bias, regardless of corpus size.
        longest_ngram: Maximum n-gram length, in words.
        max_examples: Maximum number of training labels, sampled by hash. Scoring still covers every row.
        epochs: Number of passes over the training examples.
        alpha, beta: The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
        l1, l2: L1 and L2 regularisation strengths.
    """

    bits: int = 20
    longest_ngram: int = 2
    max_examples: int = 40_000
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.3
    l1: float = 0.01
    l2: float = 0.01

    def features(self, texts: pa.Array) -> Iterator[tuple[slice, SparseRows]]:
        """Yield (row slice, sparse feature vectors) for the texts, in chunks to limit memory use."""
        for chunk in slices_by_size(texts):
            yield chunk, hash_ngrams(texts[chunk], self.bits, self.longest_ngram)

    def leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights, which minimise the cumulative regularised, linearised loss."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. `weights` holds one weight per hash bucket, followed by the bias."""

    settings: TrainingSettings
    weights: np.ndarray


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> QualityModel:
    """Train a classifier to predict `labels.quality` (0 or 1) from `docs.text`, joined on `doc_id`.

    Training examples are selected by `sample_quality_examples`. If there are none, every text scores 0.5.
    """
    texts_df = limit_arrow_batch_size(docs).select("doc_id", "text")
    labelled_df, n_labels = sample_quality_examples(
        texts_df, labels, settings.max_examples
    )
    train_df = checkpoint(
        labelled_df.repartition(n_labels // _EXAMPLES_PER_TASK + 1, "doc_id")
        .sortWithinPartitions(xxhash64("quality", "doc_id", "text"))
        .select(valid_text().alias("text"), "quality")
    )
    state = np.zeros((2, 2**settings.bits + 1), np.float32)
    n_examples = train_df.count()
    for _ in range(settings.epochs if n_examples else 0):
        deltas = (
            _train_epoch(train_df, state, settings)
            .groupBy("slot")
            .agg(*sum_columns("z", "n"))
            .toArrow()
        )
        state[:, deltas["slot"].to_numpy()] += (
            np.array([deltas["z"], deltas["n"]]) / n_examples
        )
    return QualityModel(settings, settings.leader(*state))


def _train_epoch(
    train_df: DataFrame, state: np.ndarray, settings: TrainingSettings
) -> DataFrame:
    """Run one epoch and return each partition's `z` and `n` deltas per hash bucket, weighted by its example count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (z, n), n_examples = state.astype(np.float64), 0
        for batch in batches:
            for chunk, features in settings.features(batch["text"]):
                for (start, stop), label in zip(
                    pairwise(features.offsets),
                    batch["quality"][chunk].to_numpy(),
                    strict=True,
                ):
                    indices = np.append(features.slots[start:stop], -1)
                    values = np.append(features.values[start:stop], 1)
                    old_z, old_n = z[indices], n[indices]
                    weights = settings.leader(old_z, old_n)
                    gradient = (_sigmoid(weights @ values) - label) * values
                    n[indices] = new_n = old_n + gradient**2
                    z[indices] = (
                        old_z
                        + gradient
                        - (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha * weights
                    )
            n_examples += len(batch)
        updated = np.flatnonzero(n != state[1])
        z_delta, n_delta = (
            np.array([z[updated], n[updated]]) - state[:, updated]
        ) * n_examples
        yield pa.record_batch(
            [updated.astype("i4"), z_delta.astype("f4"), n_delta.astype("f4")],
            ["slot", "z", "n"],
        )

    return train_df.mapInArrow(train_partition, "slot int, z float, n float")


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add or replace `output_col` with the predicted probability that each full text is high quality.

    Scores depend only on the text, so duplicates score the same. Null, empty and blank texts use only the bias.
    """
    settings = model.settings
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        logits = np.concatenate(
            [
                features.dot(broadcast_weights.value)
                for _, features in settings.features(texts)
            ]
        )
        return pa.array(_sigmoid(logits + float(broadcast_weights.value[-1])))

    return limit_arrow_batch_size(docs).withColumn(
        output_col, score_udf(valid_text(text_col))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and predicted label, holding out a quarter of the ids for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(_HELD_OUT_FOLD, _FOLDS)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )
