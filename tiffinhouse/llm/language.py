"""Identify the languages of texts, including multilingual ones (Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed character n-grams, and each text as a mixture of languages.
Expectation-maximisation fits the proportions for a set of languages. Greedy forward selection builds that set, starting
from the most likely language and adding others while the log-likelihood gain exceeds a penalty.
"""

import math
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    expr,
    lit,
    map_filter,
    map_values,
    size,
    struct,
)

from tiffinhouse.functions.sql import sum_columns
from tiffinhouse.llm.corpus import (
    in_fold,
    limit_arrow_batch_size,
    read_documents,
    valid_text,
)
from tiffinhouse.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_runs,
    slices_by_size,
)

UNDETERMINED = "und"
# Halfway between prose, which scores about 1, and known letters in an unseen order, which score about 0.5.
MIN_SCORE = 0.75
MAX_LANGUAGES = 256
_BITS = 17
_HELD_OUT_FOLD, _FOLDS = 0, 5

# Weight for interpolating each language's distribution with the cross-language average, to avoid zero probabilities.
_SMOOTHING = 0.02
# A language's rarest n-grams, up to this probability mass, are attributed to noise and mislabelled text.
_ATYPICAL_SHARE = 0.01
# An additional language must gain this many nats per n-gram, plus the log of the n-gram count.
_PENALTY_PER_NGRAM = 0.04
_MAX_STEPS, _TOLERANCE = 100, 1e-3

# Fibonacci hashing: an odd multiplier, 2^32 over the golden ratio, mixes every input bit into the product's high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LANGUAGE_MAP_TYPE = pa.map_(pa.string(), pa.float64())
_RESULT_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "shares": _LANGUAGE_MAP_TYPE,
        "scores": _LANGUAGE_MAP_TYPE,
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language likelihoods of each n-gram hash bucket, and a mask of the buckets typical of each language."""

    languages: list[str]
    likelihoods: np.ndarray
    typical: np.ndarray


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all n-grams and the row indices of their texts. Texts without letters yield none.

    Each letter or combining mark produces a unigram and a trigram centred on it. Text is lowercased, and all other
    characters are treated as spaces.
    """
    lowercased = pc.utf8_lower(texts)
    codepoints = np.frombuffer(
        f" {' '.join(lowercased.to_pylist())} ".encode("utf-32-le"), "<u4"
    )
    categories = np.zeros(sys.maxunicode + 1, np.uint8)
    distinct_codepoints = np.flatnonzero(np.bincount(codepoints))
    categories[distinct_codepoints] = [
        ord(unicodedata.category(chr(codepoint))[0])
        for codepoint in distinct_codepoints
    ]
    is_letter = categories[codepoints] == ord("L")
    offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
    in_word = is_letter | (categories[codepoints] == ord("M"))
    in_word[:-1] &= np.repeat(
        np.logical_or.reduceat(is_letter, offsets[:-1]), np.diff(offsets)
    )
    codepoints = codepoints * in_word
    centres = np.flatnonzero(in_word)
    unigram_hashes = codepoints * _HASH_MULTIPLIER
    trigram_hashes = (
        (unigram_hashes[:-2] >> 5 ^ codepoints[1:-1]) * _HASH_MULTIPLIER >> 5
        ^ ~codepoints[2:]
    ) * _HASH_MULTIPLIER
    buckets = np.array([unigram_hashes[centres], trigram_hashes[centres - 1]]) >> (
        32 - _BITS
    )
    return buckets, offsets_to_row_indices(centres.searchsorted(offsets))


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of `text` per `lang`. Rows with a null language or no letters are ignored.

    The model takes 640 kB per language regardless of corpus size. Exceeding `MAX_LANGUAGES` raises `ValueError`.
    """
    valid_df = labelled_df.select(
        col("lang").cast("string"), valid_text().alias("text")
    ).filter("lang IS NOT NULL")
    if valid_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(2**_BITS, np.int64))
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in slices_by_size(texts):
                    counts_by_lang[lang.as_py()] += np.bincount(
                        _hash_ngrams(texts[chunk])[0].ravel(), minlength=2**_BITS
                    )
        for lang, counts in counts_by_lang.items():
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(buckets)),
                    "slot": buckets,
                    "count": counts[buckets],
                }
            )

    partial_counts_df = limit_arrow_batch_size(valid_df).mapInArrow(
        count_ngrams, "lang string, slot long, count long"
    )
    table = (
        partial_counts_df.groupBy("lang", "slot").agg(*sum_columns("count")).toArrow()
    )
    languages = table["lang"].unique().sort()
    counts = np.zeros((2**_BITS, len(languages)), np.float32)
    counts[
        table["slot"].to_numpy(), pc.index_in(table["lang"], languages).to_numpy()
    ] = table["count"].to_numpy()
    probs = counts / counts.sum(axis=0, dtype=np.float64).astype(np.float32)
    mean_probs = (probs.sum(axis=1, keepdims=True) + 2.0**-_BITS) / (len(languages) + 1)
    return LanguageModel(
        languages.to_pylist(),
        (1 - _SMOOTHING) * probs + _SMOOTHING * mean_probs,
        _typical_bucket_mask(probs),
    )


def _typical_bucket_mask(distributions: np.ndarray) -> np.ndarray:
    """Return a mask of the buckets that hold nearly all of each column's probability mass.

    A nonzero count is not enough, because a large corpus fills every bucket.
    """
    sorted_probs = np.sort(distributions, axis=0)
    in_tail = sorted_probs.cumsum(axis=0, dtype=np.float64) <= _ATYPICAL_SHARE
    return distributions >= sorted_probs.min(axis=0, where=~in_tail, initial=1)


def fit_proportions(likelihoods: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Fit maximum-likelihood proportions of the `likelihoods` columns to relative n-gram frequencies, using EM."""
    proportions = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_MAX_STEPS):
        prev_proportions = proportions
        proportions = proportions * (
            frequencies / (likelihoods @ proportions) @ likelihoods
        )
        if np.abs(proportions - prev_proportions).max() < _TOLERANCE:
            break
    return proportions


def select_languages(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Select a text's languages by penalised likelihood and return their indices and proportions."""
    n_ngrams = counts.sum()
    frequencies = counts / n_ngrams
    penalty = _PENALTY_PER_NGRAM + math.log(n_ngrams) / n_ngrams
    selected, proportions = [
        int(np.argmax(frequencies @ np.log(likelihoods)))
    ], np.ones(1)
    while True:
        mixture = likelihoods[:, selected] @ proportions
        # By Jensen's inequality, a language's gain at any proportion is at most the log of its mean likelihood ratio.
        candidates = np.flatnonzero(
            frequencies / mixture @ likelihoods > math.exp(penalty)
        )
        subsets = [
            [*selected, language] for language in candidates if language not in selected
        ]
        fits = [
            fit_proportions(likelihoods[:, subset], frequencies) for subset in subsets
        ]
        gains = [
            frequencies @ np.log(likelihoods[:, subset] @ fit / mixture)
            for subset, fit in zip(subsets, fits)
        ]
        if max(gains, default=0) <= penalty:
            return selected, proportions
        selected, proportions = subsets[np.argmax(gains)], fits[np.argmax(gains)]


def _identify_batch(texts: pa.Array, model: LanguageModel) -> Iterator[tuple]:
    buckets, row_indices = _hash_ngrams(texts)
    distinct_keys, run_offsets = find_runs(
        np.sort(row_indices << _BITS | buckets, axis=None)
    )
    split_indices = distinct_keys.searchsorted(np.arange(1, len(texts)) << _BITS)
    for buckets, counts in zip(
        np.split(distinct_keys % 2**_BITS, split_indices),
        np.split(np.diff(run_offsets), split_indices),
        strict=True,
    ):
        if not (len(buckets) and model.languages):
            yield UNDETERMINED, 0.0, [], []
            continue
        likelihoods = model.likelihoods.take(buckets, axis=0).astype(np.float64)
        selected, proportions = select_languages(likelihoods, counts)
        likelihoods = likelihoods[:, selected]
        is_typical = model.typical.take(buckets, axis=0)[:, selected]
        typical_counts = proportions * (
            counts / (likelihoods @ proportions) @ (likelihoods * is_typical)
        )
        scores = np.minimum(typical_counts / counts.sum(), 1.0).tolist()
        top_index = proportions.argmax()
        names = [model.languages[language] for language in selected]
        yield names[top_index], scores[top_index], list(
            zip(names, proportions.tolist())
        ), list(zip(names, scores))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add the languages predicted from each full text as the struct column `output_col`, replacing it if it exists.

    `shares` maps the selected languages to their proportions, and `lang` is the one with the largest, with ties broken
    by name. `scores` are the proportions counting only n-grams that are typical of their language. `score` is the
    score of `lang`, so it is low for multilingual texts and unknown languages. Texts that are null or have no letters
    get `und` with score 0, as does every text if the model has no languages. Duplicate texts get the same result.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf(
        "lang string, score double, shares map<string, double>, scores map<string, double>"
    )
    def predict_languages(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**model_broadcast.value)
        return pa.array(
            [
                row
                for chunk in slices_by_size(texts)
                for row in _identify_batch(texts[chunk], local_model)
            ],
            _RESULT_TYPE,
        )

    return limit_arrow_batch_size(docs).withColumn(
        output_col, predict_languages(valid_text(text_col))
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep the documents whose scores for `languages` sum to at least `min_score`, preserving all columns.

    `languages` defaults to all of the model's languages. A text that mixes them is kept, however evenly it is split.
    Texts that are null or have no letters are always dropped. If the model has no languages, all other texts are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(docs.select("text", struct("*").alias("row")), model)
    allowed_languages = list(model.languages if languages is None else languages)
    scores = map_values(
        map_filter("language.scores", lambda lang, _: lang.isin(allowed_languages))
    )
    total_score = aggregate(scores, lit(0.0), lambda acc, score: acc + score)
    return scored_df.filter((size(scores) > 0) & (total_score >= min_score)).select(
        "row.*"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's languages. A fifth of the ids are held out of training for evaluation."""
    docs = read_documents(spark, folder)
    is_held_out = in_fold(_HELD_OUT_FOLD, _FOLDS)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        expr("language.lang AS lang_pred"),
        "language.score",
        "language.shares",
    )
