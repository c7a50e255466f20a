"""Predict each document's domain probabilities with naive Bayes on hashed words. Runs entirely in the JVM."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from tiffinhouse.functions.sql import named_exprs
from tiffinhouse.llm.corpus import document_key
from tiffinhouse.storage.scratch import spill

MAX_DOMAINS = 64
NUM_BUCKETS = 2**16

# Weight for interpolating each domain's word distribution with the cross-domain average, to avoid zero probabilities.
_SMOOTHING = 0.05
_WORDS_EXPR = r"split(text, '\\s+')"


@dataclass(frozen=True)
class DomainModel:
    """A domain classifier. `weights` has up to `NUM_BUCKETS` rows: a `slot` and a log-likelihood `w<k>` per domain."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame
    ending: int | None


def _word_bucket(ending: int | None) -> Column:
    return pmod(
        xxhash64(substring("word", -ending, ending) if ending else "word"), NUM_BUCKETS
    ).alias("slot")


def train_domain_model(
    labelled_df: DataFrame, ending: int | None = None
) -> DomainModel:
    """Train a `domain` classifier on all words in `text`. Rows with a null domain or no words are ignored.

    Args:
        ending: If set, hash only this many trailing characters of each word. Suffix features suit domains that differ
            in language or style rather than in topic, and need far fewer labels.
    """
    valid_df = labelled_df.select(col("domain").cast("string"), "text").filter(
        r"domain IS NOT NULL AND text RLIKE '\\S'"
    )
    words_df = valid_df.selectExpr(
        "domain", f"posexplode({_WORDS_EXPR}) AS (position, word)"
    )
    counts_df = spill(
        words_df.groupBy("domain", _word_bucket(ending)).agg(
            *named_exprs(words="count_if(word != '')", docs="count_if(position = 0)")
        )
    )
    totals = (
        counts_df.groupBy("domain")
        .sum("words", "docs")
        .orderBy("domain")
        .take(MAX_DOMAINS + 1)
    )
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"The labels name more than {MAX_DOMAINS} domains.")
    word_probs = [
        F.sum(when(col("domain") == name, col("words")).otherwise(0)) / n_words
        for name, n_words, _ in totals
    ]
    mean_prob = sum(word_probs, lit(0)) / max(len(word_probs), 1)
    log_ratios = [
        log((1 - _SMOOTHING) * prob / mean_prob + _SMOOTHING).alias(f"w{k}")
        for k, prob in enumerate(word_probs)
    ]
    weights_df = (
        counts_df.filter("words > 0")
        .groupBy("slot")
        .agg(count("*").alias("n_domains"), *log_ratios)
    )
    return DomainModel(
        [name for name, _, _ in totals],
        [math.log(n_docs) for _, _, n_docs in totals],
        weights_df,
        ending,
    )


def predict_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return `n_rows`, `n_tokens` (whitespace-delimited tokens per row) and `posteriors` for each document key `doc`.

    Posteriors follow the order of the model's domains and sum to 1. Because words are not independent, their summed
    log-likelihoods are divided by the square root of the word count. A null or blank text gets the priors.
    """
    domain_indices = range(len(model.domains))
    keyed_df = docs.select(document_key().alias("doc"), "text")
    key_cols = keyed_df.select("doc.*").columns
    words_df = keyed_df.select("doc.*", "text").selectExpr(
        *key_cols, f"posexplode_outer({_WORDS_EXPR}) AS (position, word)"
    )
    log_likelihoods_df = (
        words_df.withColumn("slot", when(col("word") != "", _word_bucket(model.ending)))
        .join(broadcast(model.weights), "slot", "left")
        .groupBy(*key_cols)
        .agg(
            *named_exprs(
                n_rows="count_if(nvl(position, 0) = 0)", n_words="count(slot)"
            ),
            *(
                F.sum(coalesce(f"w{k}", lit(0.0))).alias(f"w{k}")
                for k in domain_indices
            ),
        )
    )
    logits = [
        expr(f"w{k} / sqrt(greatest(n_words * n_rows, 1))") + model.log_priors[k]
        for k in domain_indices
    ]
    return (
        log_likelihoods_df.withColumn("logits", array(*logits).cast("array<double>"))
        .withColumn(
            "odds",
            array(
                *(expr(f"exp(logits[{k}] - array_max(logits))") for k in domain_indices)
            ),
        )
        .withColumn("total", sum((col("odds")[k] for k in domain_indices), lit(0.0)))
        .select(
            struct(*key_cols).alias("doc"),
            "n_rows",
            expr("n_words DIV n_rows AS n_tokens"),
            array(*(expr(f"odds[{k}] / total") for k in domain_indices))
            .cast("array<double>")
            .alias("posteriors"),
        )
    )
