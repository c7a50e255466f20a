"""Resample a corpus to match target domain weights, with soft assignment of documents to domains.

A document with t tokens, posteriors p and sampling rate r contributes an expected r * t * p[k] tokens to domain k.
Projected gradient descent with momentum fits the rates to minimise the squared errors of those totals, each relative to
the domain's original size. Each step is one aggregation over a narrow table and collects only one value per domain.
Runs entirely in the JVM.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    signum,
    when,
    xxhash64,
)

from tiffinhouse.llm.corpus import key_by_document, read_documents, read_table
from tiffinhouse.llm.domains import (
    DomainModel,
    predict_domain_posteriors,
    train_domain_model,
)
from tiffinhouse.llm.labels import sample_quality_examples
from tiffinhouse.storage.scratch import spill

LOW_QUALITY = "low quality"
MAX_EXAMPLES = 100_000
_STEPS_PER_SPILL = 8


@dataclass(frozen=True)
class MixtureConfig:
    """The target mixture and optimizer settings.

    Attributes:
        weights: Each domain's relative share of the tokens. Domains without labels are ignored.
        other_weight: The default weight for domains not listed in `weights`.
        size: The mixture's token count as a multiple of the corpus token count.
        max_rate: Optional upper bound on each document's sampling rate. Targets that it makes infeasible are
            approximated and reported as missed.
        tolerance: The acceptable relative error in each domain.
        max_steps: The maximum number of gradient descent steps.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 0.0
    size: float = 1.0
    max_rate: float = math.inf
    tolerance: float = 1e-3
    max_steps: int = 200
    seed: int = 42

    def targets(self, domains: Sequence[str], total_tokens: float) -> list[float]:
        """Return the target token count for each domain."""
        weights = [self.weights.get(domain, self.other_weight) for domain in domains]
        if weights and (min(weights) < 0 or not sum(weights)):
            raise ValueError(
                f"The weights of {', '.join(domains)} must not be negative, nor all be zero."
            )
        return [self.size * total_tokens * weight / sum(weights) for weight in weights]


# English gets twice the weight of each other language, and low-quality text is heavily downweighted.
BALANCED_LANGUAGES = MixtureConfig({"en": 2.0, LOW_QUALITY: 0.1}, other_weight=1.0)


class MixtureTargetError(UserWarning):
    """Warning issued when the fitted rates miss the token target of at least one domain."""


class Mixture(NamedTuple):
    """The fitted sampling rates, with the target and expected token counts per domain.

    `rates` has the columns of `predict_domain_posteriors`, the `rate`, and the integer `copies` sampled from it.
    `missed` maps each domain outside tolerance to its token surplus (positive) or shortfall (negative).
    """

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    missed: dict[str, float]


def fit_mixture(docs: DataFrame, model: DomainModel, config: MixtureConfig) -> Mixture:
    """Fit a nonnegative sampling rate for each document, with no upper bound unless `config.max_rate` is set.

    All rates start at `config.size` and change only as much as the targets require. Null and blank texts have no
    tokens and keep the initial rate, as do all documents if the model has no domains. Identical texts get equal rates,
    and every duplicate row counts. `copies` is the rate stochastically rounded using a hash of the document key.

    A target can be infeasible, for example when no document belongs to its domain. Every missed target, whatever the
    cause, is reported in `Mixture.missed` and in a `MixtureTargetError` warning.
    """
    initial_rate = lit(float(min(config.size, config.max_rate)))
    state_df = spill(predict_domain_posteriors(docs, model)).withColumns(
        {"rate": initial_rate, "earlier": initial_rate}
    )
    domain_sizes = _expected_tokens(state_df.withColumn("rate", lit(1.0)), model)
    targets = config.targets(model.domains, sum(domain_sizes))
    totals = prev_totals = [
        min(config.size, config.max_rate) * size for size in domain_sizes
    ]

    def compute_loss(token_counts: Sequence[float]) -> float:
        return sum(
            (count - target) ** 2 / size
            for count, target, size in zip(token_counts, targets, domain_sizes)
            if size >= 1
        )

    def find_deviations(
        values: Sequence[float], reference: Sequence[float], tolerance: float
    ) -> dict[str, float]:
        limits = (
            tolerance * (target or size) for target, size in zip(targets, domain_sizes)
        )
        return {
            domain: a - b
            for domain, a, b, limit in zip(model.domains, values, reference, limits)
            if abs(a - b) > limit
        }

    def has_stalled(current: Sequence[float], previous: Sequence[float]) -> bool:
        # A step that is small relative to the targets is still progress if it meaningfully reduces the remaining loss.
        min_progress = config.tolerance / 20
        return not find_deviations(current, previous, min_progress) and compute_loss(
            previous
        ) - compute_loss(current) <= min_progress * compute_loss(current)

    steps_since_restart = 0
    for step in range(1, config.max_steps + 1):
        if not find_deviations(totals, targets, config.tolerance) or (
            steps_since_restart and has_stalled(totals, prev_totals)
        ):
            break
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = [
            current + momentum * (current - previous)
            for current, previous in zip(totals, prev_totals)
        ]
        residuals = [
            (count - target) / size if size >= 1 else 0.0
            for count, target, size in zip(lookahead, targets, domain_sizes)
        ]
        state_df = _apply_gradient_step(state_df, residuals, momentum, config.max_rate)
        state_df = state_df if step % _STEPS_PER_SPILL else spill(state_df)
        prev_totals, totals = totals, _expected_tokens(state_df, model)
        steps_since_restart = (
            steps_since_restart + 1
            if compute_loss(totals) <= compute_loss(prev_totals)
            else 0
        )

    if missed := find_deviations(totals, targets, config.tolerance):
        details = ", ".join(
            f"{domain} by {deviation:+,.1f}" for domain, deviation in missed.items()
        )
        warnings.warn(
            f"The mixture misses its token targets: {details}.",
            MixtureTargetError,
            stacklevel=2,
        )

    copies = floor(
        col("rate")
        + shiftrightunsigned(xxhash64("doc", lit(config.seed)), 32) / 2.0**32
    )
    rates_df = state_df.drop("earlier").withColumn("copies", copies.cast("int"))
    return Mixture(
        rates_df,
        dict(zip(model.domains, targets)),
        dict(zip(model.domains, totals)),
        missed,
    )


def _expected_tokens(state_df: DataFrame, model: DomainModel) -> list[float]:
    sum_exprs = [
        f"nvl(sum(rate * n_rows * n_tokens * posteriors[{k}]), 0)"
        for k in range(len(model.domains))
    ]
    return list(state_df.selectExpr(*sum_exprs).first()) if sum_exprs else []


def _apply_gradient_step(
    state_df: DataFrame, residuals: Sequence[float], momentum: float, max_rate: float
) -> DataFrame:
    """Update each rate along its negative per-token gradient, then clip it to [0, `max_rate`].

    Residuals are relative to the original domain sizes, so the curvature is at most 1 and a step size of 1 is safe.
    """
    gradient = signum("n_tokens") * sum(
        col("posteriors")[k] * residual for k, residual in enumerate(residuals)
    )
    updated_rate = col("rate") + momentum * (col("rate") - col("earlier")) - gradient
    clipped_rate = least(greatest(updated_rate, lit(0.0)), lit(max_rate))
    return state_df.withColumns({"rate": clipped_rate, "earlier": col("rate")})


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row of `docs` by its number of `copies` in the mixture, preserving all columns."""
    copies_df = mixture.rates.filter("copies > 0").select("doc", "copies")
    joined_df = key_by_document(docs).join(copies_df.hint("shuffle_hash"), "doc")
    return joined_df.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def train_language_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainModel:
    """Train a model with one domain for text labelled low `quality` and one per `lang` of the high-quality text.

    At most `max_examples` labels are used, sampled by `sample_quality_examples`.
    """
    labelled_df, _ = sample_quality_examples(
        docs.select("doc_id", "text", "lang"), labels, max_examples
    )
    domain = when(col("quality") == 0, LOW_QUALITY).otherwise(col("lang"))
    return train_domain_model(labelled_df.withColumn("domain", domain), ending=3)


def domain_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for the `BALANCED_LANGUAGES` mixture."""
    docs = read_documents(spark, folder)
    model = train_language_quality_model(docs, read_table(spark, folder, "labels"))
    posteriors = map_from_arrays(
        lit(model.domains).cast("array<string>"), "posteriors"
    ).alias("posteriors")
    rates_df = fit_mixture(docs, model, BALANCED_LANGUAGES).rates
    return rates_df.select("doc.doc_id", "n_tokens", posteriors, "rate", "copies")
