import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    read_rows,
    write_corpus,
)
from tiffinhouse.llm.domains import train_domain_model
from tiffinhouse.llm.mixing import (
    BALANCED_LANGUAGES,
    MixtureTargetError,
    MixtureConfig,
    domain_mixing_rates,
    fit_mixture,
    resample,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    rows = [(None, prose(rng, 300, lang), None, lang) for lang in LANGUAGES * 20] + [
        (1, "a"),
        (2, " ", None, "blank"),
    ]
    return train_domain_model(
        create_df(spark, rows).withColumnRenamed("source", "domain")
    )


def test_corpus_mixture_meets_targets_without_python_udfs(spark, corpus):
    result_df = domain_mixing_rates(spark, corpus)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    docs = read_rows(corpus, "documents", "doc_id", "text", "lang")
    assert {doc_id: len(text.split()) for doc_id, text, _ in docs} == {
        doc_id: row.n_tokens for doc_id, row in rows_by_id.items()
    }
    total_tokens = sum(row.n_tokens for row in rows_by_id.values())
    for domain, weight in {
        "en": 2,
        "de": 1,
        "es": 1,
        "fr": 1,
        "low quality": 0.1,
    }.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posteriors[domain]
            for row in rows_by_id.values()
        )
        assert expected_tokens == pytest.approx(total_tokens * weight / 5.1, rel=2e-3)
    assert all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1
        for row in rows_by_id.values()
    )

    labels = dict(read_rows(corpus, "labels", "doc_id", "quality"))
    predicted_domains = {
        doc_id: max(row.posteriors, key=row.posteriors.get)
        for doc_id, row in rows_by_id.items()
    }
    assert (
        np.mean(
            [
                predicted_domains[doc_id] in (lang, "low quality")
                for doc_id, _, lang in docs
                if doc_id not in labels
            ]
        )
        > 0.98
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_soft_assignment_rates_match_projected_gradient_descent(spark, model):
    rng = random.Random(15)
    texts = [
        " ".join(prose(rng, 1, lang) for lang in rng.choices(LANGUAGES, [5, 2, 1], k=4))
        for _ in range(600)
    ]
    config = MixtureConfig({"aa": 2, "bb": 4, "cc": 4}, size=0.8, max_rate=3.0)
    mixture = fit_mixture(create_df(spark, enumerate(texts)), model, config)
    rows = mixture.rates.collect()
    posteriors = np.array([row.posteriors for row in rows])
    rates = np.full(len(rows), 0.8)
    tokens = 4 * posteriors
    targets = 0.8 * 2400 * np.array([0.2, 0.4, 0.4])
    for _ in range(3000):
        rates = (
            rates - posteriors @ ((rates @ tokens - targets) / tokens.sum(axis=0))
        ).clip(0, 3)
    assert list(mixture.expected.values()) == pytest.approx(rates @ tokens, rel=5e-3)
    assert [row.rate for row in rows] == pytest.approx(rates, abs=0.1)
    assert (rates.min(), rates.max()) == (0, 3) and np.median(
        posteriors.max(axis=1)
    ) < 0.95


def test_resampled_sources_match_target_weights(spark, model, many_partitions):
    rng = random.Random(16)
    rows = [
        (n, prose(rng, 60, lang), None, lang)
        for n, lang in enumerate(rng.choices(LANGUAGES, [7, 2, 1], k=3000))
    ]
    docs_df = create_df(spark, rows + rows[:500]).withColumns(
        {name: lit(0) for name in ("doc", "row", "copies", "word")}
    )
    resampled_df = resample(
        docs_df, fit_mixture(docs_df, model, MixtureConfig({"aa": 1, "bb": 1}))
    )
    assert resampled_df.columns == docs_df.columns
    assert Counter(row.source for row in resampled_df.collect()) == pytest.approx(
        {"aa": 1750, "bb": 1750}, rel=0.05
    )


def count_resampled_tokens(spark, model, lang_text_pairs):
    """Assert that the fitted rates meet the targets, then resample and return the token count per language."""
    docs_df = create_df(
        spark, [(n, text, None, lang) for n, (lang, text) in enumerate(lang_text_pairs)]
    )
    mixture = fit_mixture(docs_df, model, BALANCED_LANGUAGES)
    assert mixture.expected == pytest.approx(mixture.targets, rel=1e-3)
    assert not mixture.missed
    return Counter(
        row.source
        for row in resample(docs_df, mixture).collect()
        for _ in row.text.split()
    )


def test_domain_with_one_percent_of_tokens_meets_target(spark, model):
    rng = random.Random(20)
    lang_text_pairs = [
        (lang, prose(rng, 60, lang))
        for lang in ["aa"] * 600 + ["bb"] * 390 + ["cc"] * 10
    ]
    assert count_resampled_tokens(spark, model, lang_text_pairs) == pytest.approx(
        dict.fromkeys(LANGUAGES, 20_000), rel=0.1
    )


def test_domains_stay_balanced_when_a_third_of_rows_are_duplicates(spark, model):
    rng = random.Random(21)
    lang_text_pairs = [
        (lang, prose(rng, 100, lang))
        for lang in ["aa"] * 300 + ["bb"] * 200 + ["cc"] * 100
    ]
    lang_text_pairs += [("aa", prose(rng, 800))] * 300
    assert count_resampled_tokens(spark, model, lang_text_pairs) == pytest.approx(
        dict.fromkeys(LANGUAGES, 100_000), rel=0.1
    )


def test_handles_edge_case_texts_and_warns_on_unreachable_targets(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(random.Random(17), 200_000),
        prose(random.Random(18), 100, "cc"),
    ]
    capped_config = MixtureConfig({"aa": 1, "cc": 1}, max_rate=4.0)
    with pytest.warns(MixtureTargetError, match="cc by -"):
        mixture = fit_mixture(
            create_df(spark, [*enumerate(texts), (None, None)]), model, capped_config
        )
    rows_by_id = {row.doc.doc_id: row for row in mixture.rates.collect()}
    assert len(rows_by_id) == len(texts) + 1 and all(
        sum(row.posteriors) == pytest.approx(1) for row in rows_by_id.values()
    )
    assert [
        (rows_by_id[doc_id].n_tokens, rows_by_id[doc_id].copies)
        for doc_id in (None, 0, 1, 2, 3)
    ] == [(0, 1)] * 5
    assert (
        rows_by_id[len(texts) - 2].rate == pytest.approx(0.5, abs=0.01)
        and rows_by_id[len(texts) - 1].rate == 4
    )
    assert mixture.expected["cc"] < mixture.targets["cc"] / 100
    assert mixture.missed["cc"] == mixture.expected["cc"] - mixture.targets["cc"]


def test_rejects_invalid_weights():
    for weights in ({"aa": -1, "bb": 2}, {"other": 1}):
        with pytest.raises(ValueError, match="must not be negative, nor all be zero"):
            MixtureConfig(weights).targets(LANGUAGES, 100)


def test_handles_unlabelled_and_empty_corpora(spark, tmp_path, empty_corpus):
    assert domain_mixing_rates(
        spark, write_corpus(tmp_path, [(1, "A text.")])
    ).collect() == [(1, 2, {}, 1.0, 1)]
    assert domain_mixing_rates(spark, empty_corpus).collect() == []
