import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_tuples
from tests.llm.samples import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    read_rows,
    write_corpus,
)
from tiffinhouse.llm import language
from tiffinhouse.llm.language import (
    identify_languages,
    filter_by_language,
    language_predictions,
    train_language_model,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [(None, prose(rng, 200, lang), lang) for lang in LANGUAGES * 20]
    return train_language_model(
        create_df(
            spark, [*rows, (1, "no label", None), (2, None, "xx"), (3, "12 34", "yy")]
        )
    )


def predict_languages(spark, model, texts):
    docs = create_df(spark, enumerate(texts)).withColumn("language", lit("taken"))
    return [
        row[1]
        for row in sorted(
            identify_languages(docs, model).select("doc_id", "language").collect()
        )
    ]


def test_predicts_language_of_held_out_documents(spark, corpus):
    labels = dict(read_rows(corpus, "documents", "doc_id", "lang"))
    result = language_predictions(spark, corpus)
    assert result.dtypes[1:4] == [
        ("held_out", "boolean"),
        ("lang_pred", "string"),
        ("score", "double"),
    ]
    rows = result.collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rng = random.Random(10)
    labels = {doc_id: "bb" if is_held_out(doc_id) else "aa" for doc_id in range(40)}
    folder = write_corpus(
        tmp_path,
        [(doc_id, prose(rng, 50, lang), lang) for doc_id, lang in labels.items()],
    )
    assert {row.lang_pred for row in language_predictions(spark, folder).collect()} == {
        "aa"
    }


def test_detects_languages_and_proportions_in_multilingual_texts(spark, model):
    rng = random.Random(11)
    word_counts = [
        {"aa": 300},
        {"aa": 600, "bb": 100},
        {"aa": 100, "bb": 100, "cc": 400},
        {"bb": 900, "aa": 1},
    ]
    doc_segments = [
        {lang: prose(rng, words, lang) for lang, words in counts.items()}
        for counts in word_counts
    ]
    results = predict_languages(
        spark, model, ["\n".join(texts.values()) for texts in doc_segments]
    )
    for texts, result in zip(doc_segments[:3], results, strict=False):
        letter_counts = {
            lang: sum(map(str.isalpha, text)) for lang, text in texts.items()
        }
        shares = {
            lang: count / sum(letter_counts.values())
            for lang, count in letter_counts.items()
        }
        assert result.shares == pytest.approx(shares, abs=0.03)
        assert (
            result.scores == pytest.approx(shares, abs=0.04)
            and result.score == result.scores[result.lang]
        )
        assert result.lang == max(letter_counts, key=letter_counts.get)
    assert results[3].shares == {"bb": 1.0}


def test_expectation_maximisation_finds_maximum_likelihood_mixture():
    rng = np.random.default_rng(0)
    likelihoods = rng.dirichlet(np.ones(50) / 2, 2).T
    frequencies = rng.multinomial(2000, likelihoods @ [0.3, 0.7]) / 2000
    best_share = max(
        np.linspace(0.01, 0.99, 99),
        key=lambda share: frequencies @ np.log(likelihoods @ [share, 1 - share]),
    )
    assert language.fit_proportions(likelihoods, frequencies) == pytest.approx(
        [best_share, 1 - best_share], abs=0.01
    )


def test_handles_edge_case_and_very_long_texts(spark, model):
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + ½ = ́²",
        prose(rng, 20_000, "aa") + prose(rng, 150_000, "bb"),
    ]
    results = predict_languages(spark, model, texts * 2)
    assert (
        model.languages == LANGUAGES and results[: len(texts)] == results[len(texts) :]
    )
    for text, result in zip(texts, results, strict=False):
        assert (
            result.lang in LANGUAGES
            if any(map(str.isalpha, text or ""))
            else result == ("und", 0, {}, {})
        )
        assert 0 <= result.score <= 1
    assert results[-1].lang == "bb" and set(results[-1].shares) == {"aa", "bb"}


def test_filter_drops_unknown_and_disallowed_languages_but_keeps_allowed_mixtures(
    spark, model
):
    rng = random.Random(13)
    texts = [
        prose(rng, 30, "aa"),
        prose(rng, 30, "cc"),
        "日本語のテキスト",
        "qqxj wyxq jjwq",
        "123",
        None,
    ]
    texts.append(f"{texts[0]} {texts[1]}")
    docs = create_df(spark, enumerate(texts)).withColumns(
        {"language": lit(1), "row": lit(2)}
    )
    assert filter_by_language(docs, model).columns == docs.columns
    assert collect_sorted_tuples(filter_by_language(docs, model).select("doc_id")) == [
        (0,),
        (1,),
        (6,),
    ]
    assert collect_sorted_tuples(
        filter_by_language(docs, model, ["aa", "bb"]).select("doc_id")
    ) == [(0,)]
    assert filter_by_language(docs, model, []).count() == 0
    assert filter_by_language(docs, model, min_score=0).count() == 5
    assert collect_sorted_tuples(
        filter_by_language(docs, model, ["cc"]).select("doc_id")
    ) == [(1,)]
    assert filter_by_language(docs, train_language_model(docs)).count() == 5


def test_filter_drops_noise_present_in_training_data(spark):
    rng = random.Random(14)
    noise = [
        "日本語のテキスト",
        " ".join("".join(rng.choices("kaimunt", k=6)) for _ in range(12)),
    ]
    docs = create_df(
        spark,
        [
            (doc_id, text, "aa")
            for doc_id, text in enumerate([*noise, prose(rng, 20_000)])
        ],
    )
    assert collect_sorted_tuples(
        filter_by_language(docs, train_language_model(docs)).select("doc_id")
    ) == [(2,)]


def test_training_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 256 languages"):
        train_language_model(
            create_df(spark, [(doc_id, "text", str(doc_id)) for doc_id in range(300)])
        )


def test_handles_unlabelled_and_empty_corpora(spark, tmp_path, empty_corpus):
    assert language_predictions(
        spark, write_corpus(tmp_path, [(1, "A text.")])
    ).first()[2:] == ("und", 0, {})
    assert language_predictions(spark, empty_corpus).collect() == []
