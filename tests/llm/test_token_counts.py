import random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, create_df, prose, read_rows
from tiffinhouse.llm.corpus import get_tokenizer_path
from tiffinhouse.llm.token_counts import (
    AttributionRule,
    count_tokens_in_fields,
    count_tokens_in_sections,
    count_tokens_in_spans,
    sentence_token_counts,
)


@pytest.fixture(scope="module")
def token_spans():
    """Return a function that gets reference character offsets from the tokenizers library for the same vocabulary."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def brute_force_token_counts(
    token_offsets, spans, rule=AttributionRule.LARGEST_OVERLAP
):
    counts = [[start, end, 0, 0] for start, end in spans]
    for token_start, token_end in token_offsets:
        candidates = []
        for span_index, (start, end) in enumerate(spans):
            if token_start < end and start < token_end and start < end:
                low = max(token_start, start)
                high = min(token_end, end)
                sort_key = {
                    AttributionRule.LARGEST_OVERLAP: low - high,
                    AttributionRule.FIRST_CHARACTER: low,
                    AttributionRule.LAST_CHARACTER: -high,
                }[rule]
                candidates.append(
                    (sort_key, span_index, (low, high) != (token_start, token_end))
                )
        if candidates:
            _, best_index, crosses_boundary = min(candidates)
            counts[best_index][2] += 1
            counts[best_index][3] += crosses_boundary
    return (
        len(token_offsets),
        len(token_offsets) - sum(count[2] for count in counts),
        list(map(tuple, counts)),
    )


def test_sentence_token_counts_match_reference_offsets(spark, corpus, token_spans):
    texts = dict(read_rows(corpus, "documents", "doc_id", "text"))
    rows = sentence_token_counts(spark, corpus).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts in rows:
        assert tuple(counts) == brute_force_token_counts(
            token_spans(texts[doc_id]), [part[:2] for part in counts[2]]
        )
    assert sum(part.n_crossing for row in rows for part in row.sentences) > 10_000


def test_detects_sentence_boundaries(spark, vocabulary):
    text = "  Pi is 3.14, yes?! Yes.\n\nNo stop\nLast one"
    parts = (
        count_tokens_in_sections(create_df(spark, [(1, text)]), vocabulary)
        .first()
        .counts.parts
    )
    sentences = [text[part.start : part.end] for part in parts]
    assert sentences == ["Pi is 3.14, yes?! ", "Yes.\n\n", "No stop\n", "Last one"]


@pytest.mark.parametrize("rule", AttributionRule)
def test_handles_unordered_overlapping_and_null_spans(
    spark, vocabulary, token_spans, rule
):
    rng = random.Random(3)
    bounds = [None, *range(-2, 45)]
    rows = [
        (text, [tuple(rng.choices(bounds, k=2)) for _ in range(rng.randint(0, 7))])
        for text in EDGE_CASE_TEXTS * 20
    ]
    rows += [
        ("wonderful", [(0, 2), (2, 7), (7, 9)]),
        ("some text", None),
        ("some text", [None]),
    ]
    docs_df = spark.createDataFrame(
        rows, "text string, counts array<struct<a int, b int>>"
    )
    result_rows = count_tokens_in_spans(
        docs_df.withColumn("spans", col("counts")), vocabulary, col("counts"), rule=rule
    ).collect()
    assert len(result_rows) == len(rows)
    for text, counts, spans in result_rows:
        clipped_spans = [
            [min(max(bound or 0, 0), len(text or "")) for bound in span or (0, 0)]
            for span in spans or []
        ]
        assert counts == brute_force_token_counts(
            token_spans(text),
            [(start, max(start, end)) for start, end in clipped_spans],
            rule,
        )


def test_fields_are_concatenated_before_tokenizing(spark, vocabulary):
    docs_df = spark.createDataFrame(
        [("Hello", "world again"), (None, "world"), (None, None)],
        "title string, body string",
    )
    space_rows, newline_rows = (
        count_tokens_in_fields(
            docs_df, vocabulary, ["title", "body"], separator
        ).collect()
        for separator in (" ", "\n")
    )
    assert [row.counts for row in space_rows] == [
        (3, 0, [(0, 5, 1, 0), (6, 17, 2, 1)]),
        (1, 0, [(0, 0, 0, 0), (1, 6, 1, 1)]),
        (1, 1, [(0, 0, 0, 0), (1, 1, 0, 0)]),
    ]
    assert newline_rows[0].counts == (4, 1, [(0, 5, 1, 0), (6, 17, 2, 0)])


def test_counts_all_tokens_in_very_long_text(spark, vocabulary, token_spans):
    text = prose(random.Random(4), 150_000)
    counts = (
        count_tokens_in_sections(create_df(spark, [(1, text)]), vocabulary)
        .first()
        .counts
    )
    assert (
        counts.n_tokens
        == sum(part.n_tokens for part in counts.parts)
        == len(token_spans(text))
    )
    assert counts.parts[-1].end == len(text)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert sentence_token_counts(spark, empty_corpus).collect() == []
