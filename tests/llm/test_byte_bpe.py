import base64
import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, create_df, prose, read_rows
from tiffinhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    byte_bpe_round_trip,
    decode,
    encode,
)
from tiffinhouse.llm.corpus import get_tokenizer_path
from tiffinhouse.llm.merge_replay import MergeTable, apply_merges

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


def load_bpe_ranks(name):
    with open(get_tokenizer_path(name), "rb") as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }


def load_reference_encoder(name=RANK_FILES[0]):
    encoding = tiktoken.Encoding(
        name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=load_bpe_ranks(name),
        special_tokens={},
    )
    return encoding.encode_ordinary


def test_corpus_encoding_matches_tiktoken_and_round_trips(spark, corpus):
    encoder = load_reference_encoder()
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        ids = encoder(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    result = byte_bpe_round_trip(spark, corpus)
    assert collect_sorted_tuples(result) == sorted(expected)
    assert result.dtypes[1:] == [
        ("n_tokens", "bigint"),
        ("ids_sha256", "string"),
        ("decoded_sha256", "string"),
    ]


@pytest.mark.parametrize("name", RANK_FILES)
def test_edge_case_and_random_texts_round_trip_across_arrow_batches(
    spark, set_conf, name
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(1)
    alphabet = [
        *set("".join(EDGE_CASE_TEXTS[1:])),
        *[" "] * 30,
        "'s",
        "'ll",
        "the",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(1500)),
    ]
    vocabulary = Vocabulary.load(get_tokenizer_path(name))
    encoder = load_reference_encoder(name)
    docs = create_df(spark, [(None, text) for text in texts]).withColumns(
        {"ids": lit("x"), "decoded": lit(1)}
    )
    rows = decode(encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.ids, row.decoded) == (
            encoder(row.text or ""),
            (row.text or "").encode(),
        )


@pytest.mark.parametrize("name", RANK_FILES)
def test_merging_token_bytes_yields_token_rank(name):
    ranks = {token: rank for token, rank in load_bpe_ranks(name).items() if token}
    assert apply_merges(pa.array(list(ranks)), MergeTable(ranks)).to_pylist() == [
        [rank] for rank in ranks.values()
    ]


def test_very_long_texts_and_words_round_trip(spark, vocabulary):
    texts = [prose(random.Random(2), 200_000), "a" * 1_000_001, " " * 1_000_000 + "x"]
    encoded = encode(create_df(spark, enumerate(texts)), vocabulary)
    result = decode(encoded, vocabulary).selectExpr(
        "doc_id", "size(ids)", "decoded = binary(text)"
    )
    assert collect_sorted_tuples(result) == [
        (0, len(load_reference_encoder()(texts[0])), True),
        (1, 250_001, True),
        (2, 10**6, True),
    ]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_sequences = [[64, 65], None, [], [64, None], [-1], [50256], [66]]
    result = decode(
        spark.createDataFrame(
            enumerate(id_sequences), "n int, ids array<int>"
        ).coalesce(1),
        vocabulary,
    )
    assert [row.decoded for row in result.collect()] == [
        b"ab",
        b"",
        b"",
        None,
        None,
        None,
        b"c",
    ]


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary):
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        decode(encode(docs, vocabulary), vocabulary).select("decoded").first()[0]
        == "a�b".encode()
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert byte_bpe_round_trip(spark, empty_corpus).collect() == []
