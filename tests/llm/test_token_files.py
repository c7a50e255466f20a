import os
import random
import string
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, size
from tokenizers import Tokenizer

from tests.compare import collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, create_df, prose, read_rows
from tiffinhouse.llm.corpus import get_tokenizer_path
from tiffinhouse.llm.stream_vbyte import pack, unpack
from tiffinhouse.llm.token_files import (
    read_token_files,
    token_file_round_trip,
    write_token_files,
)
from tiffinhouse.llm.tokenizing import tokenize

TOKENS_SCHEMA = "doc_id long, ids array<int>"


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_corpus_round_trip_matches_reference_encoder(spark, corpus):
    encode = load_reference_encoder("word_bpe_49k.json")
    expected = []
    offset = 0
    for doc_id, text in sorted(read_rows(corpus, "documents", "doc_id", "text")):
        ids = encode(text)
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    result_df = token_file_round_trip(spark, corpus)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_tokenize_matches_reference_for_edge_case_random_and_long_texts(
    spark, set_conf, name, by_word
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(5)
    encode = load_reference_encoder(name)
    alphabet = [
        *set("".join(EDGE_CASE_TEXTS[1:])),
        *[" "] * 30,
        "'s",
        "'LL",
        "\n",
        "\u0958",
        *string.punctuation,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 100_000),
        *("".join(rng.choices(alphabet, k=30)) for _ in range(1000)),
    ]
    docs_df = create_df(spark, [(None, text) for text in texts]).withColumn(
        "ids", lit("taken")
    )
    rows = tokenize(docs_df, get_tokenizer_path(name), 2, by_word).collect()
    assert len(rows) == len(texts)
    assert all(row.ids == encode(row.text) for row in rows)


def test_each_control_byte_encodes_lengths_of_four_integers():
    control, data = pack(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 0, 255, 256, 2**32 - 1])
    )
    assert control.tolist() == [0b11100100, 0b11010000]
    assert data.tolist() == [*range(1, 11), 0, 255, 0, 1, 255, 255, 255, 255]
    numbers = (
        np.random.default_rng(0).integers(2**32, size=4000) >> np.arange(4000) % 33
    )
    assert unpack(*pack(numbers)).tolist() == numbers.tolist()


def test_multi_shard_round_trip_preserves_order_nulls_and_duplicates(
    spark, set_conf, many_partitions, tmp_path
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    rng = random.Random(6)
    output_path = tmp_path / "a store"
    rows = [
        (
            rng.randint(-99, 99),
            [int(70_000 / rng.randint(1, 900)) for _ in range(n % 23)],
        )
        for n in range(400)
    ]
    rows += [
        (None, [5, 6]),
        (None, None),
        (2**62 + 1, [1]),
        (2**62, [2]),
        (0, [7]),
        (0, [7]),
    ]
    docs_df = spark.createDataFrame(rows, TOKENS_SCHEMA).withColumns(
        {"part": lit("x"), "coded": lit("y")}
    )
    write_token_files(docs_df, str(output_path), shard_bytes=500)
    # Simulate a partial shard file left behind by a lost executor.
    (output_path / "shards" / "000000-000000-abandoned.bin").write_bytes(
        b"TOKRANK1 cut off"
    )

    actual_rows = (
        read_token_files(spark, str(output_path))
        .orderBy("start", "doc_id", size("ids"))
        .collect()
    )
    offset = 0
    for row in actual_rows:
        assert row.start == offset
        offset += len(row.ids)
    assert [row.doc_id for row in actual_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert Counter((row.doc_id, *row.ids) for row in actual_rows) == Counter(
        (doc_id, *(ids or [])) for doc_id, ids in rows
    )
    assert len(list((output_path / "shards").iterdir())) > 20
    token_counts = Counter(token for _, ids in rows for token in ids or [])
    ranked_tokens = (
        spark.read.parquet(str(output_path / "ranks"))
        .orderBy("rank")
        .select("token_id", "count")
        .collect()
    )
    assert ranked_tokens == sorted(
        token_counts.items(), key=lambda item: (-item[1], item[0])
    )


def test_frequent_ids_use_one_byte_and_corruption_is_detected(spark, tmp_path):
    docs_df = spark.range(3).selectExpr(
        "id AS doc_id", "array_repeat(int(60000 + id), 1500000) AS ids"
    )
    write_token_files(docs_df, str(tmp_path))
    tokens_df = read_token_files(spark, str(tmp_path))
    assert collect_sorted_tuples(tokens_df.selectExpr("start", "array_max(ids)")) == [
        (1_500_000 * n, 60_000 + n) for n in range(3)
    ]
    shards = list((tmp_path / "shards").iterdir())
    assert sum(shard.stat().st_size for shard in shards) == pytest.approx(
        4_500_000 * 1.25, abs=200
    )
    # Simulate corruption by truncating a shard.
    shards[0].write_bytes(shards[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="is damaged"):
        tokens_df.count()


@pytest.mark.parametrize("token", [None, -1, 2**30])
def test_rejects_invalid_token_ids(spark, tmp_path, token):
    with pytest.raises(PythonException, match="Token ids must be"):
        write_token_files(
            spark.createDataFrame([(1, [3, token])], TOKENS_SCHEMA), str(tmp_path)
        )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert token_file_round_trip(spark, empty_corpus).collect() == []


def test_shard_paths_without_scheme_follow_spark_path_resolution(spark, tmp_path):
    relative_path = os.path.relpath(tmp_path / "a store")
    write_token_files(
        spark.createDataFrame([(1, [5, 300]), (2, [5])], "doc_id long, ids array<int>"),
        relative_path,
    )
    assert {folder.name for folder in (tmp_path / "a store").iterdir()} == {
        "manifest",
        "ranks",
        "shards",
    }
    assert sorted(read_token_files(spark, relative_path).collect()) == [
        (1, 0, [5, 300]),
        (2, 2, [5]),
    ]
