"""Byte-level byte-pair encoding (BPE) and decoding.

No text is shuffled. Each worker deduplicates the words in its partitions, applies the vocabulary's merges to them
in bulk (see `merge_replay`), and concatenates the per-word token IDs to encode each document.
"""

import base64
from collections.abc import Mapping
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size

from tiffinhouse.llm.corpus import (
    limit_arrow_batch_size,
    read_documents,
    get_tokenizer_path,
    valid_text,
)
from tiffinhouse.llm.lexicon import WordCache
from tiffinhouse.llm.merge_replay import MergeTable, apply_merges
from tiffinhouse.llm.ragged import (
    from_bytes,
    concat_lists,
    list_offsets,
    to_bytes,
    to_lists,
)

# The pre-tokenization pattern used to train the rank files. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup mask of the bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")
)


class Vocabulary:
    """A trained BPE vocabulary, with token IDs assigned by merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._merges = MergeTable(ranks)
        self.token_sizes = pc.binary_length(self._tokens).fill_null(0).to_numpy()

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, rank_file)
                }
            )

    def encode(self, texts: pa.Array, word_cache: WordCache) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        return word_cache.encode(_split_words(texts), self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        pretokens = pa.array(
            chain.from_iterable(
                map(pretokenize, words.cast(pa.string()).to_numpy(False))
            ),
            pa.string(),
        )
        dict_encoded = pretokens.dictionary_encode()
        word_offsets = from_bytes(pretokens)[1].searchsorted(from_bytes(words)[1])
        return concat_lists(
            apply_merges(dict_encoded.dictionary, self._merges).take(
                dict_encoded.indices
            ),
            word_offsets,
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes, or to null if it contains an unknown ID."""
        flat_ids = ids.flatten()
        offsets = list_offsets(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        data, token_offsets = from_bytes(tokens)
        unknown_counts = np.diff(
            pc.indices_nonzero(tokens.is_null()).to_numpy().searchsorted(offsets)
        )
        return pc.if_else(
            unknown_counts == 0, to_bytes(data, token_offsets[offsets]), None
        )


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space not followed by whitespace, which is always a `SPLIT_PATTERN` boundary."""
    data, offsets = from_bytes(texts)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~_WHITESPACE_LEAD_BYTE_MASK[data[space_offsets + 1]]]] = (
        True
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_lists(to_bytes(data, word_offsets), word_offsets.searchsorted(offsets))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,256-token vocabulary used by the corpus jobs."""
    return Vocabulary.load(get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add the token IDs of each full text as `output_col`, replacing any existing column of that name.

    No special tokens are used. Null or empty text produces an empty list, and duplicate rows are encoded identically.
    When occurrences of a pair overlap, the leftmost is merged.
    """
    word_cache = WordCache(docs_df.sparkSession)

    @arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(texts, word_cache)

    # Mark the UDF nondeterministic, or Spark re-evaluates it inside every downstream UDF that uses its result.
    return limit_arrow_batch_size(docs_df).withColumn(
        output_col, encode_batch.asNondeterministic()(valid_text(text_col))
    )


def decode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the decoded bytes of each token ID list as `output_col`, replacing any existing column of that name.

    A null or empty list decodes to empty bytes. A list containing a null or unknown ID decodes to null.
    """

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return limit_arrow_batch_size(docs_df).withColumn(output_col, decode_batch(ids_col))


def encode_and_decode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "coded",
) -> DataFrame:
    """Encode and then decode in one Python worker instead of two, adding a struct of `ids` and `decoded`."""
    word_cache = WordCache(docs_df.sparkSession)

    @arrow_udf("ids array<int>, decoded binary")
    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts, word_cache)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    return limit_arrow_batch_size(docs_df).withColumn(
        output_col, round_trip_batch(valid_text(text_col))
    )


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and SHA-256 hashes of its IDs and decoded bytes."""
    round_trip_df = encode_and_decode(
        read_documents(spark, folder), load_default_vocabulary(tokenizer_dir)
    )
    return round_trip_df.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
