"""Tokenize documents with the Hugging Face `tokenizers` library."""

import os
from collections.abc import Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tiffinhouse.llm.corpus import limit_arrow_batch_size, valid_text
from tiffinhouse.llm.lexicon import WordCache
from tiffinhouse.llm.ragged import from_lists, to_lists

_WORDS_PER_CALL = 256
_LETTER_THEN_PUNCTUATION = "([[:alpha:]])([[:punct:]])"


def tokenize(
    docs_df: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    by_word: bool = False,
    text: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Add or replace the `output` column with each text's untruncated token ids, followed by `eos_token_id`.

    No other special tokens are added, and special token strings in the input are encoded as plain text. Null or empty
    text yields only the EOS token, and duplicate rows are encoded identically.

    Args:
        tokenizer_path: Path to the tokenizer's JSON file on the driver.
        by_word: Encode each distinct word only once, which is several times faster. The ids are identical only for
            tokenizers that discard whitespace and split both on whitespace and between a letter and punctuation.
    """
    spark = docs_df.sparkSession
    driver_tokenizer = Tokenizer.from_file(tokenizer_path)
    broadcast_tokenizer = spark.sparkContext.broadcast(driver_tokenizer)
    word_cache = WordCache(spark)
    ends_word = _word_end_mask(driver_tokenizer)

    @arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = broadcast_tokenizer.value
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if by_word:
            words = pc.ascii_split_whitespace(
                pc.replace_substring_regex(texts, _LETTER_THEN_PUNCTUATION, r"\1 \2")
            )
            id_lists = word_cache.encode(
                words, partial(_encode_words, tokenizer, ends_word)
            )
        else:
            id_lists = pa.concat_arrays(
                [_encode_batch(tokenizer, [row.as_py()]) for row in texts]
            )
        ids, offsets = from_lists(id_lists)
        return to_lists(
            np.insert(ids, offsets[1:], eos_token_id), offsets + np.arange(len(offsets))
        )

    return limit_arrow_batch_size(docs_df).withColumn(
        output, encode_texts(valid_text(text))
    )


def _word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens that have the end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return ends_word


def _encode_batch(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _encode_words(
    tokenizer: Tokenizer, ends_word: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Return the token ids of each word.

    Batches of alphabetic words are joined and encoded as one string, which is twice as fast. A batch falls back to
    per-word encoding unless this yields exactly one end-of-word token per word.
    """
    sort_indices = pc.array_sort_indices(pc.utf8_is_alpha(words)).to_numpy()
    encoded_batches = []
    for batch in batched(words.take(sort_indices).to_numpy(False), _WORDS_PER_CALL):
        ids = _encode_batch(
            tokenizer, [" ".join(batch)] if all(map(str.isalpha, batch)) else []
        ).values
        end_offsets = np.flatnonzero(ends_word[ids.to_numpy()]) + 1
        encoded_batches.append(
            to_lists(ids, np.append(0, end_offsets))
            if len(end_offsets) == len(batch)
            else _encode_batch(tokenizer, batch)
        )
    return pa.concat_arrays(encoded_batches).take(sort_indices.argsort())
