"""Encode each distinct word of a corpus once, instead of once for every occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tiffinhouse.llm.ragged import concat_lists, list_offsets

_MAX_CACHE_BYTES = 32 * 2**20


class WordCache:
    """A cache from words to token ids, local to each Python worker. It affects only performance, never results.

    Frequent words appear early, so there is no eviction: the cache stops growing at `_MAX_CACHE_BYTES`.
    """

    def __init__(self, spark: SparkSession) -> None:
        # A worker reuses its copy of a broadcast value across tasks and releases it when the job ends.
        self._memory = spark.sparkContext.broadcast({})

    def encode(
        self, texts: pa.ListArray, encode_fn: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of texts given as lists of words. `encode_fn` is called only for cache misses."""
        dict_encoded = texts.flatten().dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary, encode_fn)
        pa.default_memory_pool().release_unused()
        return concat_lists(token_ids.take(dict_encoded.indices), list_offsets(texts))

    def _look_up(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        cache = self._memory.value
        cached_words, token_ids = cache.get("entries") or (
            words[:0],
            pa.array([], pa.list_(pa.int32())),
        )
        # This argument order builds the hash table from the smaller side.
        word_indices = pc.index_in(cached_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(cached_words) + np.arange(len(misses))
            new_words = words.take(misses)
            cached_words = pa.concat_arrays([cached_words, new_words])
            token_ids = pa.concat_arrays([token_ids, encode_fn(new_words)])
            if cached_words.nbytes + token_ids.nbytes <= _MAX_CACHE_BYTES:
                cache["entries"] = cached_words, token_ids
        return token_ids.take(cache_indices)
