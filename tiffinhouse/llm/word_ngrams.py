"""Convert texts to sparse vectors by feature hashing their word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tiffinhouse.llm.ragged import (
    from_bytes,
    offsets_to_row_indices,
    find_runs,
    to_bytes,
)

_SPACE, _WORD, _PUNCTUATION = range(3)
_BYTE_CLASSES = np.full(256, _WORD, np.uint8)
_BYTE_CLASSES[:128] = [
    _WORD if c.isalnum() else _SPACE if c.isspace() else _PUNCTUATION
    for c in map(chr, range(128))
]
_SHAPE_PREDICATES = (
    pc.utf8_is_digit,
    pc.utf8_is_title,
    pc.utf8_is_upper,
    pc.utf8_is_alpha,
    pc.utf8_is_alnum,
)
_REPEATED_SHAPE = len(_SHAPE_PREDICATES)

# Fibonacci hashing: an odd multiplier (2^64 / golden ratio) that mixes every input bit into the product's high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format: sorted column indices (`slots`), non-zero `values` and row `offsets`."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return np.bincount(
            offsets_to_row_indices(self.offsets),
            self.values * weights[self.slots],
            len(self.offsets) - 1,
        )


def hash_ngrams(texts: pa.Array, hash_bits: int, max_n: int) -> SparseRows:
    """Hash each text's n-grams of 1 to `max_n` words into `2 ** hash_bits` buckets.

    A word is a run of alphanumeric characters or of ASCII punctuation. Each n-gram is counted once lowercased and once
    by word shape (capitalization, digits, repeat of the previous word), which generalizes to unseen words. Values are
    the square root of each bucket's relative frequency, so vectors have unit norm regardless of text length.
    """
    word_hashes, shapes, row_indices = _extract_word_features(texts)
    keys = []
    for seed, features in enumerate((word_hashes, shapes), 1):
        ngram_hashes = np.full(len(features) + 1, seed << 32, np.uint64)
        for position in range(max_n):
            ngram_hashes = (
                ngram_hashes[:-1] >> 7 ^ features[position:]
            ) * _HASH_MULTIPLIER
            within_text = row_indices[position:] == row_indices[: len(ngram_hashes)]
            keys.append(
                (
                    row_indices[position:] << hash_bits
                    | (ngram_hashes >> (64 - hash_bits)).view(np.int64)
                )[within_text]
            )
    keys = np.concatenate(keys)
    keys.sort()
    distinct_keys, run_offsets = find_runs(keys)
    offsets = distinct_keys.searchsorted(np.arange(len(texts) + 1) << hash_bits)
    frequencies = np.diff(run_offsets) / np.repeat(
        np.diff(run_offsets[offsets]), np.diff(offsets)
    )
    return SparseRows(distinct_keys & (2**hash_bits - 1), np.sqrt(frequencies), offsets)


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the case-insensitive hash, shape and row index of every word in `texts`."""
    data, offsets = from_bytes(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != _SPACE
    encoded_words = to_bytes(data, boundaries).filter(is_word).dictionary_encode()
    distinct_words = encoded_words.dictionary.cast(pa.string())
    word_indices = encoded_words.indices.to_numpy()
    lowercased = pc.utf8_lower(distinct_words).cast(pa.binary()).to_numpy(False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, lowercased), np.uint64, len(lowercased)
    )
    shape_masks = [
        predicate(distinct_words).to_numpy(False) for predicate in _SHAPE_PREDICATES
    ]
    word_hashes = hashes[word_indices]
    shapes = np.select(
        shape_masks, np.arange(len(shape_masks), dtype=np.uint64), hashes
    )[word_indices]
    row_indices = offsets_to_row_indices(boundaries[:-1][is_word].searchsorted(offsets))
    shapes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
    ] = _REPEATED_SHAPE
    return word_hashes, shapes, row_indices
