"""Count document tokens and attribute them to fields or sections.

Tokenising each part separately gives counts that do not sum to the document total, because tokens can cross part
boundaries. Instead, each document is tokenised once and the character spans of its tokens are interval-joined to those
of its parts. Each token is attributed to exactly one of the parts it overlaps, chosen by an `AttributionRule`. The join
is local to each document, so it needs no shuffle.

The `count_tokens_in_*` functions add or replace the struct column `output_col`, which has these fields:

- `n_tokens`: the total number of tokens in the document;
- `n_unattributed`: the number of tokens that overlap no part;
- `parts`: in input order, each part's `start` and `end` (0-based character offsets, end exclusive), its `n_tokens`,
  and `n_crossing`, the number of those tokens that extend beyond the part.

Null text is treated as empty and has no tokens. Duplicate rows get the same counts.
"""

import re
from collections.abc import Sequence
from enum import Enum
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, concat_ws, length, lit, struct

from tiffinhouse.llm.byte_bpe import Vocabulary, load_default_vocabulary
from tiffinhouse.llm.corpus import limit_arrow_batch_size, read_documents, valid_text
from tiffinhouse.llm.lexicon import WordCache
from tiffinhouse.llm.ragged import (
    expand_ranges,
    from_bytes,
    from_lists,
    list_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_lists,
)

# A sentence ends at a line break or at terminal punctuation followed by whitespace, and includes that whitespace.
SENTENCE_PATTERN = r"(?=\S)(?:[^.!?\n]+|[.!?](?!\s))*+[.!?]?\s*"

_PART_FIELDS = ["start", "end", "n_tokens", "n_crossing"]
_COUNTS_SCHEMA = f"n_tokens long, n_unattributed long, parts array<struct<{', '.join(f'{name} long' for name in _PART_FIELDS)}>>"


class AttributionRule(Enum):
    """Strategy for attributing a token that overlaps multiple parts. Ties go to the part listed first."""

    LARGEST_OVERLAP = "the one with most of its characters"
    FIRST_CHARACTER = "the one with the earliest of its characters"
    LAST_CHARACTER = "the one with the latest of its characters"


def count_tokens_in_spans(
    docs: DataFrame,
    vocabulary: Vocabulary,
    spans: Column,
    text_col: Column | str = "text",
    rule: AttributionRule = AttributionRule.LARGEST_OVERLAP,
    output_col: str = "counts",
) -> DataFrame:
    """Attribute tokens to `spans`, an array of (start, end) structs that may be unsorted, overlap or leave gaps.

    Spans are clipped to the text. Null bounds are treated as 0, so a null span is empty. A null array has no parts.
    """
    word_cache = WordCache(docs.sparkSession)

    @arrow_udf(_COUNTS_SCHEMA)
    def count_tokens_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        bounds = np.array(
            [bound.fill_null(0).to_numpy() for bound in span_lists.flatten().flatten()]
        )
        return _attribute_tokens(
            texts, vocabulary, word_cache, bounds, list_offsets(span_lists), rule
        )

    typed_spans = spans.cast("array<struct<start long, end long>>")
    return limit_arrow_batch_size(docs).withColumn(
        output_col, count_tokens_udf(valid_text(text_col), typed_spans)
    )


def count_tokens_in_fields(
    docs: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AttributionRule = AttributionRule.LARGEST_OVERLAP,
    output_col: str = "counts",
) -> DataFrame:
    """Concatenate the `fields` columns with `separator` and attribute tokens to each field, treating nulls as empty."""
    text_cols = list(map(valid_text, fields))
    spans = []
    start = lit(0)
    for text_col in text_cols:
        end = start + length(text_col)
        spans.append(struct(start.alias("start"), end.alias("end")))
        start = end + len(separator)
    return count_tokens_in_spans(
        docs,
        vocabulary,
        array(*spans),
        concat_ws(separator, *text_cols),
        rule,
        output_col,
    )


def count_tokens_in_sections(
    docs: DataFrame,
    vocabulary: Vocabulary,
    section_pattern: str = SENTENCE_PATTERN,
    text_col: Column | str = "text",
    rule: AttributionRule = AttributionRule.LARGEST_OVERLAP,
    output_col: str = "counts",
) -> DataFrame:
    """Attribute tokens to successive matches of the regular expression `section_pattern`."""
    word_cache = WordCache(docs.sparkSession)
    regex = re.compile(section_pattern)

    @arrow_udf(_COUNTS_SCHEMA)
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        spans = [
            [match.span() for match in regex.finditer(text.as_py())] for text in texts
        ]
        bounds = (
            np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64)
            .reshape(-1, 2)
            .T
        )
        return _attribute_tokens(
            texts,
            vocabulary,
            word_cache,
            bounds,
            lengths_to_offsets(list(map(len, spans))),
            rule,
        )

    return limit_arrow_batch_size(docs).withColumn(
        output_col, count_tokens_udf(valid_text(text_col))
    )


def _attribute_tokens(
    texts: pa.Array,
    vocabulary: Vocabulary,
    word_cache: WordCache,
    bounds: np.ndarray,
    part_offsets: np.ndarray,
    rule: AttributionRule,
) -> pa.StructArray:
    """Compute token counts for a batch, concatenating its texts so that one interval join covers them all."""
    token_ids, token_offsets = from_lists(vocabulary.encode(texts, word_cache))
    token_starts, token_ends, text_offsets = _character_spans(
        texts, vocabulary.token_sizes[token_ids]
    )
    row_indices = offsets_to_row_indices(part_offsets)
    bounds = np.maximum.accumulate(bounds.clip(0, np.diff(text_offsets)[row_indices]))
    n_contained, n_crossing = _interval_join(
        token_starts, token_ends, *(bounds + text_offsets[row_indices]), rule
    )
    parts = pa.StructArray.from_arrays(
        [*bounds, n_contained + n_crossing, n_crossing], _PART_FIELDS
    )
    n_tokens = np.diff(token_offsets)
    n_attributed = np.diff(lengths_to_offsets(n_contained + n_crossing)[part_offsets])
    columns = [n_tokens, n_tokens - n_attributed, to_lists(parts, part_offsets)]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "n_unattributed", "parts"])


def _character_spans(
    texts: pa.Array, token_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token starts, token ends and text offsets in characters, extending spans to whole UTF-8 characters."""
    data, text_offsets = from_bytes(texts)
    is_char_start = (data & 0xC0) != 0x80
    cumulative_chars = np.zeros(len(data) + 1, np.int32)
    np.cumsum(is_char_start, out=cumulative_chars[1:], dtype=np.int32)
    byte_offsets = lengths_to_offsets(token_sizes)
    return (
        cumulative_chars[1:][byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:]],
        cumulative_chars[text_offsets],
    )


def _interval_join(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    part_starts: np.ndarray,
    part_ends: np.ndarray,
    rule: AttributionRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Count the tokens attributed to each part, returned as (fully contained, boundary-crossing) counts.

    Tokens are sorted, so those overlapping a part form a contiguous range. `rule` is applied only to tokens that fall
    in more than one range.
    """
    range_starts = token_ends.searchsorted(part_starts.astype(np.int32), "right")
    range_stops = np.where(
        part_starts < part_ends,
        token_starts.searchsorted(part_ends.astype(np.int32)),
        range_starts,
    )
    part_idx, token_idx = expand_ranges(range_starts, range_stops)
    ambiguous = np.flatnonzero((np.bincount(token_idx) > 1)[token_idx])
    overlap_starts = np.maximum(
        token_starts[token_idx[ambiguous]], part_starts[part_idx[ambiguous]]
    )
    overlap_ends = np.minimum(
        token_ends[token_idx[ambiguous]], part_ends[part_idx[ambiguous]]
    )
    sort_keys = {
        AttributionRule.LARGEST_OVERLAP: overlap_starts - overlap_ends,
        AttributionRule.FIRST_CHARACTER: overlap_starts,
        AttributionRule.LAST_CHARACTER: -overlap_ends,
    }[rule]
    ranked = ambiguous[np.lexsort((sort_keys, token_idx[ambiguous]))]
    is_attributed = np.ones(len(token_idx), bool)
    is_attributed[ranked[1:][token_idx[ranked[1:]] == token_idx[ranked[:-1]]]] = False
    is_contained = (token_starts[token_idx] >= part_starts[part_idx]) & (
        token_ends[token_idx] <= part_ends[part_idx]
    )
    return tuple(
        np.bincount(part_idx[is_attributed & mask], minlength=len(part_starts))
        for mask in (is_contained, ~is_contained)
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return total and per-sentence token counts for each document, attributing tokens by largest overlap."""
    counts_df = count_tokens_in_sections(
        read_documents(spark, data_dir), load_default_vocabulary(tokenizer_dir)
    )
    return counts_df.selectExpr(
        "doc_id",
        "counts.n_tokens",
        "counts.n_unattributed",
        "counts.parts AS sentences",
    )
