"""Find near-duplicate texts by the Hamming distance of their SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lower, lpad

from tiffinhouse.llm.bk_trees import SHARD_SIZE, find_hamming_edges
from tiffinhouse.llm.corpus import (
    document_key,
    limit_arrow_batch_size,
    key_by_document,
    read_documents,
)
from tiffinhouse.llm.linking import with_component_min
from tiffinhouse.operators.joins import broadcast_if_small, lookup_join
from tiffinhouse.storage.scratch import spill

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_MAX_SHINGLES_PER_CHUNK = 2**16 - 1
_BYTES_PER_KEY = 128


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[start : start + _MAX_SHINGLES_PER_CHUNK].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's document key (`doc`), fingerprint (`node`) and the smallest key in its group (`keeper`)."""

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    keyed_df = limit_arrow_batch_size(docs).select(
        document_key().alias("doc"), col("text").cast("binary")
    )
    fingerprints_df = spill(
        keyed_df.select("doc", fingerprint_udf("text").alias("node"))
    )
    nodes_df = spill(fingerprints_df.groupBy("node").agg(F.min("doc").alias("first")))
    components_df = with_component_min(
        nodes_df,
        find_hamming_edges(nodes_df, max_distance, shard_size),
        "first",
        "keeper",
    )
    return lookup_join(
        fingerprints_df, components_df.select("node", "keeper"), "node", "inner"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ in at most `max_distance` bits.

    Fingerprints are deduplicated before the search. Null, empty and blank texts have fingerprint 0 and are matched
    like any other text. Columns other than `doc_id` and `text` are ignored.

    Returns:
        One row per input row, including duplicates, with `doc_id`, `fingerprint` (signed) and `component_id`. The
        component id is the smallest id in the group, and is null only if all of the group's ids are null.
    """
    groups_df = _assign_groups(docs, shingle_words, max_distance, shard_size)
    return groups_df.selectExpr(
        "doc.doc_id", "node AS fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each `find_near_duplicate_groups` group to the one row with the smallest id, keeping all columns.

    Null ids sort last, and ties on id are broken by a hash of the text.
    """
    groups_df = _assign_groups(docs, shingle_words, max_distance, SHARD_SIZE)
    key_counts_df = groups_df.groupBy("doc", expr("doc = keeper AS stays")).count()
    duplicate_keys_df = spill(key_counts_df.filter("NOT stays OR count > 1"))
    n_duplicate_keys, n_tied_keys = duplicate_keys_df.selectExpr(
        "count(*)", "count_if(stays)"
    ).first()
    keyed_df = key_by_document(docs)
    deduped_df = keyed_df.join(
        broadcast_if_small(
            duplicate_keys_df.select("doc"), n_duplicate_keys * _BYTES_PER_KEY
        ),
        "doc",
        "left_anti",
    )
    if n_tied_keys:
        tied_keys_df = broadcast_if_small(
            duplicate_keys_df.filter("stays").select("doc"),
            n_tied_keys * _BYTES_PER_KEY,
        )
        deduped_df = deduped_df.unionByName(
            keyed_df.join(tied_keys_df, "doc", "left_semi").dropDuplicates(["doc"])
        )
    return deduped_df.select("row.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
