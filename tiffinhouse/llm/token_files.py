"""Write token ids to compact binary shards in document order, and read them back.

Each token id is remapped to its frequency rank in the corpus so that most fit in one byte, and the ranks are encoded
with `stream_vbyte`. A token store is a directory containing:

- `ranks/`: Parquet table of each `token_id` with its `count` and zero-based `rank`;
- `shards/`: the binary shard files;
- `manifest/`: Parquet table of each shard's `file`, `n_docs`, `n_tokens`, `n_bytes` and `start` (global token offset).

Shard layout (little-endian):

1. header: the 8-byte magic `TOKRANK1`, the document count and the number of leading null-id documents (int64 each);
2. index: the id, token count and data size in bytes of each document (int64 each);
3. the control bytes of all documents;
4. the data bytes of all documents.

Each document is padded to a multiple of four tokens so it can be decoded independently. Every task attempt writes
unique file names and the manifest is written last, so readers never see orphaned files from a lost executor.
"""

import uuid
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, inline, size

from tiffinhouse.llm.corpus import (
    limit_arrow_batch_size,
    read_documents,
    get_tokenizer_path,
)
from tiffinhouse.llm.ragged import (
    expand_ranges,
    from_bytes,
    from_lists,
    lengths_to_offsets,
    find_runs,
    to_bytes,
    to_lists,
)
from tiffinhouse.llm.stream_vbyte import DATA_BYTES, GROUP_SIZE, pack, unpack
from tiffinhouse.llm.tokenizing import tokenize
from tiffinhouse.operators.ordered import running_sum, scan_groups
from tiffinhouse.storage.files import FileSystem
from tiffinhouse.storage.scratch import new_scratch_path, spill

MAX_VOCABULARY_SIZE = 2**22
SHARD_BYTES = 32 * 2**20
EOS_TOKEN_ID = 2
_MAGIC = b"TOKRANK1"
_HEADER_BYTES = 24
_TOKENS_PER_BATCH = 2**20
_PACKED_SCHEMA = "struct<n_tokens long, control binary, data binary>"


def write_token_files(
    tokens_df: DataFrame, store_path: str, shard_bytes: int = SHARD_BYTES
) -> None:
    """Write the `ids` of all rows, sorted by `doc_id`, to a new token store at `store_path`.

    Token ids are staged in a compressed scratch table while their frequencies are counted, and only the encoded ranks
    are shuffled. Null `doc_id`s sort first, duplicates are kept, and null `ids` are treated as empty. Token ids must be
    in [0, `MAX_VOCABULARY_SIZE`), which bounds the size of the rank table. `store_path` is resolved as in Spark, so a
    path without a scheme refers to the cluster's default file system. PyArrow must also be able to open it.
    """
    store_path = FileSystem(tokens_df.sparkSession).full_path(store_path)
    packed_df = _pack_and_count_tokens(limit_arrow_batch_size(tokens_df))
    ids_by_rank = _rank_tokens(packed_df, store_path)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, docs in enumerate(_split_into_shards(batches, shard_bytes)):
            partition_id = docs["part"][0].as_py()
            n_tokens = docs["n_tokens"].to_numpy().sum()
            name = f"{partition_id:06}-{shard_index:06}-{uuid.uuid4().hex}.bin"
            n_bytes = _write_shard(f"{store_path}/shards/{name}", docs)
            yield pa.record_batch(
                {
                    "file": [name],
                    "n_docs": [len(docs)],
                    "n_tokens": [n_tokens],
                    "n_bytes": [n_bytes],
                }
            )

    sorted_df = _remap_and_sort(packed_df, ids_by_rank)
    shards_df = spill(
        sorted_df.mapInArrow(
            write_shards, "file string, n_docs long, n_tokens long, n_bytes long"
        )
    )
    manifest_df = scan_groups(shards_df, [], ["file"], start=running_sum("n_tokens"))
    manifest_df.withColumn("start", expr("start - n_tokens")).write.parquet(
        f"{store_path}/manifest"
    )


def _pack_documents(padded_values: np.ndarray, lengths: np.ndarray) -> pa.StructArray:
    """Encode documents as `_PACKED_SCHEMA` structs, given their group-padded values and unpadded lengths."""
    control, data = pack(padded_values)
    group_offsets = _group_offsets(lengths)
    columns = [
        lengths,
        to_bytes(control, group_offsets),
        to_bytes(data, lengths_to_offsets(DATA_BYTES[control])[group_offsets]),
    ]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "control", "data"])


def _pack_and_count_tokens(tokens_df: DataFrame) -> DataFrame:
    """Stage each `doc_id` with its original ids in `packed`. Each batch's token `counts` go on its first row."""

    @arrow_udf(
        f"packed {_PACKED_SCHEMA}, counts array<struct<token_id long, count long>>"
    )
    def pack_and_count(id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_lists(id_lists)
        if not ((ids >= 0) & (ids < MAX_VOCABULARY_SIZE)).all():
            raise ValueError(f"Token ids must be from 0 to {MAX_VOCABULARY_SIZE - 1}.")
        lengths, distinct_ids = np.diff(offsets), np.flatnonzero(
            counts := np.bincount(ids)
        )
        packed = _pack_documents(
            np.insert(ids, np.repeat(offsets[1:], -lengths % GROUP_SIZE), 0), lengths
        )
        token_counts = pa.StructArray.from_arrays(
            [distinct_ids, counts[distinct_ids]], ["token_id", "count"]
        )
        counts_column = to_lists(
            token_counts, np.append(0, np.full(len(id_lists), len(distinct_ids)))
        )
        return pa.StructArray.from_arrays([packed, counts_column], ["packed", "counts"])

    # Spark chains a UDF whose only input is the ids with the UDF that produces them, so the ids never enter the JVM.
    packed_df = tokens_df.select(
        col("doc_id").cast("long"), pack_and_count("ids").alias("prepared")
    ).select("doc_id", "prepared.*")
    scratch_path = new_scratch_path(tokens_df.sparkSession, "token-ids")
    packed_df.write.parquet(scratch_path, compression="zstd")
    return tokens_df.sparkSession.read.schema(packed_df.schema).parquet(scratch_path)


def _rank_tokens(packed_df: DataFrame, store_path: str) -> np.ndarray:
    """Write the rank table and return the token ids by descending frequency, breaking ties by ascending id."""
    counts = (
        packed_df.select(inline("counts"))
        .groupBy("token_id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    ranked = counts.sort_by([("count", "descending"), ("token_id", "ascending")])
    ranked = ranked.append_column("rank", pa.array(np.arange(len(ranked))))
    packed_df.sparkSession.createDataFrame(ranked).coalesce(1).write.parquet(
        f"{store_path}/ranks"
    )
    return ranked["token_id"].to_numpy()


def _remap_and_sort(packed_df: DataFrame, ids_by_rank: np.ndarray) -> DataFrame:
    """Remap token ids to ranks, then range-partition and sort the documents by `doc_id`.

    Partition bounds are quantiles of `doc_id` alone. Spark's range partitioner would re-encode every row to sample it.
    """
    n_partitions = int(packed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = packed_df.select("doc_id").approxQuantile(
        "doc_id", [i / n_partitions for i in range(n_partitions)], 0.1 / n_partitions
    )
    bounds = np.array(quantiles[1:])
    ranks = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))

    @arrow_udf("int")
    def assign_partition(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.where(
                doc_ids.is_null(),
                0,
                bounds.searchsorted(doc_ids.fill_null(0).to_numpy()),
            ),
            pa.int32(),
        )

    @arrow_udf(_PACKED_SCHEMA)
    def remap_to_ranks(docs: pa.Array) -> pa.Array:
        lengths, control, data = docs.flatten()
        return _pack_documents(
            ranks[unpack(from_bytes(control)[0], from_bytes(data)[0])],
            lengths.to_numpy(),
        )

    remapped_df = packed_df.select(
        "doc_id",
        assign_partition("doc_id").alias("part"),
        remap_to_ranks("packed").alias("packed"),
    )
    sorted_df = remapped_df.repartitionById(n_partitions, "part").sortWithinPartitions(
        "doc_id", "packed"
    )
    return sorted_df.select("doc_id", "part", "packed.*")


def _group_offsets(lengths: np.ndarray) -> np.ndarray:
    return lengths_to_offsets(-(-lengths // GROUP_SIZE))


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= shard_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow file system and path."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip(
            "/"
        )
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _write_shard(path: str, docs: pa.RecordBatch) -> int:
    (control, _), (data, data_offsets) = from_bytes(docs["control"]), from_bytes(
        docs["data"]
    )
    header = np.array([len(docs), docs["doc_id"].null_count], "<i8")
    index = np.column_stack(
        [docs["doc_id"].fill_null(0), docs["n_tokens"], np.diff(data_offsets)]
    ).astype("<i8")
    fs, path = _locate(path)
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(path) as file:
        return sum(map(file.write, (_MAGIC, header, index.ravel(), control, data)))


def read_token_files(spark: SparkSession, store_path: str) -> DataFrame:
    """Read a token store as one row per document: `doc_id`, `start` (global token offset) and `ids`."""
    store_path = FileSystem(spark).full_path(store_path)
    ranks = spark.read.parquet(f"{store_path}/ranks").toArrow().sort_by("rank")
    ids_by_rank = ranks["token_id"].to_numpy().astype(np.int32)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    f"{store_path}/shards/{shard['file']}",
                    shard["start"],
                    shard["n_bytes"],
                    ids_by_rank,
                )

    manifest_df = spark.read.parquet(f"{store_path}/manifest")
    n_partitions = max(
        min(manifest_df.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))), 1
    )
    return manifest_df.repartition(n_partitions).mapInArrow(
        read_shards, "doc_id long, start long, ids array<int>"
    )


def _read_shard(
    path: str, shard_offset: int, expected_bytes: int, ids_by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    fs, path = _locate(path)
    with fs.open_input_stream(path) as file:
        content = file.readall()
    if len(content) != expected_bytes or not content.startswith(_MAGIC):
        raise ValueError(f"{path} is damaged.")
    n_docs, n_null_ids = np.frombuffer(content, "<i8", 2, len(_MAGIC))
    index = np.frombuffer(content, "<i8", 3 * n_docs, _HEADER_BYTES)
    doc_ids, lengths, data_sizes = index.reshape(-1, 3).T
    group_offsets = _group_offsets(lengths)
    data_offsets = lengths_to_offsets(data_sizes)
    token_offsets = lengths_to_offsets(lengths)
    control, data = np.split(
        np.frombuffer(content, np.uint8, offset=_HEADER_BYTES + index.nbytes),
        group_offsets[-1:],
    )
    for start, stop in pairwise(find_runs(token_offsets[:-1] // _TOKENS_PER_BATCH)[1]):
        padded_ranks = unpack(
            control[group_offsets[start] : group_offsets[stop]],
            data[data_offsets[start] : data_offsets[stop]],
        )
        padded_offsets = (
            group_offsets[start : stop + 1] - group_offsets[start]
        ) * GROUP_SIZE
        _, pad_indices = expand_ranges(
            padded_offsets[:-1] + lengths[start:stop], padded_offsets[1:]
        )
        ids = to_lists(
            ids_by_rank[np.delete(padded_ranks, pad_indices)],
            token_offsets[start : stop + 1] - token_offsets[start],
        )
        batch_doc_ids = pa.array(
            doc_ids[start:stop], mask=np.arange(start, stop) < n_null_ids
        )
        yield pa.record_batch(
            {
                "doc_id": batch_doc_ids,
                "start": shard_offset + token_offsets[start:stop],
                "ids": ids,
            }
        )


def token_file_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through a scratch token store and return each one's offset, length and checksum."""

    @arrow_udf("long")
    def compute_crc32(id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_lists(id_lists)
        return pa.array(
            [
                zlib.crc32(ids[start:stop].astype("<u4"))
                for start, stop in pairwise(offsets)
            ],
            pa.int64(),
        )

    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    store_path = new_scratch_path(spark, "tokens")
    write_token_files(
        tokenize(
            read_documents(spark, folder), tokenizer_path, EOS_TOKEN_ID, by_word=True
        ),
        store_path,
    )
    return read_token_files(spark, store_path).select(
        "doc_id",
        "start",
        size("ids").cast("long").alias("n_tokens"),
        compute_crc32("ids").alias("ids_crc32"),
    )
