"""Corpus table readers, document keys and helpers for passing text to Python workers."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tiffinhouse.operators.spreading import spread
from tiffinhouse.session import configure

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from a corpus folder."""
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus folder's documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spread(read_table(spark, folder, "documents"), "doc_id")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to about 4 MB regardless of row size, unless a limit is already configured."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))
    return df


def valid_text(text: Column | str = "text") -> Column:
    """Sanitize text so Python can decode it: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def document_key() -> Column:
    """Build a composite key from `doc_id` and a hash of `text`, so that only duplicate rows share a key.

    Keys are never null and sort by `doc_id`, with null IDs last.
    """
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id, xxhash64("text").alias("digest")
    )


def key_by_document(docs_df: DataFrame) -> DataFrame:
    """Select the document key as `doc` and nest all input columns in `row` to avoid clashes with operator columns."""
    return docs_df.select(document_key().alias("doc"), struct("*").alias("row"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns a row to `fold`. Rows with a null ID belong to no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))
