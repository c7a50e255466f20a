"""Corpus preprocessing pipeline: language filtering, line dedup, near-duplicate removal, domain mixing, tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the full output of the
previous stage. All stages except the last preserve the input columns, including any extra ones. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tiffinhouse.llm import byte_bpe, language, line_dedup, mixing, simhash
from tiffinhouse.llm.corpus import read_documents, read_table
from tiffinhouse.session import configure
from tiffinhouse.storage.scratch import spill


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on rows with a `lang` label and drop documents not mostly in known languages.

    Documents whose text is null or contains no letters are also dropped. A mix of known languages or a null `lang`
    does not exclude a document. Duplicate rows are kept or dropped together.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen three-line spans, drop documents with no remaining content, and recompute `n_chars`.

    Null, empty and short texts are unchanged. Duplicate rows are treated as a single document.
    """
    return line_dedup.deduplicate_document_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicate documents.

    Documents are linked when their SimHashes over four-word shingles are within a Hamming distance of four.
    Null and blank texts form a single cluster, and duplicate rows are reduced to one.
    """
    configure(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to balance languages and reduce the share of low-quality text.

    The domain model is trained on the rows of `docs` that appear in the corpus's `labels` table. If there are none,
    every row is kept once. Rows with null or blank text are also kept once. Duplicate rows each get the same number
    of copies.
    """
    model = mixing.train_language_quality_model(
        docs, read_table(spark, sf_dir, "labels")
    )
    return mixing.resample(
        docs, mixing.fit_mixture(docs, model, mixing.BALANCED_LANGUAGES)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE and return `doc_id`, `lang`, `source`, `ids`, `n_tokens` and `decodes_exactly`.

    Null or empty text produces no tokens, and duplicate rows get identical encodings. Only invalid UTF-8 fails the
    round-trip check reported in `decodes_exactly`.
    """
    return byte_bpe.encode_and_decode(
        docs, byte_bpe.load_default_vocabulary()
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "coded.ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.decoded = binary(coalesce(text, '')) AS decodes_exactly",
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_domains),
    ("byte_bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is stored as Parquet under `spark.checkpoint.dir`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs
