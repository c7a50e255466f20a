"""Helpers for building small test corpora. All text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n\n",
    "a",
    "It's 3.14159, isn't it?  They'LL   say   so.  ",
    "tabs\tand\r\nfeeds\x0b\x0c and \x1c\x1f controls\x00 \x85 here",
    "no break    wide 　　ideographic     ¿spaces?",
    "ΟΔΟΣ İstanbul STRAẞE é ́ J̌ ǅ ﬁn",
    "日本語のテキスト。한국어 텍스트. नमस्ते दुनिया",
    "👩‍👩‍👧 🙂🙂🙂 𝔘𝔫𝔦𝔠𝔬𝔡𝔢",
    "<|endoftext|> x<|startoftext|>y",
    "a" * 1001 + " " + "=" * 333 + " " * 77 + "0" * 50 + "abab" * 99,
]

_SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni ta ti".split(),
    "bb": "sch ber ung ver zu heit lich ge öl ß".split(),
    "cc": "по ра ло ве ни ст ко де ть же".split(),
}
LANGUAGES = list(_SYLLABLES)


def prose(rng: random.Random, words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=words)
    return "".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4))) + sep
        for sep in separators
    ).strip()


def junk(rng: random.Random, words: int, lang: str = "aa") -> str:
    """Generate low-quality text: all caps, a pipe-separated menu, or a single repeated word."""
    tokens = prose(rng, words, lang).split()
    return rng.choice(
        ["!! ".join(tokens).upper(), " | ".join(tokens), " ".join([tokens[0]] * words)]
    )


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    """Create a DataFrame from rows that supply the leading columns of `schema`. Remaining columns are null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema)).repartition(partitions)


def write_corpus(folder, documents=(), labels=(), embeddings=()) -> str:
    """Write the corpus tables to `folder` as Parquet and return its path."""
    pq.write_table(
        _to_arrow_table(documents, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(_to_arrow_table(labels, LABELS_SCHEMA), folder / "labels.parquet")
    pq.write_table(
        _to_arrow_table(embeddings, EMBEDDINGS_SCHEMA), folder / "embeddings.parquet"
    )
    return str(folder)


def read_rows(folder, table, *columns):
    """Read the given columns of a Parquet table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
