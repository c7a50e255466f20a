"""Sample labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tiffinhouse.operators.joins import broadcast_if_small
from tiffinhouse.storage.scratch import spill

_BYTES_PER_LABEL = 48


def sample_quality_examples(
    docs: DataFrame, labels: DataFrame, at_most: int
) -> tuple[DataFrame, int]:
    """Join `docs` to at most `at_most` `quality` labels, sampled by lowest hash, and also return the label count.

    Labels that are null, are not 0 or 1, or have no matching document are ignored. Duplicate labels count once, and
    conflicting labels for a document both count.
    """
    valid_df = labels.filter("quality IN (0, 1)").select("doc_id", "quality")
    matched_df = spill(
        valid_df.join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
    )
    n_labels = matched_df.count()
    sample_key = xxhash64("doc_id", "quality") / 2.0**64 + 0.5
    if n_labels > at_most:
        # Pre-filter so the single task that selects the lowest hashes receives only about twice the rows it needs.
        matched_df = (
            matched_df.filter(sample_key * n_labels <= 2 * at_most + 100)
            .orderBy(sample_key)
            .limit(at_most)
        )
        n_labels = at_most
    return (
        docs.join(
            broadcast_if_small(matched_df, n_labels * _BYTES_PER_LABEL), "doc_id"
        ),
        n_labels,
    )
