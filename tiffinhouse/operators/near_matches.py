"""Link all strings within an edit distance of two, without comparing or enumerating all pairs.

If a string is split into three segments, two edits leave at least one intact, at nearly the same position in the
other string (Li, Deng, Wang and Feng, 2011). Strings are therefore compared only within buckets keyed by a
segment. A bucket that is still too large, e.g. because every address starts with the same town, is split
recursively: shared substrings are removed, which preserves edit distance, and the remainders are segmented again.
A large bucket whose strings are too similar to split is linked through a few anchors. Connectivity is preserved
at every depth.

Each entry is a `text` in a `bucket`, with its current remainder in `rest`. An indexed entry is split into segments
and has a remainder of length `width`. A `probe` entry is up to two characters longer and is searched for those
segments.
"""

from pyspark.sql import DataFrame

from tiffinhouse.functions.sql import add_optimizer_barrier, named_exprs, union_all
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.storage.scratch import spill

MAX_EDIT_DISTANCE = 2
LARGE_BUCKET_THRESHOLD = 32

_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1


def find_fuzzy_match_edges(
    texts: DataFrame, bucket_threshold: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `text` values in the same `block` and within `MAX_EDIT_DISTANCE`.

    The edges form the same connected components as all matching pairs would, regardless of `bucket_threshold`.
    The result may contain duplicates.
    """
    entries = _bucket_by_length(texts)
    edge_dfs = []
    while True:
        candidates = spill(
            lookup_join(
                entries,
                _find_candidate_buckets(entries, bucket_threshold),
                "bucket",
                "inner",
            )
        )
        edge_dfs.append(_compare_within_buckets(candidates.filter("NOT is_crowded")))
        large_buckets = candidates.filter("is_crowded")
        has_splittable, has_unsplittable = large_buckets.selectExpr(
            "any(can_be_cut)", "any(NOT can_be_cut)"
        ).first()
        if has_unsplittable:
            edge_dfs.append(_link_to_anchors(large_buckets.filter("NOT can_be_cut")))
        if not has_splittable:
            return union_all(edge_dfs)
        entries = spill(
            _bucket_by_segment(
                _strip_common_affixes(large_buckets.filter("can_be_cut"))
            )
        )


def _bucket_by_length(texts: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        [
            "false, 0",
            *(f"true, {length_diff}" for length_diff in range(MAX_EDIT_DISTANCE + 1)),
        ]
    )
    entries = texts.selectExpr(
        "block",
        "text",
        f"stack({MAX_EDIT_DISTANCE + 2}, {stack_args}) AS (probe, surplus)",
    )
    width = "length(text) - surplus"
    return entries.selectExpr(
        f"xxhash64(block, {width}) AS bucket",
        "probe",
        "text",
        "text AS rest",
        f"{width} AS width",
    )


def _find_candidate_buckets(entries: DataFrame, bucket_threshold: int) -> DataFrame:
    """Return the buckets that contain both indexed and probe entries and at least two distinct strings."""
    bucket_stats = entries.groupBy("bucket").agg(
        *named_exprs(
            smaller_side="least(count_if(probe), count_if(NOT probe))",
            has_several="min(xxhash64(text)) != max(xxhash64(text))",
            can_be_cut=f"min(width) >= {_NUM_SEGMENTS}",
        )
    )
    candidates = bucket_stats.filter("smaller_side > 0 AND has_several")
    return candidates.selectExpr(
        "bucket", "can_be_cut", f"smaller_side > {bucket_threshold} AS is_crowded"
    )


def _compare_within_buckets(entries: DataFrame) -> DataFrame:
    indexed_entries = entries.filter("NOT probe").selectExpr("bucket", "text AS a")
    probes = entries.filter("probe").selectExpr("bucket", "text AS b")
    is_match = f"(length(a), a) < (length(b), b) AND levenshtein(a, b, {MAX_EDIT_DISTANCE}) >= 0"
    return indexed_entries.join(probes, "bucket").filter(is_match).select("a", "b")


def _link_to_anchors(entries: DataFrame) -> DataFrame:
    """Build edges for buckets whose indexed strings differ in at most two positions and so all match each other.

    A probe matches an indexed string by sharing none, one or both of the characters at those positions. Each such
    signature gets one indexed string as its anchor, and every string is compared with the anchors of its signatures.
    """

    def signature_expr(position: int) -> str:
        return f"explode(array_union(array(''), IF(probe, split(rest, ''), array(substr(rest, {position}, 1)))))"

    signatures = entries.selectExpr(
        "bucket",
        "probe",
        "text",
        f"{signature_expr(1)} AS first",
        f"{signature_expr(2)} AS second",
    )
    join_keys = ["bucket", "first", "second"]
    anchors = (
        signatures.filter("NOT probe")
        .groupBy(*join_keys)
        .agg(*named_exprs(a="min(text)"))
    )
    pairs = (
        lookup_join(signatures, anchors, join_keys, "inner")
        .selectExpr("a", "text AS b")
        .filter("a != b")
        .distinct()
    )
    return pairs.filter(f"levenshtein(a, b, {MAX_EDIT_DISTANCE}) >= 0")


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from `rest`. Only the min and max values need to be compared."""

    def prefix_length(expr: str) -> str:
        return f"size(filter(sequence(1, min(width)), n -> left(min({expr}), n) = left(max({expr}), n)))"

    affix_lengths = entries.groupBy("bucket").agg(
        *named_exprs(head=prefix_length("rest"), tail=prefix_length("reverse(rest)"))
    )
    strip_length = "least(head + tail, width)"
    return add_optimizer_barrier(
        lookup_join(entries, affix_lengths, "bucket", "inner").selectExpr(
            "bucket",
            "probe",
            "text",
            f"substr(rest, head + 1, length(rest) - {strip_length}) AS rest",
            f"width - {strip_length} AS width",
        )
    )


def _bucket_by_segment(entries: DataFrame) -> DataFrame:
    """Emit one entry per segment or, for probes, one per position where that segment could appear intact."""
    segment_shifts = ", ".join(
        f"struct({part} AS part, {shift} AS shift)"
        for part in range(_NUM_SEGMENTS)
        for shift in range(-part, part + 1)
    )
    is_valid_shift = f"IF(probe, abs(length(rest) - width - shift) <= {MAX_EDIT_DISTANCE} - part, shift = 0)"
    shifted_entries = entries.selectExpr(
        "*", f"inline(array({segment_shifts}))"
    ).filter(is_valid_shift)
    start, end = (
        f"int({boundary} * width DIV {_NUM_SEGMENTS})"
        for boundary in ("part", "(part + 1)")
    )
    segments = shifted_entries.selectExpr(
        "*", f"{start} + shift AS start", f"{end} - {start} AS size"
    )
    return segments.selectExpr(
        "xxhash64(bucket, part, substr(rest, start + 1, size)) AS bucket",
        "probe",
        "text",
        "concat(left(rest, start), substr(rest, start + size + 1)) AS rest",
        "width - size AS width",
    ).distinct()
