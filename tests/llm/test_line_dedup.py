import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, create_df, read_rows
from tiffinhouse.llm.line_dedup import (
    remove_duplicate_lines,
    repeated_line_removal,
    deduplicate_document_lines,
)


def brute_force_dedup(rows, window_size=3):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        lines, duplicate_indices = text.split("\n") if text else [], set()
        for start in range(len(lines) - window_size + 1):
            window = tuple(lines[start : start + window_size])
            if window in seen and "".join(window).strip():
                duplicate_indices.update(range(start, start + window_size))
            seen.add(window)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(lines)), duplicate_indices.__contains__
            )
            if is_duplicate
        ]
        deduplicated_text = (
            "\n".join(
                line
                for index, line in enumerate(lines)
                if index not in duplicate_indices
            )
            if duplicate_indices
            else text
        )
        results[doc_id] = (
            deduplicated_text,
            len(lines),
            len(duplicate_indices),
            [(run[0], run[-1] + 1) for run in runs],
        )
    return results


def by_id(df):
    return {
        doc_id: (*values, list(map(tuple, spans)))
        for doc_id, *values, spans in df.collect()
    }


def run_line_dedup(docs, **options):
    return remove_duplicate_lines(docs, **options).withColumn("row", col("row.doc_id"))


def test_corpus_dedup_matches_brute_force_without_python_udfs(spark, corpus):
    expected = brute_force_dedup(read_rows(corpus, "documents", "doc_id", "text"))
    result = repeated_line_removal(spark, corpus)
    assert by_id(result) == expected
    assert sum(removed for _, _, removed, _ in expected.values()) > 500
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))


@pytest.mark.parametrize("size", [1, 3, 4])
def test_handles_overlapping_blank_and_self_repeating_windows(
    spark, many_partitions, size
):
    rng = random.Random(size)
    lines = ["a", "b", "ab", "A", "", " ", "c\r"]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    "\n".join(rng.choices(lines, k=rng.randint(1, 14)))
                    for _ in range(150)
                ),
            ]
        )
    )
    assert by_id(
        run_line_dedup(create_df(spark, rows), window_lines=size)
    ) == brute_force_dedup(rows, size)


def test_handles_very_long_text_and_heavily_duplicated_passage(spark):
    long_text = "\n".join(
        f"line {index}" if index % 7 < 4 else "refrain" for index in range(150_000)
    )
    rows = [
        (0, long_text),
        *((doc_id, f"x\ny\nz\nown {doc_id}") for doc_id in range(1, 2000)),
    ]
    assert by_id(run_line_dedup(create_df(spark, rows))) == brute_force_dedup(rows)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, "a\nb\nc\nunnamed"),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (8, "own\na\nb\nc"),
        (8, "d\ne\nf\ng"),
    ]
    expected = [
        (None, "unnamed"),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (8, "d\ne\nf\ng"),
        (8, "own"),
    ]
    assert (
        collect_sorted_tuples(
            run_line_dedup(create_df(spark, rows)).select("row", "text")
        )
        == expected
    )


def test_drops_fully_duplicated_documents_and_preserves_other_columns(spark):
    conflicting_columns = {
        name: lit(name) for name in ("row", "doc", "lines", "n_lines", "firsts", "a.b")
    }
    docs = create_df(
        spark, [(1, "a\nb\nc"), (2, "a\nb\nc"), (3, "a\nb\nc\nd"), (4, None), (5, "")]
    ).withColumns(conflicting_columns)
    result = deduplicate_document_lines(docs)
    assert result.columns == docs.columns
    expected = [(1, "a\nb\nc"), (3, "d"), (4, None), (5, "")]
    assert collect_sorted_tuples(result) == [
        (*row, None, None, None, *conflicting_columns) for row in expected
    ]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert repeated_line_removal(spark, empty_corpus).collect() == []
