"""Compare rows regardless of their order."""

import math
from collections import Counter

from tests.bruteforce import reading


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df):
    return sorted((tuple(row) for row in df.collect()), key=_nulls_first_key)


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def _normalize_value(name, value):
    """Normalize JSON in the `data` column so that formatting differences are ignored."""
    return (
        reading.serialize_json(reading.parse_json(value))
        if name == "data" and reading.parse_json(value) is not None
        else value
    )


def assert_same_rows(actual, expected):
    """Assert that rows match on the expected columns: floats within a tolerance, other values exactly."""
    if not expected:
        assert actual == []
        return
    float_columns = [
        name
        for name in expected[0]
        if any(isinstance(row[name], float) for row in expected)
    ]
    exact_columns = [name for name in expected[0] if name not in float_columns]

    def get_exact_values(row):
        return tuple(_normalize_value(name, row[name]) for name in exact_columns)

    actual_counts = Counter(map(get_exact_values, actual))
    expected_counts = Counter(map(get_exact_values, expected))
    missing = list((expected_counts - actual_counts).elements())
    unexpected = list((actual_counts - expected_counts).elements())
    if missing or unexpected:
        raise AssertionError(
            f"{exact_columns}: {len(missing)} missing, as {missing[:3]}; {len(unexpected)} surplus, as {unexpected[:3]}"
        )
    sorted_rows = [
        sorted(rows, key=lambda row: _nulls_first_key(get_exact_values(row)))
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        for name in float_columns:
            assert actual_row[name] == expected_row[name] or math.isclose(
                actual_row[name], expected_row[name], rel_tol=1e-9
            ), (actual_row, expected_row)
