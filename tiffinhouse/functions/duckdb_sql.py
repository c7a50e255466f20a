"""JSON parsing rules in DuckDB SQL.

Each package has a `duckdb_sql` module that defines its jobs' expected output as plain SQL over views named after
the tables. These reference queries are an independent check on the Spark code, which never runs them.
"""

_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?$"
_DECIMAL_PATTERN = r"-?\d+(\.\d+)?"


def parsed(text_expr: str) -> str:
    """Return SQL that parses a string as JSON, yielding null if it is malformed."""
    return f"TRY_CAST({text_expr} AS JSON)"


def extract_text(json_expr: str, path: str) -> str:
    """Return SQL that extracts a JSON field as a string."""
    return f"json_extract_string({json_expr}, '$.{path}')"


def extract_timestamp(json_expr: str, path: str) -> str:
    """Return SQL that extracts a JSON field as a timestamp."""
    return f"TRY_CAST(regexp_extract({extract_text(json_expr, path)}, '{_TIMESTAMP_PATTERN}', 1) AS TIMESTAMP)"


def extract_number(json_expr: str, path: str, sql_type: str = "DECIMAL(14,2)") -> str:
    """Return SQL that extracts a JSON field as a number, rounded to the scale of `sql_type`."""
    text_expr = extract_text(json_expr, path)
    return f"TRY_CAST(CASE WHEN regexp_full_match({text_expr}, '{_DECIMAL_PATTERN}') THEN {text_expr} END AS {sql_type})"


def extract_integer(json_expr: str, path: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that extracts a JSON field as an integer, yielding null for fractional values."""
    decimal_expr = extract_number(json_expr, path, "DECIMAL(38,12)")
    return f"TRY_CAST(CASE WHEN {decimal_expr} % 1 = 0 THEN {decimal_expr} END AS {sql_type})"


def elements(array_expr: str) -> str:
    """Return SELECT expressions that unnest a JSON array into `position` and `element`."""
    items_expr = f"json_extract({array_expr}, '$[*]')"
    return f"(generate_subscripts({items_expr}, 1) - 1)::INTEGER AS position, unnest({items_expr}) AS element"
