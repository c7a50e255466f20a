"""Extract typed values from untrusted JSON in the JVM, without failing the job on bad input.

JSON is parsed against a `Shape`, a lightweight schema: a dict of fields, a list holding the element shape, or a leaf.
A `TEXT` leaf returns a string unchanged, or the JSON text of any other value. A `RAW` leaf is input for the numeric
casts below. Values that are missing, JSON null, malformed or too large for their type become null.

Spark would parse numbers as doubles, so each number is first quoted and wrapped in markers to preserve its precision.
The markers are generated randomly at import time so that input documents cannot spoof them.
"""

import secrets
import string

from pyspark.sql import DataFrame

from tiffinhouse.catalog.table import AMOUNT_TYPE
from tiffinhouse.functions.sql import with_barrier_column

type Shape = str | list[Shape] | dict[str, Shape]

TEXT, RAW = "text", "raw"

_MARKER_LETTERS = sorted(set(string.ascii_letters) - set("eE"))
_NUMBER, _STRING, _FRAME, _KEY = (
    "".join(secrets.choice(_MARKER_LETTERS) for _ in range(12)) for _ in range(4)
)

_FROM_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit',
    {", ".join(f"'{limit}', '{2**31 - 1}'" for limit in ("maxNestingDepth", "maxStringLen"))}
)"""
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_NEXT_STRING = rf'\G([^"]*+")({_REST_OF_STRING})'
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_REST_OF_STRING})*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?!\s*:)'
_SHORT_STRING = r'"(?:[^"\\]|\\.){0,10000}+"'
_NEXT_LONG_KEY = (
    rf'\G((?:[^"]++|{_SHORT_STRING}|"{_REST_OF_STRING}(?!\s*:))*+)("{_REST_OF_STRING})'
)
_DECIMAL_PATTERN = r"^-?\d+(?:\.\d+)?\z"
_TIMESTAMP_PATTERN = (
    r"^((?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"
)
_EXTENDED_JSON_DATE_PATTERN = (
    r'^\{"\$date":"(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)(?:\.\d+)?Z"\}\z'
)


def _bind(name: str, value: str, body: str) -> str:
    """Evaluate `body` with `name` bound to `value`, which is computed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _sql_type(shape: Shape) -> str:
    if isinstance(shape, dict):
        return f"struct<{', '.join(f'`{name}`: {_sql_type(child)}' for name, child in shape.items())}>"
    return f"array<{_sql_type(shape[0])}>" if isinstance(shape, list) else "string"


def _build_sentinel(shape: Shape) -> str:
    """Build a JSON value that matches `shape` and contains the `_FRAME` marker."""
    if isinstance(shape, dict):
        return next(
            f'{{"{name}":{_build_sentinel(child)}}}' for name, child in shape.items()
        )
    return (
        f"[{_build_sentinel(shape[0])}]" if isinstance(shape, list) else f'"{_FRAME}"'
    )


def _wrap_with_sentinel(text: str, shape: Shape) -> str:
    """Mark the numbers in `text` and wrap it in a `[value, sentinel]` pair.

    `from_json` ignores trailing content. The sentinel is parsed as the second element only if `text` is a single value.
    """
    marked = (
        f"""regexp_replace({text}, r'{_NEXT_NUMBER}', '$1"{_NUMBER}$2{_NUMBER}"')"""
    )
    return f"""concat('{{"{_FRAME}":[', {marked}, ',{_build_sentinel(shape)}]}}')"""


def _unwrap_sentinel_pair(pair: str) -> str:
    return _bind(
        "pair",
        pair,
        f"IF(size(pair) = 2 AND contains(string(pair[1]), '{_FRAME}'), pair[0], NULL)",
    )


def _escape_long_keys(text: str) -> str:
    """Rewrite each long key as a value between two markers, as the parser's key length limit is not configurable."""
    return f"""regexp_replace({text}, r'{_NEXT_LONG_KEY}', '$1"{_KEY}":$2,"{_KEY}{_KEY}"')"""


def _mark_strings(wrapped_json: str) -> str:
    """Prefix each key and string with a marker so it cannot be mistaken for an object, then unwrap the value."""
    marked = f"regexp_replace({wrapped_json}, r'{_NEXT_STRING}', '$1{_STRING}$2')"
    return _unwrap_sentinel_pair(
        f"from_json({marked}, '{_STRING}{_FRAME} array<string>', {_FROM_JSON_OPTIONS}).{_STRING}{_FRAME}"
    )


def _parse_by_level(marked: str, shape: Shape) -> str:
    """Parse each nested value separately, so a type mismatch nulls that value without affecting its siblings."""
    if isinstance(shape, list):
        elements = f"IF(startswith({marked}, '['), from_json({marked}, 'array<string>', {_FROM_JSON_OPTIONS}), NULL)"
        return (
            f"transform({elements}, element -> {_parse_by_level('element', shape[0])})"
        )
    if isinstance(shape, dict):
        flat_schema = _sql_type({f"{_STRING}{name}": RAW for name in shape})
        fields = f"IF(startswith({marked}, '{{'), from_json({marked}, '{flat_schema}', {_FROM_JSON_OPTIONS}), NULL)"
        field_exprs = {
            name: _parse_by_level(f"fields.`{_STRING}{name}`", child)
            for name, child in shape.items()
        }
        return _bind("fields", fields, _build_nullable_struct("fields", field_exprs))
    return f"""regexp_replace({marked}, '"{_STRING}{_KEY}":|,"{_STRING}{_KEY}{_KEY}"|{_STRING}', '')"""


def _build_nullable_struct(source_expr: str, field_exprs: dict[str, str]) -> str:
    fields = ", ".join(f"{value} AS `{name}`" for name, value in field_exprs.items())
    return f"IF({source_expr} IS NULL, NULL, struct({fields}))"


def _restore_number_literals(value: str, shape: Shape) -> str:
    """Restore the original number literals in all `TEXT` leaves."""
    if isinstance(shape, list):
        return f"transform({value}, element -> {_restore_number_literals('element', shape[0])})"
    if isinstance(shape, dict):
        return _build_nullable_struct(
            value,
            {
                name: _restore_number_literals(f"{value}.`{name}`", child)
                for name, child in shape.items()
            },
        )
    unmarked = f"""regexp_replace({value}, '"?{_NUMBER}"?', '')"""
    return (
        f"IF(contains({value}, '{_NUMBER}'), {unmarked}, {value})"
        if shape == TEXT
        else value
    )


def parse(text: str, shape: Shape) -> str:
    """Parse `text` into `shape`. Return null unless the entire input is valid JSON of the expected top-level type.

    `from_json` drops an entire array if one element has the wrong type, so the few corrupt records are parsed again.
    """
    schema = f"{_FRAME} array<{_sql_type(shape)}>, misfit string"
    attempt = f"from_json({_wrap_with_sentinel(text, shape)}, '{schema}', {_FROM_JSON_OPTIONS})"
    fallback = _bind(
        "marked",
        _mark_strings(_escape_long_keys("attempt.misfit")),
        _parse_by_level("marked", shape),
    )
    parsed = _bind(
        "attempt",
        attempt,
        f"IF(attempt.misfit IS NULL, {_unwrap_sentinel_pair(f'attempt.{_FRAME}')}, {fallback})",
    )
    return _bind("parsed", parsed, _restore_number_literals("parsed", shape))


def parse_json_fields(
    df: DataFrame, column: str, fields: dict[str, Shape]
) -> DataFrame:
    """Parse the JSON object in `column` once and add the requested fields as the struct column `doc`."""
    return with_barrier_column(df, "doc", parse(column, fields))


def is_json_object(text: str) -> str:
    """Check whether the entire input is a valid JSON object."""
    return f"({parse(text, {_FRAME: RAW})} IS NOT NULL)"


def array_length(text: str) -> str:
    """Return the number of elements, or null unless the entire input is a valid JSON array."""
    return f"array_size({parse(text, [{_FRAME: RAW}])})"


def field_types(text: str) -> str:
    """Return a JSON object's top-level fields as an array of (`key`, `json_type`), or null for any other input.

    Types are 'null', 'array', 'object', 'string', 'boolean' and 'number'. Duplicate keys keep their last occurrence.
    """
    entries = f"map_entries(IF(startswith(marked, '{{'), from_json(marked, 'map<string, string>', {_FROM_JSON_OPTIONS}), NULL))"
    is_last = (
        "NOT array_contains(slice(fields.key, index + 2, size(fields)), field.key)"
    )
    has_unique_keys = "size(array_distinct(fields.key)) = size(fields)"
    deduplicated = (
        f"IF({has_unique_keys}, fields, filter(fields, (field, index) -> {is_last}))"
    )
    json_type = f"""CASE
        WHEN field.value IS NULL THEN 'null'
        WHEN startswith(field.value, '{_STRING}{_NUMBER}') THEN 'number'
        WHEN startswith(field.value, '{_STRING}') THEN 'string'
        ELSE decode(left(field.value, 1), '[', 'array', '{{', 'object', 'boolean')
    END"""
    typed_fields = f"transform({deduplicated}, field -> struct(replace(field.key, '{_STRING}') AS key, {json_type} AS json_type))"
    return _bind(
        "fields",
        _bind("marked", _mark_strings(_wrap_with_sentinel(text, RAW)), entries),
        typed_fields,
    )


def as_timestamp(text: str) -> str:
    """Cast a `YYYY-MM-DD HH:MM:SS` leaf to `timestamp_ntz`.

    Accepts a 'T' separator, up to six fractional digits and a time zone suffix, which is ignored.
    """
    return (
        f"try_cast(regexp_extract({text}, r'{_TIMESTAMP_PATTERN}', 1) AS timestamp_ntz)"
    )


def _extract_exponent(raw: str) -> str:
    return (
        rf"coalesce(try_cast(regexp_extract({raw}, r'[eE]([-+]?\d+)', 1) AS double), 0)"
    )


def _is_zero(raw: str) -> str:
    return f"{raw} NOT RLIKE '^[^eE]*[1-9]'"


def as_decimal(raw: str, sql_type: str = AMOUNT_TYPE) -> str:
    """Cast a JSON number, or a string like '-12.50', to a decimal type, rounding half away from zero.

    Numbers that round to zero in every decimal type are replaced with '0' first, as the cast would expand the exponent.
    """
    digits = f"""CASE
        WHEN NOT startswith({raw}, '{_NUMBER}') THEN regexp_extract({raw}, r'{_DECIMAL_PATTERN}', 0)
        WHEN (contains({raw}, 'e') OR contains({raw}, 'E'))
            AND ({_is_zero(raw)} OR {_extract_exponent(raw)} < -40 - length({raw})) THEN '0'
        ELSE replace({raw}, '{_NUMBER}')
    END"""
    return f"try_cast({digits} AS {sql_type})"


def as_rounded_int(raw: str) -> str:
    """Round a number half away from zero to a 32-bit integer; a plain cast would truncate it."""
    return f"try_cast({as_decimal(raw, 'decimal(10,0)')} AS int)"


def as_exact_int(raw: str, sql_type: str = "bigint") -> str:
    """Cast a number to an integer only if it is integral: 3.0 and 0.3e1 become 3, and 3.5 becomes null."""
    scale = rf"length(regexp_extract({raw}, r'\.(\d+)', 1))"
    trailing_zeros = (
        rf"length(regexp_extract(replace({raw}, '.'), r'^\D*\d*[1-9](0*)', 1))"
    )
    is_integer = f"{raw} NOT RLIKE '[.eE]' OR {_is_zero(raw)} OR {scale} - {trailing_zeros} <= {_extract_exponent(raw)}"
    return f"IF({is_integer}, try_cast({as_decimal(raw, 'decimal(19,0)')} AS {sql_type}), NULL)"


def unwrap_id(text: str) -> str:
    """Extract the ID from an Extended JSON `{"$oid": id}` leaf; return any other text unchanged."""
    is_wrapped = (
        f"""startswith({text}, '{{"$oid":') AND size(json_object_keys({text})) = 1"""
    )
    return f"IF({is_wrapped}, {parse(text, {'$oid': TEXT})}.`$oid`, {text})"


def unwrap_timestamp(text: str) -> str:
    """Parse a timestamp leaf. Extended JSON `{"$date": time}` values are truncated to whole seconds."""
    return as_timestamp(
        f"regexp_replace({text}, r'{_EXTENDED_JSON_DATE_PATTERN}', '$1 $2')"
    )
