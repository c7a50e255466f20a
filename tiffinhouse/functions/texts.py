"""Text transformations with no Spark built-in: JSON canonicalization and Unicode normalization."""

import json
import re
import secrets
import sys
import unicodedata
from collections.abc import Callable
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, regexp_replace, trim
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EXTENDED_JSON_DATE_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)(?:\.\d+)?Z", re.ASCII
)
_NUMBER_PATTERN = re.compile(r"(-?)(\d+)\.?(\d*)[eE]?(.*)")

# The JSON encoder cannot write exact decimals, so they are passed through as strings wrapped in this marker.
_RAW_NUMBER_MARKER = secrets.token_hex(16)

# Limit exponent expansion: even a short exponent can produce more zeros than fit in a row.
_MAX_CONSECUTIVE_ZEROS = 2**24


def _canonicalize_number(text: str) -> str:
    """Convert a JSON number to plain decimal notation, or to a normalized exponent form if too long to store."""
    sign, integer_part, fraction, exponent = _NUMBER_PATTERN.fullmatch(text).groups()
    coefficient = (integer_part + fraction).lstrip("0")
    if not (digits := coefficient.rstrip("0")):
        return "0"
    power = (
        (int(Decimal(exponent)) if exponent else 0)
        - len(fraction)
        + len(coefficient)
        - len(digits)
    )
    if max(power, -power - len(digits)) > _MAX_CONSECUTIVE_ZEROS:
        return f"{sign}{digits}e{Decimal(power)}"
    if power >= 0:
        return sign + digits + "0" * power
    digits = digits.rjust(1 - power, "0")
    return f"{sign}{digits[:power]}.{digits[power:]}"


def _parse_number(text: str) -> str:
    return f"{_RAW_NUMBER_MARKER}{_canonicalize_number(text)}{_RAW_NUMBER_MARKER}"


def _parse_integer(text: str) -> int | str:
    return int(text) if len(text) < 20 else _parse_number(text)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _unwrap_extended_json(fields: dict) -> object:
    if len(fields) != 1:
        return fields
    timestamp = fields.get("$date")
    if isinstance(timestamp, str) and (
        match := _EXTENDED_JSON_DATE_PATTERN.fullmatch(timestamp)
    ):
        return f"{match[1]} {match[2]}"
    return fields.get("$oid", fields)


def _encode_canonical_json(value: object) -> bytes:
    """Serialize a value as canonical UTF-8 JSON. Lone surrogates cannot be encoded and remain escaped."""
    text = json.dumps(value, ensure_ascii=False, sort_keys=True, check_circular=False)
    return (
        text.replace(f'"{_RAW_NUMBER_MARKER}', "")
        .replace(f'{_RAW_NUMBER_MARKER}"', "")
        .encode("utf-8", "backslashreplace")
    )


def _map_json_values(
    text: str,
    convert: Callable,
    return_type: DataType,
    object_hook: Callable | None = None,
) -> Column:
    """Parse and convert JSON strings in Arrow batches; return null for invalid or too deeply nested input."""

    def convert_batch(texts: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            object_hook=object_hook,
            parse_float=_parse_number,
            parse_int=_parse_integer,
            parse_constant=_reject_json_constant,
        )

        def convert_value(json_text: str | None) -> object:
            try:
                return None if json_text is None else convert(decoder.decode(json_text))
            except (ValueError, RecursionError):
                return None

        return pa.array(
            list(map(convert_value, texts.to_pylist())), to_arrow_type(return_type)
        )

    return arrow_udf(convert_batch, return_type)(expr(text))


def canonical_json(text: str) -> Column:
    """Canonicalize JSON so that equal values serialize identically; return null for invalid JSON.

    Keys are sorted by code point, a space follows each comma and colon, only required characters are escaped,
    and numbers are plain decimals without trailing zeros.
    """
    return _map_json_values(text, _encode_canonical_json, StringType())


def canonical_elements(text: str) -> Column:
    """Return each element of a JSON array as canonical JSON, or null if the input is not a valid array."""

    def encode_elements(value: object) -> list[bytes] | None:
        return (
            list(map(_encode_canonical_json, value))
            if isinstance(value, list)
            else None
        )

    return _map_json_values(text, encode_elements, ArrayType(StringType()))


def canonicalize_document(text: str) -> Column:
    """Convert an Extended JSON document to canonical JSON; return null unless it is a valid JSON object.

    At any depth, `{"$oid": x}` becomes x and `{"$date": ...}` becomes 'YYYY-MM-DD HH:MM:SS' (truncated, not rounded).
    """
    return _map_json_values(
        rf"IF({text} RLIKE r'^\s*\{{', {text}, NULL)",
        _encode_canonical_json,
        StringType(),
        _unwrap_extended_json,
    )


def normalize_text(text: str) -> Column:
    """Normalize text to Unicode NFC, lowercase it, and trim and collapse ASCII whitespace."""

    def normalize_batch(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        return pa.array(
            [value and unicodedata.normalize("NFC", value).lower() for value in values],
            pa.string(),
        )

    return trim(
        regexp_replace(
            arrow_udf(normalize_batch, StringType())(expr(text)), r"\s+", " "
        )
    )
