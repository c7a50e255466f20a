"""SQL expressions for `timestamp_ntz` arithmetic.

Spark's `date_trunc`, `date_format` and `unix_timestamp` use the session time zone and shift timestamps that
fall in a daylight-saving gap. These expressions return the same result in every time zone.
"""

OPEN_END = "TIMESTAMP_NTZ'2099-12-31 00:00:00'"

_ORIGIN = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def time_literal(text: str | None) -> str:
    """Build a SQL literal from a Spark-formatted timestamp string, or a typed null from `None`."""
    return "CAST(NULL AS timestamp_ntz)" if text is None else f"TIMESTAMP_NTZ'{text}'"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from `start` to `end`, truncated to an integer."""
    return f"CAST(({end}) - ({start}) AS bigint)"


def minutes_between(start: str, end: str) -> str:
    """Return the minutes from `start` to `end`, including the fractional part."""
    return f"(double(CAST(({end}) - ({start}) AS decimal(20,6))) / 60)"


def period_index(timestamp: str, period_seconds: int) -> str:
    """Return the index of the tumbling window of length `period_seconds` that contains `timestamp`."""
    return f"({seconds_between(_ORIGIN, timestamp)} DIV {period_seconds})"


def truncate_to_second(timestamp: str) -> str:
    """Truncate a timestamp to whole seconds."""
    return (
        f"({_ORIGIN} + CAST({seconds_between(_ORIGIN, timestamp)} AS INTERVAL SECOND))"
    )


def round_to_second(timestamp: str) -> str:
    """Round a timestamp half up to the nearest second."""
    return truncate_to_second(f"{timestamp} + INTERVAL '0.5' SECOND")


def time_of_day(timestamp: str) -> str:
    """Format the time of day as 'HH:MM:SS.ffffff'."""
    text = f"CAST({timestamp} AS string)"
    return f"concat(substr({text}, 12, 8), '.', rpad(substr({text}, 21), 6, '0'))"


def month_start(timestamp: str) -> str:
    """Return the first day of the month for a timestamp or date."""
    return f"trunc(CAST({timestamp} AS date), 'MONTH')"
