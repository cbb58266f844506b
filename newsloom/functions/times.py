"""Feed timestamp parsing and UTC calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def parse_time(text: str, strict: bool = False) -> Column:
    """Parse an ISO date, or an ISO timestamp with an optional time zone. The zone defaults to UTC.

    Return null for anything else, including the partial formats that a plain cast would accept. With
    ``strict``, an invalid non-null value fails the job instead.
    """
    text = f"trim({text})"
    parsed_sql = rf"""try_cast({text} || CASE
        WHEN {text} RLIKE r'\A{_DATE_PATTERN}{_TIME_PATTERN}{_ZONE_PATTERN}\z' THEN ''
        WHEN {text} RLIKE r'\A{_DATE_PATTERN}{_TIME_PATTERN}\z' THEN 'Z'
        WHEN {text} RLIKE r'\A{_DATE_PATTERN}\z' THEN 'T00:00:00Z'
    END AS timestamp_ltz)"""
    if strict:
        parsed_sql = f"nvl2({text}, coalesce({parsed_sql}, raise_error('Invalid time: ' || {text})), NULL)"
    return expr(parsed_sql)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return a datetime as a timestamp literal."""
    return expr(f"timestamp_micros({to_micros(as_utc(dt) - _EPOCH)})")


def _floor_div_sql(dividend: str, divisor: int) -> str:
    return f"(({dividend}) - pmod({dividend}, {divisor})) div {divisor}"


def _utc_date_sql(timestamp: str) -> str:
    return f"date_from_unix_date(int({_floor_div_sql(f'unix_seconds({timestamp})', 86_400)}))"


def _utc_month_sql(timestamp: str) -> str:
    return f"trunc({_utc_date_sql(timestamp)}, 'month')"


def floor_div(dividend: str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return expr(_floor_div_sql(dividend, divisor))


def time_bucket(timestamp: str, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor_div(f"unix_micros({timestamp})", to_micros(width))


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(_utc_date_sql(timestamp))


def utc_year(timestamp: str) -> Column:
    """Return the UTC year of a timestamp."""
    return expr(f"year({_utc_date_sql(timestamp)})")


def utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's UTC month, as a date."""
    return expr(_utc_month_sql(timestamp))


def day_start(day: str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return expr(f"timestamp_seconds(unix_date({day}) * 86400L)")


def month_start(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC month."""
    return day_start(_utc_month_sql(timestamp))


def month_index(timestamp: str) -> Column:
    """Return a sequential index that increases by one with each UTC month."""
    return expr(
        f"year({_utc_date_sql(timestamp)}) * 12 + month({_utc_date_sql(timestamp)}) - 1"
    )


def month_label(timestamp: str) -> Column:
    """Format the UTC month of a timestamp as 'yyyy-MM'."""
    return expr(f"substring_index(string({_utc_date_sql(timestamp)}), '-', 2)")
