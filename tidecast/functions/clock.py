"""Timestamp, local time and date conversions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from tidecast.functions.sql import literal

# Snapshot timestamps use the collector's local time, in this time zone and format.
COLLECTOR_TIMEZONE = "Asia/Taipei"
TIMESTAMP_FORMAT = "yyyy/MM/dd HH:mm:ss"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)

MICROS_PER_SECOND = 1_000_000


def start_of_day(day: date, timezone: str = "UTC") -> datetime:
    return datetime.combine(day, time(), ZoneInfo(timezone))


def _to_utc_ntz(timestamp: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ'1970-01-01')"


def utc_date(timestamp: str) -> str:
    return f"date({_to_utc_ntz(timestamp)})"


def utc_hour(timestamp: str) -> str:
    """Format a timestamp's UTC hour as ``yyyy-MM-dd HH``."""
    return f"left(string({_to_utc_ntz(timestamp)}), 13)"


def to_local_time(timestamp: str, timezone: str = COLLECTOR_TIMEZONE) -> str:
    """Convert a timestamp to local time. The zone is resolved once; ``convert_timezone`` would resolve it per row."""
    return _to_utc_ntz(f"from_utc_timestamp({timestamp}, {literal(timezone)})")


def format_local_timestamp(timestamp: str, timezone: str = COLLECTOR_TIMEZONE) -> str:
    """Format a timestamp as local time in ``TIMESTAMP_FORMAT``, truncating fractional seconds."""
    return f"replace(left(string({to_local_time(timestamp, timezone)}), 19), '-', '/')"


def day_key(timestamp: str, timezone: str = COLLECTOR_TIMEZONE) -> str:
    """Format a timestamp's local date as ``yyyyMMdd``."""
    return f"replace(string(date({to_local_time(timestamp, timezone)})), '-', '')"


def parse_timestamp_date(text: str) -> str:
    """Parse the date from a timestamp string; null unless it is valid and matches ``TIMESTAMP_FORMAT`` exactly."""
    return f"IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast(replace(left({text}, 10), '/', '-') AS date), NULL)"


def month_label(date_expr: str) -> str:
    """Format a date's month as ``yyyy-MM``."""
    return f"left(string({date_expr}), 7)"


def next_month_label(date_expr: str) -> str:
    return month_label(f"add_months({date_expr}, 1)")


def month_start(date_expr: str) -> str:
    return f"trunc({date_expr}, 'MONTH')"


def month_number(date_expr: str) -> str:
    """Return the number of months since January of year 1, so consecutive months have consecutive indexes."""
    return f"(12 * (year({date_expr}) - 1) + month({date_expr}) - 1)"


def month_end(month_index: str) -> str:
    """Return the last day of the month for an index produced by ``month_number``."""
    return f"last_day(add_months(DATE'0001-01-01', {month_index}))"
