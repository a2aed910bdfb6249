"""SQL expression builders for UTC date and time arithmetic."""

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def floor_div(dividend: str, divisor: int) -> str:
    """Return the exact integer quotient, rounded towards negative infinity."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) div {divisor})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def epoch_hour(timestamp: str) -> str:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {SECONDS_PER_HOUR})"


def hour_start(hour: str) -> str:
    """Return the start timestamp of an ``epoch_hour``."""
    return f"timestamp_seconds(({hour}) * {SECONDS_PER_HOUR})"


def hour_of_day(timestamp: str) -> str:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return f"int(pmod({epoch_hour(timestamp)}, 24))"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, rounded towards negative infinity."""
    return floor_div(f"unix_micros({end}) - unix_micros({start})", MICROS_PER_SECOND)


def iso_weekday(date: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({date}) + 1)"


def week_start(date: str) -> str:
    """Return the Monday on or before a date."""
    return f"date_sub({date}, weekday({date}))"


def month_id(date: str) -> str:
    """Return the month of a date as a YYYYMM integer."""
    return f"(year({date}) * 100 + month({date}))"


def day_id(date: str) -> str:
    """Return a date as a YYYYMMDD integer."""
    return f"({month_id(date)} * 100 + day({date}))"
