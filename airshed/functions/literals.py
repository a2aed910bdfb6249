"""Strict parsers for timestamps and numbers that feeds send as strings.

Spark's built-in casts are too permissive for a warehouse: they accept ``2025-01`` and ``10:00:00``
as timestamps, and ``7.5f`` and ``1e400`` as numbers. These parsers return null for such input.
"""

from airshed.functions.values import is_finite

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR = r"(?:[01]\d|2[0-3])"
_TIME = rf"{_HOUR}:[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
_ZONE = r"(?:Z|[+-](?:0\d|1[0-5])(?::?[0-5]\d)?)"
# Group 1 captures everything before the time zone. A date without a time cannot have a zone.
_INSTANT = rf"^ *({_DATE}(?:[T ]{_TIME}|(?= *\z))){_ZONE}? *\z"
_MIDNIGHT = "0000-00-00T00:00:00"

_DECIMAL = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_INFINITY = r"(?i)^ *[+-]?inf(?:inity)? *\z"
_NOT_A_NUMBER = r"(?i)^ *[+-]?nan *\z"


def parse_instant(text: str) -> str:
    """Parse an ISO 8601 date or datetime as a timestamp, assuming UTC if it has no offset."""
    local_datetime = f"regexp_extract({text}, r'{_INSTANT}', 1)"
    suffix_pos = f"length({local_datetime}) + 1"
    as_utc = f"try_cast(concat({local_datetime}, substr('{_MIDNIGHT}', {suffix_pos}), 'Z') AS timestamp)"
    hhmm = f"try_cast(rpad(translate(substr(trim({text}), {suffix_pos}), ':Z', ''), 5, '0') AS int)"
    offset_minutes = f"({hhmm} div 100 * 60 + {hhmm} % 100)"
    return f"timestamp_micros(unix_micros({as_utc}) - {offset_minutes} * 60000000)"


def parse_number(text: str) -> str:
    """Parse a decimal or scientific number that fits a double, or a NaN or infinity literal."""
    number = f"try_cast({text} AS double)"
    return f"""CASE
        WHEN {text} RLIKE r'{_DECIMAL}' THEN if({is_finite(number)}, {number}, NULL)
        WHEN {text} RLIKE r'{_INFINITY}' THEN {number}
        WHEN {text} RLIKE r'{_NOT_A_NUMBER}' THEN double('NaN')
    END"""
