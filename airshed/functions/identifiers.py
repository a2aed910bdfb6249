"""Deterministic, content-based identifiers that are stable across task retries."""

FINGERPRINT_SEPARATOR = "|"


def concat_parts(*parts: str) -> str:
    """Concatenate the parts with ``|``, without escaping. Nulls become empty strings."""
    coalesced = ", ".join(f"coalesce({part}, '')" for part in parts)
    return f"concat_ws('{FINGERPRINT_SEPARATOR}', {coalesced})"


def fingerprint(*parts: str) -> str:
    """Return the MD5 hash of the concatenated parts as 32 lowercase hex digits."""
    return f"md5({concat_parts(*parts)})"


def derived_uuid(*parts: str) -> str:
    """Return the fingerprint of the parts, formatted as a UUID."""
    pattern = "(.{8})(.{4})(.{4})(.{4})(.{12})"
    return f"regexp_replace({fingerprint(*parts)}, '{pattern}', '$1-$2-$3-$4-$5')"
