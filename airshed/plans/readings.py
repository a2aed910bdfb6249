"""Parse raw JSON payloads into typed readings with a deduplication key."""

from pyspark.sql import DataFrame

from airshed.functions.identifiers import fingerprint
from airshed.functions.json_text import (
    may_exceed_limits,
    extract_object_fields,
    quote_number,
)
from airshed.functions.literals import parse_instant, parse_number
from airshed.runtime.sizing import repartition_small_input

# Payload keys that describe a reading. Its identifier comes from "id", falling back to "uuid".
FIELDS = ("date_utc", "location", "lat", "lon", "parameter", "unit", "value")

# Fields in the deduplication key, compared as raw strings, so "10" and "10.0" differ.
# Unit, coordinates and load id are not part of the key.
FINGERPRINT_FIELDS = (
    "src",
    "external_id",
    "date_utc",
    "location",
    "parameter",
    "value",
)

# A payload missing its timestamp or parameter is not a reading and is dropped without an error.
IS_READING = "date_utc IS NOT NULL AND parameter IS NOT NULL"

# (field, reason, failure condition) for each rule, sorted alphabetically by field.
_VALIDATION_RULES = (
    ("date_utc", "bad_timestamp", "measured_at_utc IS NULL"),
    ("lat", "bad_number", "latitude IS NULL AND lat != ''"),
    ("lon", "bad_number", "longitude IS NULL AND lon != ''"),
    ("unit", "missing", "unit IS NULL"),
    ("value", "bad_number", "value_num IS NULL AND value != ''"),
)


def extract_fields(raw: DataFrame) -> DataFrame:
    """Add the payload's ``FIELDS`` as strings, ``external_id`` and the ``dedup_key`` fingerprint.

    ``too_complex`` flags the rare payloads whose fields are null because they exceed parser limits.
    """
    keys = ("id", "uuid", *FIELDS)
    parse_expr = extract_object_fields(quote_number("payload", *keys), keys)
    return (
        repartition_small_input(raw, "raw_id")
        # The generator blocks predicate pushdown, which would reparse the payload for each filter.
        .selectExpr("*", f"explode(array({parse_expr})) AS _parsed")
        .selectExpr(
            "* EXCEPT (_parsed)",
            "coalesce(_parsed.id, _parsed.uuid) AS external_id",
            *(f"_parsed.{name}" for name in FIELDS),
            f"_parsed IS NULL AND {may_exceed_limits('payload')} IS TRUE AS too_complex",
        )
        .selectExpr("*", f"{fingerprint(*FINGERPRINT_FIELDS)} AS dedup_key")
    )


def extract_readings(raw: DataFrame) -> DataFrame:
    """Apply ``extract_fields`` and keep only readings, including invalid and duplicate ones."""
    return extract_fields(raw).filter(IS_READING)


def cast_and_validate_fields(extracted: DataFrame) -> DataFrame:
    """Add the clean layer's typed columns, ``is_reading`` and ``faults``.

    ``faults`` is null unless a reading has a missing unit or an unparseable timestamp or number.
    Each error holds the ``field``, the ``reason`` and the raw value (``found``). A payload that is
    too complex to parse is treated as an invalid reading, so it is never silently dropped.
    """
    has_error = " OR ".join(f"({condition})" for _, _, condition in _VALIDATION_RULES)
    error_arrays = ", ".join(f"""if(
            {condition},
            array(struct('{field}' AS field, '{reason}' AS reason, {field} AS found)),
            array()
        )""" for field, reason, condition in _VALIDATION_RULES)
    typed = extracted.selectExpr(
        "*",
        f"{IS_READING} OR too_complex AS is_reading",
        f"{parse_instant('date_utc')} AS measured_at_utc",
        "location AS location_name",
        f"{parse_number('lat')} AS latitude",
        f"{parse_number('lon')} AS longitude",
        "parameter AS parameter_code",
        f"{parse_number('value')} AS value_num",
    )
    errors_expr = f"""CASE
        WHEN too_complex
            THEN array(struct('payload' AS field, 'too_complex' AS reason, string(NULL) AS found))
        WHEN is_reading AND ({has_error}) THEN concat({error_arrays})
    END"""
    return typed.selectExpr("*", f"{errors_expr} AS faults")


def parse_readings(raw: DataFrame) -> DataFrame:
    """Parse every raw row; see ``extract_fields`` and ``cast_and_validate_fields`` for columns."""
    return cast_and_validate_fields(extract_fields(raw))
