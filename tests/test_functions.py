"""Test the strict parsers against hand-written cases and Python's built-in parsers."""

import json
import math
import random
from datetime import date, timedelta

import pytest

from airshed.functions import calendar
from airshed.functions.json_text import (
    is_json,
    extract_object_fields,
    quote_number,
    extract_string_field,
)
from airshed.functions.literals import parse_instant, parse_number
from airshed.plans.dimensions import with_calendar_attributes
from tests.support import (
    assert_same_rows,
    parse_utc,
    frame,
    session_settings,
    collect_sorted,
)

VALID_TIMESTAMPS = {
    "2024-12-30": "2024-12-30T00:00",
    "2024-02-29 07:05": "2024-02-29T07:05",
    "2024-12-30T10:00Z": "2024-12-30T10:00",
    "  2024-12-30T10:00:00Z ": "2024-12-30T10:00",
    "2024-12-31T23:30:00-02:00": "2025-01-01T01:30",
    "2024-12-30T10:00:00+0530": "2024-12-30T04:30",
    "2024-12-30T10:00-00:30": "2024-12-30T10:30",
    "2024-12-30 10:00:00+15": "2024-12-29T19:00",
    "2024-12-30T10:00:00.1234569": "2024-12-30T10:00:00.123456",
    "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59.5",
}
INVALID_TIMESTAMPS = [
    *(
        "",
        " ",
        "2024",
        "2024-12",
        "10:00:00",
        "20241230",
        "2024-1-5",
        "0000-01-01",
        "epoch",
    ),
    *("2025-02-29", "2024-12-30Z", "2024-12-30T", "2024-12-30T10", "2024-12-30t10:00"),
    *(
        "2024-12-30T24:00",
        "2024-12-30T10:00:60",
        "2024-12-30T10:00:00.",
        "2024-12-30T10:00.5",
    ),
    *(
        "2024-12-30T10:00 Z",
        "2024-12-30T10:00+5",
        "2024-12-30T10:00 UTC",
        "2024-12-30\n",
    ),
    *("\N{FULLWIDTH DIGIT TWO}024-12-30", "2024-12-30T10:00+16"),
]
VALID_NUMBERS = [
    "10",
    "-0.5",
    "+.5",
    "5.",
    " 1E+3 ",
    "007",
    "1e-400",
    "NaN",
    "nan",
    "-INF",
    " Infinity",
]
INVALID_NUMBERS = [
    "",
    " ",
    ".",
    "1,5",
    "7.5f",
    "1d",
    "1e",
    "1e400",
    "0x10",
    "1_0",
    "\t1",
    "1\n",
    "٣",
]


def evaluate(spark, build_expr, texts):
    df = frame(spark, "text string", [(text,) for text in texts])
    return collect_sorted(df.repartition(2), "text", build_expr("text"))


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu"])
def test_parse_instant_requires_iso_8601_with_full_date(spark, zone):
    expected = {
        text: parse_utc(utc) for text, utc in VALID_TIMESTAMPS.items()
    } | dict.fromkeys(INVALID_TIMESTAMPS)
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert dict(evaluate(spark, parse_instant, expected)) == expected


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    expected = [(text, float(text)) for text in VALID_NUMBERS] + [
        (text, None) for text in INVALID_NUMBERS
    ]
    assert_same_rows(
        evaluate(spark, parse_number, VALID_NUMBERS + INVALID_NUMBERS), expected
    )


def parse_strict_json(text):
    """Parse text with Python's JSON parser, returning NaN if it is not strict JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return math.nan


@pytest.fixture(scope="module")
def damaged_documents():
    # Synthetic documents, deliberately corrupted by random edits.
    rng = random.Random(1)
    valid_docs = ['{"a": "x\\"y\\\\", "b": [1, {"a": "n"}]}', '{"a": 1, "a": " 2"}']
    valid_docs += ["[null]", '"a"', "-1"]
    fragments = [*"{}[],:\"'\\ \t0.e-", "", "NaN", "true", "//", '],{"_seal":0}]']
    documents = {*valid_docs, "", "{}{}", "{},{}", "{}]", '{}],"items":[{},{}'}
    while len(documents) < 20_000:
        text = rng.choice(valid_docs)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randint(0, 1) :]
            )
        documents.add(text)
    return {text: parse_strict_json(text) for text in documents}


def test_json_validation_matches_python(spark, damaged_documents):
    expected = {
        text: value is not math.nan for text, value in damaged_documents.items()
    }
    assert dict(evaluate(spark, is_json, expected)) == expected


def test_long_numbers_and_deep_nesting_are_valid_json(spark):
    nested = "[" * 2000 + "]" * 2000
    expected = {
        "9" * 2000: True,
        nested: True,
        f'{{"a": {nested}}}': True,
        nested[1:]: False,
    }
    assert dict(evaluate(spark, is_json, expected)) == expected


def test_field_extraction_requires_valid_json_object(spark, damaged_documents):
    expected = {
        text: isinstance(value, dict) for text, value in damaged_documents.items()
    }
    actual = evaluate(
        spark,
        lambda text: f"{extract_object_fields(text, ['a'])} IS NOT NULL",
        expected,
    )
    assert dict(actual) == expected


def test_string_field_extraction_matches_python(spark, damaged_documents):
    expected = {
        text: (
            value["a"]
            if isinstance(value, dict) and isinstance(value.get("a"), str)
            else None
        )
        for text, value in damaged_documents.items()
    }
    assert (
        dict(evaluate(spark, lambda text: extract_string_field(text, "a"), expected))
        == expected
    )


def test_fields_are_extracted_as_strings(spark):
    expected = {
        '{"a": 10.0}': "10.0",
        '{"a": 10}': "10",
        '{"a": false}': "false",
        '{"a": " padded "}': " padded ",
        '{"a": "first", "a": null}': None,
        '{"A": "other case", "b": {"a": "nested"}}': None,
        '[{"a": "in an array"}]': None,
    }
    actual = evaluate(
        spark, lambda text: f"{extract_object_fields(text, ['a'])}.a", expected
    )
    assert dict(actual) == expected


def test_quote_number_preserves_original_formatting(spark):
    rng = random.Random(6)
    numbers = {
        "-0.50",
        "-0.05",
        "-7",
        "10.00",
        "1e2",
        "1.5E-7",
        "1e400",
        "12345678.5",
        "9" * 30,
    }
    numbers |= {
        f"{10 ** rng.uniform(-6, 9):.{rng.randint(1, 18)}f}" for _ in range(5000)
    }
    expected = {
        f'{{"b": {{"a": 1.50}}, "a" : {number} }}': number for number in numbers
    }
    expected |= {
        '{"a": "\\"a\\": 1.50,"}': '"a": 1.50,',
        '{"a": 01.50}': None,
        '{"a": 1.e0}': None,
    }
    expected |= {f'{{"a": -{zero}}}': zero for zero in ("0", "0.0", "0.00", "0e1")}
    actual = evaluate(
        spark,
        lambda t: f"{extract_object_fields(quote_number(t, 'a'), ['a'])}.a",
        expected,
    )
    assert dict(actual) == expected


def test_calendar_functions_floor_pre_epoch_timestamps(spark):
    df = frame(spark, "t timestamp", [(parse_utc("1969-12-31T23:59:59.5"),)])
    assert collect_sorted(
        df,
        calendar.utc_day("t"),
        calendar.hour_of_day("t"),
        calendar.hour_start(calendar.epoch_hour("t")),
        calendar.seconds_between("timestamp_seconds(0)", "t"),
    ) == [(date(1969, 12, 31), 23, parse_utc("1969-12-31T23:00"), -1)]


def test_calendar_attributes_use_calendar_year_and_iso_week(spark):
    days = [date(2020, 12, 20) + timedelta(n) for n in range(1500)]
    expected = [
        (
            d,
            d.year,
            (d.month + 2) // 3,
            d.month,
            d.day,
            d.isoweekday(),
            d.isocalendar().week,
        )
        for d in days
    ]
    assert (
        collect_sorted(
            with_calendar_attributes(frame(spark, "date_id date", [(d,) for d in days]))
        )
        == expected
    )
