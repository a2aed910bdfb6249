"""A small synthetic test export covering data quality issues from feeds and earlier runs.

The data is skewed: one series, one load, one reading and one run each account for a large share of
their table.
"""

import hashlib
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from airshed import tables
from tests.support import ABSENT, make_arrow_table, parse_utc, load, payload

START = parse_utc("2024-12-27T00:00")
BEFORE_EPOCH = parse_utc("1969-12-31T23:59:59.5")

LOCATIONS = [
    (1, "Mast", 47.3, 8.5, "feed_a"),
    (2, "Mast annex", 47.3005, 8.5, "feed_b"),
    (3, "North", 50.45, 30.52, "feed_a"),
    (4, "North", 50.46, 30.52, "feed_a"),
    (5, "North", 50.45, 30.52, None),
    (6, "Mobile", None, None, "feed_a"),
    (7, "Mobile", None, None, "feed_a"),
    (8, "", math.nan, 1.0, "feed_a"),
    (9, "", math.nan, 1.0, "feed_a"),
    (10, "East \N{HERB}", -10.0, 179.9995, "feed_b"),
    (11, "East \N{FULLWIDTH TILDE}", -10.0, -179.9995, "feed_b"),
    (12, "Pole", 90.0, 0.0, "feed_b"),
    (13, "pole ", 89.9995, 180.0, "feed_b"),
    (14, "Null Island", 0.0, 0.0, "feed_a"),
    (15, "Null Island", -0.0, 0.0, "feed_a"),
    (2**40, "Swapped", 130.0, 40.0, "feed_a"),
]
PARAMETERS = [
    (1, "pm25", "µg/m³"),
    (2, "pm10", None),
    (3, "o3", "ppm"),
    (4, "PM25", ""),
    (5, "pm10", "µg/m³"),
]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -999.0, 0.0, -0.0, 1e6]

INVALID_OVERRIDES = [
    {"unit": ABSENT},
    {"unit": None, "value": "7.5f", "lon": " "},
    {"date_utc": ""},
    {"date_utc": "2025-02-30T10:00:00Z"},
    {"date_utc": "2025-01"},
    {"lat": "48,2"},
    {"value": "1e400"},
    {"value": True},
]
EDGE_CASE_OVERRIDES = [
    {"id": "", "uuid": "u1"},
    {"id": None, "uuid": "u2"},
    {"id": 17, "value": 10.0},
    {"date_utc": ABSENT, "value": "abc"},
    {"parameter": None},
    {"parameter": "", "unit": ""},
    {"parameter": "no₂", "unit": "ppb"},
    {"parameter": "no₂", "unit": "ppm"},
    {"location": ABSENT},
    {"location": 'Gate "A"|B\\', "lat": "", "lon": None},
    {"location": "Mobile", "lat": ABSENT, "lon": ABSENT},
    {"location": "", "lat": "NaN", "lon": "1"},
    {"date_utc": "2021-01-01"},
    {"date_utc": "2024-12-31 23:30-0200"},
    {"date_utc": " 2025-01-01T00:15:00.1234567+05:30 "},
    {"value": "nan"},
    {"value": " -1.5e1 "},
    {"value": "", "Unit": "legacy", 'odd "key" ': [1], "period": {"value": 1}},
]
NON_READING_PAYLOADS = [
    "null",
    "[1, 2]",
    '"no data"',
    "{}",
    '{"value": 1, "value": "2", "flag": false}',
]
# Synthetic test lines, deliberately malformed.
MALFORMED_JSON = [
    "{bad",
    "{'value': 1}",
    '{"value": NaN}',
    '{"a": 1,}',
    payload() + " x",
    "1, 2",
    "<p>",
]


def write_export(output_dir: Path, empty: bool = False) -> Path:
    """Write the export as Parquet. If ``empty`` is set, write the same tables with no rows."""
    rng = random.Random(7)
    clean_rows = _generate_clean_rows(rng)
    rows_by_table = {
        tables.LANDED_FILES: _generate_landed_files(rng),
        tables.RAW: _generate_raw_rows(rng),
        tables.REGISTRY: _generate_registry_rows(rng),
        tables.CLEAN: clean_rows,
        tables.FACT: _generate_facts(rng, clean_rows),
        tables.DIM_LOCATION: LOCATIONS,
        tables.DIM_PARAMETER: PARAMETERS,
        tables.DIM_DATE: [
            _day(START.date() + timedelta(n)) for n in range(12) if n != 2
        ],
        tables.RUNS: _generate_runs(rng),
        tables.RUN_EVENTS: _generate_run_events(rng),
        tables.ERROR_LOG: _generate_errors(rng),
    }
    extra_rng = random.Random(8)
    rows_by_table |= {
        tables.API_ANSWERS: _generate_api_responses(extra_rng),
        tables.PAYLOAD_CORRECTIONS: _generate_corrections(
            extra_rng, rows_by_table[tables.RAW]
        ),
        tables.LOGGER_READINGS: [
            (fact_id, location_sk, parameter_sk, measured_at + timedelta(13), value)
            for fact_id, _, location_sk, parameter_sk, measured_at, value, *_ in rows_by_table[
                tables.FACT
            ]
        ],
    }
    for table, rows in rows_by_table.items():
        shuffled = [] if empty else rng.sample(rows, len(rows))
        pq.write_table(
            make_arrow_table(table, shuffled), output_dir / f"{table.name}.parquet"
        )
    return output_dir


def _random_timestamp(rng: random.Random, days: int = 12) -> datetime:
    return START + timedelta(hours=rng.randrange(24 * days))


def _day(day: date) -> tuple:
    _, week, weekday = day.isocalendar()
    return day, day.year, (day.month + 2) // 3, day.month, day.day, weekday, week


def _generate_payloads(rng: random.Random, count: int, faulty: bool) -> list[str]:
    overrides = [
        rng.choice([*EDGE_CASE_OVERRIDES, *[{}] * 20]) for _ in range(count)
    ] + (INVALID_OVERRIDES if faulty else [])
    readings = [
        payload(**{"id": f"m{rng.randrange(400)}", **override})
        for override in overrides
    ]
    return readings + rng.sample(NON_READING_PAYLOADS, 2)


def _generate_raw_rows(rng: random.Random) -> list[tuple]:
    records = [
        (load_number, text)
        for load_number in range(1, 31)
        for text in _generate_payloads(
            rng, 200 if load_number == 1 else 4, faulty=load_number in (3, 9)
        )
    ]
    records += [(rng.randint(1, 4), payload(unit=rng.choice("ab"))) for _ in range(150)]
    records += [(2, text) for text in MALFORMED_JSON]
    records += [
        (2, payload().replace('"10"', literal))
        for literal in ("10.5", "10.50", "0.0005")
    ]
    rng.shuffle(records)
    return [
        (3 * i - 50, load(load_number), "feed_a", text, _random_timestamp(rng))
        for i, (load_number, text) in enumerate(records)
    ]


def _generate_landed_files(rng: random.Random) -> list[tuple]:
    bodies = {
        load_number: "\n".join(_generate_payloads(rng, 30, load_number == 43))
        for load_number in (2, 5, 41, 42, 43)
    }
    bodies |= {
        3: f"{payload()}\n{{cut",
        44: "",
        45: " \t\r\n\n",
        46: f"{payload(id='m1')}\r\n\r\n {payload(id='m1')} \r\r\n7\r",
        **{50 + i: f"{payload()}\n{line}\n" for i, line in enumerate(MALFORMED_JSON)},
    }
    return [
        (
            load(load_number),
            "feed_a",
            rng.choice([None, f"{load_number}.jsonl"]),
            _random_timestamp(rng, 1),
            body,
        )
        for load_number, body in bodies.items()
    ]


def _result(text: str) -> str:
    """Convert a flat payload to the API's nested format."""
    flat = json.loads(text)
    if not isinstance(flat, dict):
        return text
    position = (
        {"lat": flat.get("lat"), "lon": flat.get("lon")} if "lat" in flat else [0, 0]
    )
    nested = flat | {
        "time": {"utc": flat.get("date_utc")},
        "station": {"name": flat.get("location"), "position": position},
        "parameter": {"code": flat.get("parameter"), "unit": flat.get("unit")},
    }
    return json.dumps(nested).replace('"value": 10.0', '"value": 1, "value": 10.50')


def _generate_api_responses(rng: random.Random) -> list[tuple]:
    def generate_page(faulty: bool) -> str:
        results = ", ".join(map(_result, _generate_payloads(rng, 6, faulty)))
        page_count = rng.choice(["1", "3", "14", "0", "100001", '"20"', "20.0", "null"])
        return f'{{"meta": {{"pages": {page_count}}}, "results": [{results}]}}'

    # Synthetic response bodies, deliberately malformed.
    malformed_bodies = [
        None,
        "",
        "<p>",
        '{"results": {}}',
        '{"results": "[]"}',
        "[]",
        generate_page(False) * 2,
    ]
    header_choices = [
        ("Retry-After", "30"),
        ("retry-after", "soon"),
        ("RETRY-AFTER", "1234567"),
        ("a", "1"),
    ]
    rows = []
    for response_id in range(90):
        existing_loads = [41, rng.randrange(1, 12)]
        load_number = rng.choice(
            [*existing_loads, rng.randrange(60, 90), rng.randrange(60, 90)]
        )
        request = ("feed_a", f"/readings?day={load_number % 5}", load_number // 5)
        status = rng.choice([200] * 7 + [None, 404, 429, 503])
        headers = rng.choice(
            [None, *(rng.sample(header_choices, count) for count in (0, 2, 2))]
        )
        body = rng.choice(
            [generate_page(response_id % 9 == 0)] * 4
            + ['{"results": []}', rng.choice(malformed_bodies)]
        )
        rows.append(
            (
                response_id,
                load(load_number),
                *request,
                _random_timestamp(rng),
                status,
                headers,
                body,
            )
        )
    return rows


def _generate_corrections(rng: random.Random, raw_rows: list[tuple]) -> list[tuple]:
    payloads = [payload(id="mended")] * 3 + [
        payload(),
        payload(value="n/a", unit=None),
        "{}",
    ]
    raw_ids = rng.choices(
        [9999, *(raw_id for raw_id, *_ in raw_rows)], k=2 * len(raw_rows)
    )
    return [
        (n, raw_id, rng.choice(payloads), _random_timestamp(rng))
        for n, raw_id in enumerate(raw_ids)
    ]


def _generate_registry_rows(rng: random.Random) -> list[tuple]:
    statuses = {3: "running", 5: "failed", 6: "OK", 7: "failed"}
    return [
        (
            load(load_number),
            rng.choice(["feed_a", "feed_b"]),
            rng.choice([None, "page=1"]),
            _random_timestamp(rng, 1),
            rng.choice([None, _random_timestamp(rng)]),
            statuses.get(load_number, "ok"),
            rng.choice([0, 6]),
            rng.choice([None, "", "same", "same"]),
        )
        for load_number in range(1, 36)
        if load_number not in (8, 9)
    ]


def _generate_clean_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(300):
        _, name, latitude, longitude, src = rng.choice(LOCATIONS)
        dedup_key_input = f"feed_a|m{i}|2024-12-30T10:00:00Z|North|pm25|{10 + i % 3}"
        measured_at = BEFORE_EPOCH if i == 0 else _random_timestamp(rng, 7)
        rows.append(
            (
                2 * i + 1,
                src or "feed_c",
                rng.choice([None, f"m{i}"]),
                hashlib.md5(dedup_key_input.encode()).hexdigest(),
                measured_at,
                rng.choice([name] * 8 + [None, "Newcomer"]),
                latitude,
                longitude,
                rng.choice(["pm25"] * 3 + ["pm10", "o3", "co", "pm25 "]),
                rng.choice(["µg/m³", "μg/m³", "ug/m3", "mg/m³", "ppb", "ppm", ""]),
                rng.choice([12.0, 40.0] * 5 + EDGE_CASE_VALUES),
                load(rng.choice([1, 1, 3, 5, 7, 8, 41, 99])),
                _random_timestamp(rng) + timedelta(microseconds=rng.randrange(2)),
            )
        )
    return rows


def _generate_facts(rng: random.Random, clean_rows: list[tuple]) -> list[tuple]:
    readings = []
    for location_sk, *_ in [*LOCATIONS, (404,)]:
        for parameter_sk in (1, 2, 3, 5, 404) if location_sk < 4 else (1,):
            level = 20.0
            hours = range(0, 24 * 13, 1 if location_sk < 3 else 9)
            for hour in hours if parameter_sk == 1 else hours[:60]:
                if rng.random() < 0.2 and (location_sk, parameter_sk) != (2, 3):
                    level = rng.choice([5.0, 12.0, 15.0, 25.0, 30.5, 35.0, 40.0, 90.0])
                is_hot_key = (location_sk, parameter_sk) == (1, 1)
                for _ in range(
                    rng.choice([0, 1, 1, 1, 1, 2]) * (3 if is_hot_key else 1)
                ):
                    seconds = (
                        rng.choice([0, 0.25, 1800, 3599.999999]) if is_hot_key else 0
                    )
                    value = (
                        rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.04 else level
                    )
                    measured_at = START + timedelta(hours=hour, seconds=seconds)
                    readings.append(
                        (
                            location_sk,
                            parameter_sk,
                            measured_at,
                            value,
                            f"k{rng.randrange(3)}",
                        )
                    )
    readings += [(1, 1, BEFORE_EPOCH + timedelta(hours=h), 3.0, "old") for h in (0, 1)]
    location_lookup = {(row[4], row[1], row[2]): row[0] for row in reversed(LOCATIONS)}
    for _, src, _, dedup_key, measured_at, name, latitude, *_ in clean_rows[::2]:
        readings.append(
            (
                location_lookup.get((src, name, latitude), 7),
                1,
                measured_at,
                12.0,
                dedup_key,
            )
        )
    rng.shuffle(readings)
    return [
        (
            5 * i + 1,
            measured_at.date(),
            location_sk,
            parameter_sk,
            measured_at,
            value,
            load(i % 9),
            dedup_key,
        )
        for i, (location_sk, parameter_sk, measured_at, value, dedup_key) in enumerate(
            readings
        )
    ]


def _generate_runs(rng: random.Random) -> list[tuple]:
    rows = []
    for run_number in range(120):
        started_at = _random_timestamp(rng, 5)
        minutes = rng.choice([None, -5, 0, 0.01, 60, 60, 200])
        finished_at = (
            None if minutes is None else started_at + timedelta(minutes=minutes)
        )
        name = rng.choice(["hourly"] * 4 + ["Hourly", ""])
        status = rng.choice(["ok", "failed"])
        message = rng.choice([None, "", "a"])
        rows.append(
            (load(run_number), name, started_at, finished_at, status, 1, 2, message)
        )
    return rows


def _generate_run_events(rng: random.Random) -> list[tuple]:
    rows = [
        (
            i - 20,
            load(rng.choice([110, rng.randrange(100, 160), rng.randrange(100, 160)])),
            rng.choice(["start", "step", "finish", "finish", "Finish"]),
            _random_timestamp(rng),
            rng.choice([None, "manual", "hourly"]),
            rng.choice([None, "normalize_from_raw"]),
            rng.choice([None, 3]),
            rng.choice([None, 4]),
            rng.choice([None, "failed", "partial"]),
            rng.choice([None, "", "", "done", "a | b"]),
        )
        for i in range(300)
    ]
    return rows + rows[::7]


def _generate_errors(rng: random.Random) -> list[tuple]:
    contexts = [
        None,
        "[]",
        '{"load_id": 5}',
        '{"load_id": null}',
        json.dumps({"nested": {"load_id": load(1)}}),
        f'{{"load_id": "{load(1)}", "load_id": "{load(2)}"}}',
        f'{{"load_id": "{load(1)}", "load_id": 1}}',
        f'{{"load_id": "{load(1)}"}} trailing',
        f'{{"note": "\\\\", "load\\u005fid": "{load(4)}"}}',
        *(json.dumps({"load_id": load(load_number)}) for load_number in (1, 8, 10, 11)),
    ]
    return [
        (
            error_id,
            rng.choice([None, load(1), load(150), load(999)]),
            None,
            _random_timestamp(rng, 1),
            rng.choice([None, "transform"]),
            contexts[error_id % len(contexts)],
            f"error {error_id}",
            rng.choice([None, "22007"]),
        )
        for error_id in range(80)
    ]
