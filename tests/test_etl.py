"""End-to-end ETL tests on fifteen hand-written payloads with manually computed expected results."""

import json
import shutil
from datetime import date

import pytest

from airshed import DataError, Warehouse, refresh_daily_rollup
from airshed.plans.dimensions import load_date_range
from airshed.plans.ledger import Run, get_current_runs, build_task_log
from airshed.plans.normalize import normalize
from airshed.plans.quarantine import QUARANTINE, normalize_or_quarantine, release
from airshed.plans.star import load_star, with_natural_keys
from airshed.quality.checks import find_foreign_key_violations
from airshed.queries.runs import error_log
from airshed.tables import (
    CLEAN,
    DAILY_AGG,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PARAMETER,
    ERROR_LOG,
    FACT,
    PAYLOAD_CORRECTIONS,
    RAW,
    REGISTRY,
    RUN_EVENTS,
    STAR_TABLES,
)
from tests.crashes import CrashingWarehouse, SimulatedCrash
from tests.support import (
    ABSENT,
    parse_utc,
    list_data_files,
    load,
    payload,
    stage,
    append_rows,
    collect_sorted,
)

RAW_PAYLOADS = [
    (1, payload(id="a1")),
    (1, payload(uuid="u2", value="20")),
    (1, payload(id="a3", value="")),
    (1, payload(id="a1", unit="ppm", lat="1")),
    (
        1,
        payload(
            date_utc="2024-12-31T23:30:00-02:00",
            parameter="no2",
            unit="ppm",
            value="0.5",
        ),
    ),
    (1, payload(id="a6", date_utc=ABSENT)),
    (1, payload(id="a7", parameter=ABSENT, value="abc")),
    (1, payload(id="a8", date_utc="2025-01-02T00:00:00Z", location=ABSENT)),
    (1, payload(id="a9", location="Mobile", lat="", lon="", value="4")),
    (2, payload(id="a1")),
    (2, payload(id="a1", value="10.0")),
    (2, "[1, 2]"),
    (3, payload(id="a13", value="99")),
    (4, payload(id="a14", value="98")),
    (5, payload(id="a1", value="40")),
]
LOAD_STATUSES = {1: "ok", 2: "ok", 3: "running", 5: "ok"}


def stage_loads(warehouse):
    now = parse_utc("2025-01-03T00:00")
    rows = [
        (raw_id, load(load_num), "feed_b" if load_num == 5 else "feed_a", text, now)
        for raw_id, (load_num, text) in enumerate(RAW_PAYLOADS, 1)
    ]
    append_rows(warehouse, RAW, rows)
    entries = [
        (load(n), "feed", None, now, now, status, 0)
        for n, status in LOAD_STATUSES.items()
    ]
    append_rows(warehouse, REGISTRY, entries)


def snapshot_tables(warehouse):
    """Return the rows of each data table, excluding surrogate keys and insert timestamps."""
    return [
        collect_sorted(warehouse.read(CLEAN).drop("clean_id", "inserted_at")),
        collect_sorted(warehouse.read(DIM_PARAMETER).drop("parameter_sk")),
        collect_sorted(warehouse.read(DIM_LOCATION).drop("location_sk")),
        collect_sorted(warehouse.read(DIM_DATE)),
        collect_sorted(
            with_natural_keys(warehouse, warehouse.read(FACT)).drop("fact_id")
        ),
    ]


def list_data_table_files(warehouse):
    return [list_data_files(warehouse, table) for table in (CLEAN, *STAR_TABLES)]


def copy_warehouse(warehouse, target_dir):
    return Warehouse(warehouse.spark, str(shutil.copytree(warehouse.root, target_dir)))


def test_duplicate_dedup_key_produces_one_fact(warehouse):
    reading = (
        "feed_a",
        None,
        "same",
        parse_utc("2025-01-01T00:00"),
        "North",
        None,
        None,
        "pm25",
        "ppm",
    )
    append_rows(
        warehouse, CLEAN, [(2, *reading, 2.0, load(2)), (1, *reading, 1.0, load(1))]
    )
    load_star(warehouse)
    assert collect_sorted(warehouse.read(FACT), "value_num") == [(1.0,)]


def test_standalone_steps_update_run_with_case_insensitive_ids(warehouse):
    load_id = "abcdef00-0000-4000-8000-000000000000"
    append_rows(
        warehouse,
        RAW,
        [(1, load_id, "feed_a", payload(), parse_utc("2025-01-03T00:00"))],
    )
    run = Run.start(warehouse, "by hand")
    for step, total in ((normalize, 1), (load_star, 2)):
        step(warehouse, load_id.upper(), run.id.upper())
        assert collect_sorted(get_current_runs(warehouse), "status", "rows_out") == [
            ("running", total)
        ]
    first, second = collect_sorted(
        build_task_log(warehouse.read(RUN_EVENTS)), "started_at", "finished_at"
    )
    assert first[0] < first[1] < second[0] < second[1]


def test_oversized_and_deeply_nested_payloads_are_parsed_or_quarantined(warehouse):
    def payload_with_field(external_id, field):
        return f"{payload(id=external_id)[:-1]}, {field}}}"

    nested = "[" * 1001 + "]" * 1001
    fields = [
        f'"x": {"9" * 1200}',
        f'"x": {nested}',
        f'"location": {nested}',
        f'"{"k" * 60_000}": 1',
    ]
    stage(warehouse, 1, [payload_with_field(*entry) for entry in enumerate(fields)])
    with pytest.raises(DataError, match="too_complex"):
        normalize(warehouse)
    normalize_or_quarantine(warehouse, warehouse.read(RAW))
    assert collect_sorted(warehouse.read(CLEAN), "external_id") == [("0",), ("1",)]
    assert collect_sorted(warehouse.read(QUARANTINE), "raw_id") == [(1002,), (1003,)]


def test_quarantine_release_is_idempotent_after_crash(spark, warehouse):
    stage(warehouse, 1, [payload(id=number, unit=ABSENT) for number in range(3)])
    normalize_or_quarantine(warehouse, warehouse.read(RAW))
    corrections = [
        (1, 1000, "{}"),
        (2, 1000, payload(id=0)),
        (3, 1001, payload(lat="north")),
    ]
    append_rows(warehouse, PAYLOAD_CORRECTIONS, corrections)
    with pytest.raises(SimulatedCrash):
        release(
            CrashingWarehouse(warehouse, QUARANTINE),
            warehouse.read(PAYLOAD_CORRECTIONS),
        )
    for _ in range(2):
        release(warehouse, warehouse.read(PAYLOAD_CORRECTIONS))
        assert collect_sorted(warehouse.read(CLEAN), "external_id", "load_id") == [
            ("0", load(1))
        ]
        quarantined = collect_sorted(
            warehouse.read(QUARANTINE), "raw_id", "faults.field"
        )
        assert quarantined == [(1001, ["lat"]), (1002, ["unit"])]


def test_load_date_range_skips_existing_dates_and_invalid_ranges(warehouse):
    start, end = date(2024, 2, 27), date(2024, 3, 1)
    invalid_ranges = [(end, start), (None, end), (start, None)]
    ranges = [*invalid_ranges, (start, start), (start, end), (start, end)]
    assert [load_date_range(warehouse, *bounds) for bounds in ranges] == [
        0,
        0,
        0,
        1,
        3,
        0,
    ]
