"""Test ingestion of landed files and saved API responses. The malformed lines are synthetic."""

import gzip
import json

import pytest

from airshed import from_bodies, from_folder, ingest
from airshed.plans.pages import ingest_api_responses
from airshed.plans.registry import compute_staged_totals
from airshed.tables import API_ANSWERS, CLEAN, FACT, LANDED_FILES, RAW, REGISTRY
from tests.crashes import CrashingWarehouse, SimulatedCrash
from tests.support import (
    parse_utc,
    list_data_files,
    frame,
    load,
    payload,
    session_settings,
    stage,
    collect_sorted,
)


def make_file_batch(spark, bodies):
    rows = [
        (load(n), "feed_a", None, parse_utc("2025-03-03T00:00"), body)
        for n, body in bodies.items()
    ]
    return from_bodies(frame(spark, LANDED_FILES, rows))


def staged(warehouse):
    return [
        row[1:]
        for row in collect_sorted(warehouse.read(RAW), "raw_id", "load_id", "payload")
    ]


def test_lines_are_staged_in_order_after_max_raw_id(spark, warehouse):
    stage(warehouse, 9, ["{}"])
    report = ingest(
        warehouse, make_file_batch(spark, {1: "3\r\n\n \t\n 1 \n3\n[2]", 2: "1\n{bad"})
    )
    assert (report.accepted, report.refused, report.rows) == (1, 1, 4)
    assert staged(warehouse) == [
        (load(9), "{}"),
        *((load(1), p) for p in ("3", " 1 ", "3", "[2]")),
    ]


def test_checksums_match_only_for_identical_content(spark, warehouse):
    bodies = {1: "1\n2", 2: "1\n2", 3: "1\n3", 4: "1\n1\n2", 5: "12", 6: "", 7: "{"}
    ingest(warehouse, make_file_batch(spark, bodies))
    checksums = dict(collect_sorted(warehouse.read(REGISTRY), "load_id", "checksum"))
    assert checksums[load(1)] == checksums[load(2)]
    assert len(set(checksums.values())) == 6
    assert [load_id for load_id, checksum in checksums.items() if checksum is None] == [
        load(7)
    ]
    recomputed = collect_sorted(
        compute_staged_totals(warehouse.read(RAW)), "load_id", "staged_checksum"
    )
    assert recomputed == [(load(n), checksums[load(n)]) for n in range(1, 6)]


@pytest.mark.parametrize("rows_written", [False, True])
def test_interrupted_ingest_completes_on_retry(spark, warehouse, rows_written):
    files = make_file_batch(spark, {1: "1\n2\n2"})
    with pytest.raises(SimulatedCrash):
        ingest(CrashingWarehouse(warehouse, RAW, after=rows_written), files)
    assert collect_sorted(warehouse.read(REGISTRY), "status", "finished_at") == [
        ("running", None)
    ]

    ingest(warehouse, files)
    assert staged(warehouse) == [(load(1), "1"), (load(1), "2"), (load(1), "2")]
    completed = collect_sorted(
        warehouse.read(REGISTRY), "status", "rows_ingested", "finished_at > started_at"
    )
    assert completed == [("ok", 3, True)]

    files_before = list_data_files(warehouse, RAW) | list_data_files(
        warehouse, REGISTRY
    )
    assert ingest(warehouse, files).rows == 0
    assert (
        list_data_files(warehouse, RAW) | list_data_files(warehouse, REGISTRY)
        == files_before
    )


def test_landing_directory_is_staged_as_one_load_per_file(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing zone"
    (landing_dir / "day=1").mkdir(parents=True)
    numbers = [str(number) for number in range(2000)]
    (landing_dir / "day=1" / "long file+ü.jsonl").write_bytes(
        "\r\n".join(numbers).encode()
    )
    (landing_dir / "packed.jsonl.gz").write_bytes(gzip.compress(b"[]\n"))
    (landing_dir / "glued.jsonl").write_bytes(b"{}\r{}\n")
    (landing_dir / "blank.jsonl").write_text("\n")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        ingest(warehouse, from_folder(spark, str(landing_dir), "feed_a"))
    assert collect_sorted(
        warehouse.read(REGISTRY), "src_ref", "status", "rows_ingested"
    ) == [
        ("blank.jsonl", "ok", 0),
        ("day=1/long file+ü.jsonl", "ok", 2000),
        ("glued.jsonl", "failed", 0),
        ("packed.jsonl.gz", "ok", 1),
    ]
    assert [line for _, line in staged(warehouse) if line != "[]"] == numbers

    (landing_dir / "glued.jsonl").write_text("{}\n{}\n")
    assert ingest(warehouse, from_folder(spark, f"{landing_dir}/", "feed_a")).rows == 2


def test_partially_staged_unregistered_load_is_replaced(spark, warehouse):
    ingest(warehouse, make_file_batch(spark, {2: "2"}))
    stage(warehouse, 1, ["1"], status=None)
    ingest(warehouse, make_file_batch(spark, {1: "1\n3"}))
    assert staged(warehouse) == [(load(2), "2"), (load(1), "1"), (load(1), "3")]
