"""Test that streaming jobs give exactly-once results when restarted after a mid-batch crash."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airshed.plans.ledger import get_current_runs
from airshed.plans.quarantine import QUARANTINE
from airshed.streaming import alerts, gate, live, loading
from airshed.streaming.batches import run_available_now, watch
from airshed.tables import (
    CLEAN,
    DIM_LOCATION,
    DIM_PARAMETER,
    FACT,
    LANDED_FILES,
    RAW,
    REGISTRY,
)
from tests.crashes import CrashingWarehouse
from tests.support import (
    make_arrow_table,
    parse_utc,
    list_data_files,
    load,
    payload,
    append_rows,
    collect_sorted,
    unreadable,
)

NOON = parse_utc("2024-12-31T12:00")


class StreamSource:
    """File source for a streaming job, with one watched directory per input table."""

    def __init__(self, warehouse, base_dir, job, *tables):
        self.warehouse, self.job = warehouse, job
        self.inboxes = {table: base_dir / table.name for table in tables}
        for input_dir in self.inboxes.values():
            input_dir.mkdir()

    def send(self, table, rows):
        input_dir = self.inboxes[table]
        pq.write_table(
            make_arrow_table(table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        return self

    def run(self, warehouse=None):
        spark = self.warehouse.spark
        streams = [
            watch(spark, str(input_dir), table)
            for table, input_dir in self.inboxes.items()
        ]
        run_available_now(self.job(warehouse or self.warehouse, *streams))

    def run_with_crash(self, crash_after_table):
        with pytest.raises(StreamingQueryException):
            self.run(
                CrashingWarehouse(
                    self.warehouse, crash_after_table, after=True, error=RuntimeError
                )
            )
        self.run()


@pytest.fixture
def feed(warehouse, tmp_path):
    return partial(StreamSource, warehouse, tmp_path)


@pytest.fixture
def members(warehouse):
    append_rows(warehouse, DIM_LOCATION, [(1, "North"), (2, "South")])
    append_rows(warehouse, DIM_PARAMETER, [(1, "pm25")])


def make_landed_file(load_number, body):
    return load(load_number), "feed_a", None, NOON, body


def raw(raw_id, load_number, payload_json="{}"):
    return raw_id, load(load_number), "feed_a", payload_json, NOON


def entry(load_number, status="ok"):
    return load(load_number), "feed_a", f"file {load_number}", NOON, NOON, status, 0


def make_fact(fact_id, offset_hours, value, location=1):
    measured_at = NOON + timedelta(hours=offset_hours)
    return fact_id, measured_at.date(), location, 1, measured_at, value


def test_files_are_staged_exactly_once(warehouse, feed):
    source = feed(loading.stage_files, LANDED_FILES)
    # The second file is deliberately malformed.
    source.send(
        LANDED_FILES, [make_landed_file(1, "1\n2"), make_landed_file(2, "{\n[")]
    ).run()
    source.send(LANDED_FILES, [make_landed_file(3, "3\n3")]).run_with_crash(RAW)
    assert collect_sorted(warehouse.read(RAW), "payload") == [
        ("1",),
        ("2",),
        ("3",),
        ("3",),
    ]
    registry_rows = collect_sorted(
        warehouse.read(REGISTRY), "status", "rows_ingested", "bad_lines"
    )
    assert registry_rows == [("failed", 0, 2), ("ok", 2, 0), ("ok", 2, 0)]


def test_gate_releases_rows_arriving_before_or_after_registry_entry(warehouse, feed):
    source = feed(gate.gate_loads, RAW, REGISTRY)
    source.send(RAW, [raw(1, 1), raw(2, 2), raw(3, 3)])
    source.send(REGISTRY, [entry(4), entry(3, "OK")]).run()
    assert warehouse.read(gate.RELEASED).isEmpty()
    source.send(RAW, [raw(4, 4), raw(5, 1)]).send(REGISTRY, [entry(1)]).run_with_crash(
        gate.RELEASED
    )
    source.send(RAW, [raw(6, 1), raw(7, 2)]).send(
        REGISTRY, [entry(1)] * 2
    ).run_with_crash(gate.HELD)
    released_rows = collect_sorted(warehouse.read(gate.RELEASED), "raw_id", "src_ref")
    assert released_rows == [(1, "file 1"), (4, "file 4"), (5, "file 1"), (6, "file 1")]
    assert collect_sorted(warehouse.read(gate.HELD), "raw_id") == [(2,), (3,), (7,)]


def test_gate_accesses_only_buckets_of_loads_in_batch(warehouse, feed):
    source = feed(gate.gate_loads, RAW, REGISTRY)
    source.send(RAW, [raw(1, 1)]).send(REGISTRY, [entry(2)]).run()
    with unreadable(
        list_data_files(warehouse, gate.HELD)
        | list_data_files(warehouse, gate.PUBLISHED)
    ):
        for raw_id in range(2, 6):
            source.send(RAW, [raw(raw_id, 3)]).send(
                REGISTRY, [entry(3)] * (raw_id == 4)
            ).run()
    assert collect_sorted(warehouse.read(gate.RELEASED), "raw_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    partition_counts = [
        len(warehouse.partitions(t)) for t in (gate.HELD, gate.PUBLISHED, gate.RELEASED)
    ]
    assert partition_counts == [2, 2, 1]


def test_stage_folder_ingests_files_by_name_in_bounded_batches(warehouse, tmp_path):
    file_names = ["a [1] {x,y}*.jsonl", "b%20+ü.jsonl", "c.jsonl"]
    (landing_dir := tmp_path / "landing").mkdir()
    for file_name in file_names:
        (landing_dir / file_name).write_text("1\n2\n")
    run_available_now(
        loading.stage_folder(warehouse, str(landing_dir), "feed_a", max_files=2)
    )
    assert collect_sorted(warehouse.read(REGISTRY), "src_ref", "rows_ingested") == [
        (n, 2) for n in file_names
    ]


def test_normalize_deduplicates_against_full_history_and_recovers_from_crashes(
    warehouse, feed
):
    source = feed(loading.normalize_rows, RAW)
    old_payload = payload(id="old", date_utc="2021-01-01")
    source.send(RAW, [raw(1, 1, old_payload), raw(2, 1, payload(id="new", unit=None))])
    source.run_with_crash(QUARANTINE)
    source.send(
        RAW, [raw(3, 2, old_payload), raw(4, 2, payload(id="new"))]
    ).run_with_crash(CLEAN)
    clean_rows = collect_sorted(warehouse.read(CLEAN), "external_id", "load_id")
    assert clean_rows == [("new", load(2)), ("old", load(1))]
    assert collect_sorted(warehouse.read(QUARANTINE), "raw_id") == [(2,)]


def test_restart_loads_facts_when_batch_crashes_after_clean_write(warehouse, feed):
    append_rows(warehouse, REGISTRY, [entry(1), entry(2, "running")])
    source = feed(
        lambda target, stream: loading.load_continuously(target, "live", stream), RAW
    )
    source.send(
        RAW, [raw(1, 1, payload(lat="", value="1")), raw(2, 2, payload(value="2"))]
    ).run()
    source.send(RAW, [raw(3, 1, payload(lat="", value="3", date_utc="2021-01-01"))])
    source.run_with_crash(CLEAN)
    assert collect_sorted(warehouse.read(FACT), "value_num", "location_sk") == [
        (1.0, 1),
        (3.0, 1),
    ]
    assert warehouse.partitions(FACT) == {202101, 202412}
    assert collect_sorted(get_current_runs(warehouse), "status") == [
        ("failed",),
        ("ok",),
        ("ok",),
    ]


def test_live_rollup_does_not_double_count_facts(warehouse, members, feed):
    source = feed(live.maintain_daily_rollup, FACT)
    source.send(FACT, [make_fact(1, 0, 1.0), make_fact(2, 24, None)]).run()
    source.send(
        FACT, [make_fact(3, 1, 5.0), make_fact(4, -24 * 40, 7.0)]
    ).run_with_crash(live.LIVE_DAILY_AGG)
    rollup_df = warehouse.read(live.LIVE_DAILY_AGG)
    assert collect_sorted(rollup_df, "string(date_id)", "value_avg", "samples") == [
        ("2024-11-21", 7.0, 1),
        ("2024-12-31", 3.0, 2),
        ("2025-01-01", None, 1),
    ]


def test_live_rollup_reads_and_rewrites_only_days_in_batch(warehouse, members, feed):
    source = feed(live.maintain_daily_rollup, FACT)
    source.send(FACT, [make_fact(1, 0, 1.0)]).run()
    for day in range(1, 4):
        with unreadable(list_data_files(warehouse, live.LIVE_DAILY_AGG)):
            source.send(FACT, [make_fact(1 + day, -24 * day, 1.0)]).run()
    assert collect_sorted(warehouse.read(live.LIVE_DAILY_AGG), "samples") == [(1,)] * 4


def test_latest_readings_ignore_older_late_data_but_apply_corrections(
    warehouse, members, feed
):
    source = feed(live.maintain_latest_readings, FACT)
    source.send(FACT, [make_fact(1, 5, 1.0), make_fact(2, 5, 2.0, location=2)]).run()
    source.send(
        FACT,
        [
            make_fact(3, 4, 3.0),
            make_fact(4, 6, -999.0),
            make_fact(5, 5, 5.0, location=2),
        ],
    )
    source.run_with_crash(live.LATEST_READINGS)
    latest_rows = collect_sorted(
        warehouse.read(live.LATEST_READINGS), "location_name", "value_num"
    )
    assert latest_rows == [("North", 1.0), ("South", 5.0)]


def test_alert_stays_open_across_batches_data_gaps_and_restarts(
    warehouse, members, feed
):
    def collect_alerts():
        return collect_sorted(
            warehouse.read(alerts.ALERTS).drop("location_sk", "opened_at")
        )

    source = feed(alerts.raise_alerts, FACT)
    source.send(
        FACT, [make_fact(1, 0, 35.0), make_fact(2, 1, 36.0), make_fact(3, 2, 25.0)]
    ).run()
    assert collect_alerts() == [(2, None, 2, 36.0)]
    source.send(FACT, [make_fact(4, 3, 1.0, location=2)]).run()
    source.send(
        FACT,
        [
            make_fact(5, 20, 50.0),
            make_fact(6, 21, 24.0),
            make_fact(7, 22, 30.0),
            make_fact(8, 23, 40.0),
        ],
    )
    source.run_with_crash(alerts.OPEN_ALERTS)
    assert collect_alerts() == [
        (2, NOON + timedelta(hours=21), 3, 50.0),
        (8, None, 1, 40.0),
    ]


def test_gate_shuffles_released_payload_once(warehouse, feed, shuffles):
    source = feed(gate.gate_loads, RAW, REGISTRY)
    for load_number in (1, 2):
        source.send(RAW, [raw(load_number, load_number)]).send(
            REGISTRY, [entry(load_number)]
        ).run()
        assert sum("payload" in columns for columns in shuffles) == load_number
    assert collect_sorted(warehouse.read(gate.RELEASED), "raw_id") == [(1,), (2,)]


def test_continuous_loading_does_not_shuffle_payload(warehouse, feed, shuffles):
    append_rows(warehouse, REGISTRY, [entry(1), entry(2, "running")])
    source = feed(
        lambda target, stream: loading.load_continuously(target, "live", stream), RAW
    )
    source.send(RAW, [raw(n, n, payload(value=str(n))) for n in (1, 2, 3)]).run()
    assert collect_sorted(warehouse.read(FACT), "value_num") == [(1.0,)]
    assert not any("payload" in columns for columns in shuffles)
    assert sum("value_num" in columns for columns in shuffles) == 2
