"""End-to-end tests for the warehouse CLI."""

import pyarrow.parquet as pq
import pytest

from airshed.cli import main
from airshed.plans.ledger import get_current_runs
from airshed.tables import API_ANSWERS, FACT, PAYLOAD_CORRECTIONS, RAW, REGISTRY
from tests.support import (
    make_arrow_table,
    parse_utc,
    load,
    payload,
    stage,
    collect_sorted,
)


@pytest.fixture
def airshed(warehouse, capsys):
    def run_cli(*args):
        exit_code = main([warehouse.root, *map(str, args)])
        return exit_code, "".join(capsys.readouterr())

    return run_cli


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "sound.jsonl").write_text(
        f"{payload(value='10')}\n{payload(value='31')}\n"
    )
    (landing_dir / "faulty.jsonl").write_text(
        f"{payload(value='n/a')}\n{payload(value='7')}"
    )
    return landing_dir


def test_invalid_file_is_isolated_and_quarantine_mode_loads_its_valid_rows(
    warehouse, airshed, landing
):
    assert airshed("cycle", "hourly", landing, "feed_a")[0] == 1
    assert collect_sorted(warehouse.read(FACT), "value_num") == [(10.0,), (31.0,)]
    assert airshed("normalize", "--pending")[0] == 1
    assert airshed("normalize", "--quarantine") == (0, "added 1\n")
    assert airshed("load-star") == (0, "added 1\n")


def test_stage_load_query_and_retract(warehouse, airshed, landing):
    assert airshed("stage", landing, "feed_a")[0] == 0
    (landing / "later.jsonl").write_text("null")
    assert airshed("watch", landing, "feed_a")[0] == 0
    assert collect_sorted(warehouse.read(REGISTRY), "rows_ingested") == [
        (1,),
        (2,),
        (2,),
    ]
    load_ids = dict(collect_sorted(warehouse.read(REGISTRY), "src_ref", "load_id"))

    exit_code, output = airshed("run", "hourly")
    assert exit_code == 1 and load_ids["faulty.jsonl"] in output
    assert airshed("set-status", load_ids["faulty.jsonl"].upper(), "failed")[0] == 0
    assert airshed("run", "hourly") == (
        0,
        "{'normalize_from_raw': 2, 'load_star_from_clean': 2}\n",
    )
    assert airshed("refresh") == (0, "refreshed [202412]\n")
    assert airshed("check") == (0, "")
    statement = (
        "SELECT value_avg FROM daily_agg JOIN vw_fact_measurement USING (date_id)"
    )
    assert "20.5" in airshed("sql", statement)[1]
    assert "moderate" in airshed("query", "daily_air_quality_index")[1]

    airshed("set-status", load_ids["sound.jsonl"], "failed")
    assert airshed("retract")[0] == 0
    assert warehouse.read(FACT).isEmpty()


def test_manual_steps_corrections_and_maintenance(warehouse, airshed, tmp_path):
    def write_parquet(table, row):
        pq.write_table(make_arrow_table(table, [row]), tmp_path / table.name)
        return tmp_path / table.name

    stage(warehouse, 1, [payload(), payload(value="n/a")])
    run_id = airshed("start-run", "by hand")[1].strip()
    assert airshed("normalize", "--quarantine", "--run-id", run_id) == (0, "added 1\n")
    assert (
        "released"
        in airshed(
            "release", write_parquet(PAYLOAD_CORRECTIONS, (1, 1001, payload(id=2)))
        )[1]
    )
    airshed("finish-run", run_id, "ok")
    assert collect_sorted(get_current_runs(warehouse), "status", "rows_out") == [
        ("ok", 1)
    ]

    assert airshed("compact", "measurements_clean") == (0, "compacted [202412]\n")
    assert "pending" in airshed("archive", "2025-02-01")[1]
    api_response = (
        1,
        load(2),
        "feed_a",
        "/",
        1,
        parse_utc("2025-03-03T00:00"),
        200,
        None,
        '{"results": [{}]}',
    )
    assert airshed("stage-answers", write_parquet(API_ANSWERS, api_response))[0] == 0
    assert warehouse.read(RAW).count() == 3
