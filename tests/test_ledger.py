"""Test applying run events to the run table."""

from airshed.plans.ledger import (
    NORMALIZE,
    Run,
    StepResult,
    apply_events,
    get_current_runs,
)
from airshed.tables import RUNS
from tests.support import list_data_files, collect_sorted

STATE_COLUMNS = ("status", "rows_in", "rows_out", "msg")


def test_apply_events_is_idempotent(warehouse):
    run = Run.start(warehouse, "hourly")
    run.log_step(
        NORMALIZE,
        StepResult(rows_in=5, rows_out=3, partitions=frozenset(), keys_after=0),
    )
    apply_events(warehouse)
    assert collect_sorted(warehouse.read(RUNS), *STATE_COLUMNS) == [
        ("running", 5, 3, None)
    ]

    files_before = list_data_files(warehouse, RUNS)
    apply_events(warehouse)
    assert list_data_files(warehouse, RUNS) == files_before

    run.finish("partial", "half")
    assert collect_sorted(get_current_runs(warehouse), *STATE_COLUMNS) == [
        ("partial", 5, 3, "half")
    ]
    apply_events(warehouse)
    assert collect_sorted(warehouse.read(RUNS), *STATE_COLUMNS) == collect_sorted(
        get_current_runs(warehouse), *STATE_COLUMNS
    )


def test_finish_replaces_empty_message_and_appends_otherwise(warehouse):
    run = Run.start(warehouse, "hourly")
    for message in ("", "retried", None, "", "done"):
        run.finish(message=message)
    assert collect_sorted(get_current_runs(warehouse), *STATE_COLUMNS) == [
        ("ok", 0, 0, "retried |  | done")
    ]


def test_interleaved_runs_can_be_finished_by_id(warehouse):
    first = Run.start(warehouse, "first")
    second = Run.start(warehouse, "second")
    first.finish()
    Run(warehouse, second.id).finish("failed", "abandoned")
    runs = collect_sorted(get_current_runs(warehouse), "pipeline_name", "status", "msg")
    assert runs == [("first", "ok", None), ("second", "failed", "abandoned")]
