"""Tests for reading and writing tables, sandboxes and scratch directories."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from airshed.plans.compaction import compact
from airshed.plans.serving import define_view
from airshed.runtime.scratch import ScratchDir, get_checkpoint_dir
from airshed.sources.export import Sandbox, import_export
from airshed.tables import DIM_LOCATION, FACT, Table, by_month
from tests.support import list_data_files, frame, append_rows, collect_sorted

NOTES = Table(
    "svc",
    "notes",
    {"id": "bigint", "day": "date", "text": "string"},
    key=("id",),
    partitioning=by_month("day"),
    serial=True,
)
DECEMBER = date(2024, 12, 31)
JANUARY = date(2025, 1, 1)


@pytest.fixture
def notes(warehouse):
    append_rows(
        warehouse, NOTES, [(1, DECEMBER, "a"), (2, JANUARY, "b"), (3, JANUARY, "c")]
    )
    return warehouse


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(NOTES).dtypes == list(NOTES.columns.items())
    assert warehouse.read(NOTES).isEmpty()
    assert warehouse.highest_key(NOTES) == 0


def test_append_reports_row_count_and_partitions(spark, notes):
    write_result = notes.append(
        NOTES, frame(spark, NOTES, [(4, date(2021, 1, 1), "late")])
    )
    assert (write_result.rows, write_result.partitions) == (1, {202101})
    assert notes.partitions(NOTES) == {202101, 202412, 202501}


def test_empty_append_adds_no_files(spark, notes):
    files_before = list_data_files(notes, NOTES)
    assert notes.append(NOTES, NOTES.empty(spark)).rows == 0
    assert list_data_files(notes, NOTES) == files_before


def test_upsert_rewrites_only_affected_partitions(spark, notes):
    december_files = list_data_files(notes, NOTES, "month_id=202412")
    notes.upsert(NOTES, frame(spark, NOTES, [(2, JANUARY, "B"), (4, JANUARY, "d")]))
    assert collect_sorted(notes.read(NOTES), "id", "text") == [
        (1, "a"),
        (2, "B"),
        (3, "c"),
        (4, "d"),
    ]
    assert list_data_files(notes, NOTES, "month_id=202412") == december_files


def test_upsert_can_move_last_row_out_of_partition(spark, notes):
    notes.upsert(NOTES, frame(spark, NOTES, [(1, JANUARY, "moved")]))
    assert collect_sorted(notes.read(NOTES), "id", "day") == [
        (1, JANUARY),
        (2, JANUARY),
        (3, JANUARY),
    ]


def test_deleted_keys_are_not_reused(spark, notes):
    notes.delete(NOTES, frame(spark, "id bigint", [(2,), (3,), (9,)]))
    assert collect_sorted(notes.read(NOTES), "id") == [(1,)]
    assert notes.highest_key(NOTES) == 3


def test_failed_replace_preserves_existing_rows(notes):
    rows_before = collect_sorted(notes.read(NOTES))
    failing_df = notes.read(NOTES).selectExpr(
        "id", "day", "raise_error('disk on fire') AS text"
    )
    with pytest.raises(Exception, match="disk on fire"):
        notes.replace(NOTES, failing_df)
    assert collect_sorted(notes.read(NOTES)) == rows_before


def test_find_by_load_id_reads_only_matching_partitions(warehouse):
    table = replace(NOTES, columns={"id": "bigint", "day": "date", "load_id": "string"})
    append_rows(warehouse, table, [(1, DECEMBER, "a"), (2, JANUARY, "b")])
    matched_df = warehouse.find(table, lambda df: df.filter("load_id = 'a'"))
    assert collect_sorted(matched_df, "id") == [(1,)]
    assert all("month_id=202412" in path for path in matched_df.inputFiles())


def test_replace_rejects_rows_outside_target_partitions(spark, notes):
    with pytest.raises(Exception, match="outside the partitions"):
        notes.replace(NOTES, frame(spark, NOTES, [(9, JANUARY, "stray")]), [202412])
    assert notes.read(NOTES).count() == 3


def test_compaction_merges_files_and_preserves_rows(notes):
    append_rows(notes, NOTES, [(4, JANUARY, "d")])
    rows_before = collect_sorted(notes.read(NOTES))
    compact(notes, NOTES, [202501])
    assert len(list_data_files(notes, NOTES, "month_id=202501")) == 1
    assert collect_sorted(notes.read(NOTES)) == rows_before


def test_published_view_reflects_subsequent_writes(spark, warehouse):
    warehouse.create(NOTES)
    define_view(spark, "all_notes", f"SELECT * FROM {warehouse.as_sql(NOTES)}")
    append_rows(warehouse, NOTES, [(1, DECEMBER, "a")])
    assert collect_sorted(spark.sql("SELECT text FROM all_notes")) == [("a",)]
    warehouse.replace(NOTES, frame(spark, NOTES, [(2, JANUARY, "b")]))
    assert collect_sorted(spark.sql("SELECT text FROM all_notes")) == [("b",)]


def test_sandbox_behaves_like_imported_warehouse(spark, warehouse, sample_data):
    export_dir = str(sample_data / "sf0.001")
    assert import_export(warehouse, export_dir)[FACT.name] > 0
    assert import_export(warehouse, export_dir) == {}
    sandbox = Sandbox(spark, export_dir, [FACT, DIM_LOCATION])
    delete_keys_df = (
        sandbox.read(DIM_LOCATION).select("location_sk").orderBy("location_sk").limit(2)
    )
    assert sandbox.delete(FACT, delete_keys_df) == warehouse.delete(
        FACT, delete_keys_df
    )
    assert collect_sorted(sandbox.read(FACT), "fact_id") == collect_sorted(
        warehouse.read(FACT), "fact_id"
    )


def test_scratch_dir_removes_only_its_own_directory(spark):
    retained_df = ScratchDir(spark).keep(spark.range(3))
    with ScratchDir(spark) as scratch:
        _, metrics = scratch.measure(spark.range(5), total="sum(id)")
        scratch_path = Path(scratch.folder.removeprefix("file:"))
        assert scratch_path.exists() and scratch.folder.startswith(
            get_checkpoint_dir(spark)
        )
    assert metrics == {"total": 10}
    assert not scratch_path.exists() and retained_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
