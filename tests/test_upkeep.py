"""Test that refreshes, retractions, repairs and corrections are incremental and idempotent."""

from datetime import date

import pytest

from airshed import Warehouse
from airshed.plans import corrections, serving
from airshed.plans.compaction import append_by_day, compact, get_partition_file_stats
from airshed.plans.dimensions import load_date_range
from airshed.plans.maintenance import merge_duplicate_locations, retract_failed_loads
from airshed.plans.normalize import normalize
from airshed.plans.retention import RAW_ARCHIVE, archive_loads
from airshed.tables import (
    CLEAN,
    DAILY_AGG,
    DIM_LOCATION,
    DIM_PARAMETER,
    FACT,
    RAW,
    REGISTRY,
)
from tests.crashes import CrashingWarehouse, SimulatedCrash
from tests.support import (
    parse_utc,
    list_data_files,
    frame,
    load,
    payload,
    stage,
    append_rows,
    collect_sorted,
    unreadable,
)

NOVEMBER_PARTITION = "month_id=202411"


def make_fact(fact_id, day, location, value, load_number=1, key=None):
    measured_at = parse_utc(f"{day}T12:00")
    key = key or str(fact_id)
    return (
        fact_id,
        measured_at.date(),
        location,
        1,
        measured_at,
        value,
        load(load_number),
        key,
    )


@pytest.fixture
def star(warehouse):
    locations = [
        (1, "North", 1.0, 2.0, "a"),
        *((key, "Van", None, None, "a") for key in (2, 3)),
    ]
    facts = [
        make_fact(1, "2024-11-30", 1, 1.0),
        make_fact(2, "2024-12-31", 3, 2.0, key="doubled"),
        make_fact(3, "2024-12-31", 2, 2.0, key="doubled"),
        make_fact(4, "2024-12-31", 3, 8.0),
        make_fact(5, "2025-01-01", 1, 5.0, load_number=2),
    ]
    append_rows(warehouse, DIM_LOCATION, locations)
    append_rows(warehouse, DIM_PARAMETER, [(1, "pm25", "ppm")])
    append_rows(warehouse, FACT, facts)
    append_rows(
        warehouse,
        REGISTRY,
        [(load(2), "a", None, parse_utc("2025-01-01T00:00"), None, "failed", 0)],
    )
    return warehouse


def test_refreshes_only_changed_months(star):
    assert serving.refresh_stale_months(star) == {202411, 202412, 202501}
    november_files = list_data_files(star, DAILY_AGG, NOVEMBER_PARTITION)
    append_rows(
        star,
        FACT,
        [make_fact(6, "2024-12-31", 2, 4.0), make_fact(7, "2021-01-01", 1, None)],
    )
    retract_failed_loads(star)

    assert serving.refresh_stale_months(star) == {202101, 202412, 202501}
    assert serving.refresh_stale_months(star) == set()
    assert list_data_files(star, DAILY_AGG, NOVEMBER_PARTITION) == november_files
    expected_df = serving.daily_rollup(
        *map(star.read, (FACT, DIM_LOCATION, DIM_PARAMETER))
    )
    assert collect_sorted(star.read(DAILY_AGG)) == collect_sorted(expected_df)


def rollup_is_fresh(warehouse):
    expected_df = serving.daily_rollup(
        *map(warehouse.read, (FACT, DIM_LOCATION, DIM_PARAMETER))
    )
    return collect_sorted(warehouse.read(DAILY_AGG)) == collect_sorted(expected_df)


def test_incremental_refresh_detects_retraction_after_full_refresh(star):
    retract_failed_loads(star)
    serving.refresh_stale_months(star)
    append_rows(star, FACT, [make_fact(6, "2024-12-31", 2, 1000.0, load_number=2)])
    serving.refresh_daily_rollup(star)
    assert serving.refresh_stale_months(star) == set()
    retract_failed_loads(star)
    with unreadable(list_data_files(star, FACT, NOVEMBER_PARTITION)):
        assert serving.refresh_stale_months(Warehouse(star.spark, star.root)) == {
            202412
        }
    assert rollup_is_fresh(star)


def test_rollup_recovers_from_load_and_refresh_crashes(star):
    serving.refresh_stale_months(star)
    with pytest.raises(SimulatedCrash):
        append_rows(
            CrashingWarehouse(star, FACT, after=True),
            FACT,
            [make_fact(9, "2024-12-31", 2, 4.0)],
        )
    with pytest.raises(SimulatedCrash):
        serving.refresh_stale_months(CrashingWarehouse(star, DAILY_AGG))
    assert 202412 in serving.refresh_stale_months(star)
    assert rollup_is_fresh(star) and star.highest_key(FACT) == 9


def test_view_reflects_external_writes_and_prunes_partitions_by_date(spark, star):
    def collect_values():
        date_filter = "date_id BETWEEN '2024-12-31' AND '2025-01-01'"
        return [
            v
            for (v,) in collect_sorted(
                spark.table(serving.WIDE_VIEW).filter(date_filter), "value_num"
            )
        ]

    serving.publish_views(Warehouse(spark, star.root))
    assert collect_values() == []
    load_date_range(star, date(2024, 11, 1), date(2025, 1, 31))
    append_rows(star, FACT, [make_fact(6, "2024-12-31", 2, 4.0)])
    assert collect_values() == [2.0, 2.0, 4.0, 5.0, 8.0]
    assert compact(star, FACT) == {202412}
    # Schema inference reads the table's first file, so add a partition before November.
    append_rows(star, FACT, [make_fact(7, "2024-10-01", 1, 0.0)])
    with unreadable(list_data_files(star, FACT, NOVEMBER_PARTITION)):
        assert collect_values() == [2.0, 2.0, 4.0, 5.0, 8.0]


def test_compaction_uses_target_file_size_and_skips_compacted_partitions(
    spark, warehouse
):
    facts = [make_fact(n, f"2024-12-{1 + n % 30:02}", n, n / 7) for n in range(30_000)]
    facts.append(make_fact(-1, "2024-11-30", 1, None))
    append_by_day(warehouse, FACT, frame(spark, FACT, facts), file_rows=600)
    november_files = list_data_files(warehouse, FACT, NOVEMBER_PARTITION)
    file_count, total_bytes = get_partition_file_stats(warehouse, FACT)[202412]
    assert file_count == 60

    assert compact(warehouse, FACT, target_bytes=total_bytes // 3 + 1) == {202412}
    assert get_partition_file_stats(warehouse, FACT)[202412][0] == 3
    assert compact(warehouse, FACT, target_bytes=total_bytes // 3 + 1) == set()
    assert list_data_files(warehouse, FACT, NOVEMBER_PARTITION) == november_files
    assert collect_sorted(warehouse.read(FACT)) == sorted(facts)


def test_archiving_moves_whole_loads_exactly_once_despite_crash(warehouse):
    stage(warehouse, 1, [payload(), payload(), "[]"])
    normalize(warehouse)
    stage(warehouse, 2, [payload(), payload(id="new")])
    stage(warehouse, 3, [payload()], status="running")
    staged_rows = collect_sorted(warehouse.read(RAW))
    arrival_time = parse_utc("2025-01-05T00:00")
    assert set(collect_sorted(archive_loads(warehouse, arrival_time), "action")) == {
        ("recent",)
    }

    with pytest.raises(SimulatedCrash):
        archive_loads(CrashingWarehouse(warehouse, RAW), parse_utc("2025-01-06T00:00"))
    actions = collect_sorted(archive_loads(warehouse, parse_utc("2025-01-06T00:00")))
    assert actions == [(load(1), "archived"), (load(2), "pending"), (load(3), "not_ok")]
    assert (
        collect_sorted(warehouse.read(RAW_ARCHIVE))
        + collect_sorted(warehouse.read(RAW))
        == staged_rows
    )
    assert archive_loads(warehouse, parse_utc("2025-01-06T00:00")).count() == 2


def test_date_range_read_prunes_other_partitions(star):
    load_date_range(star, date(2024, 11, 1), date(2025, 1, 31))
    # Corrupt the November files so that any read of that partition fails.
    for path in list_data_files(star, FACT, NOVEMBER_PARTITION):
        path.write_text("not parquet")
    result_df = serving.read_wide_view_between(
        star, date(2024, 12, 31), date(2025, 1, 1)
    )
    assert collect_sorted(result_df, "value_num") == [(2.0,), (2.0,), (5.0,), (8.0,)]
    assert serving.read_wide_view_between(
        star, date(2025, 1, 1), date(2024, 12, 1)
    ).isEmpty()


def test_retraction_can_empty_partition_without_rewriting_others(star):
    november_files = list_data_files(star, FACT, NOVEMBER_PARTITION)
    report = collect_sorted(
        retract_failed_loads(star), "month_id", "removed", "loads_removed", "kept"
    )
    assert report == [(202411, 0, 0, 1), (202412, 0, 0, 3), (202501, 1, 1, 0)]
    assert list_data_files(star, FACT, NOVEMBER_PARTITION) == november_files
    assert retract_failed_loads(star).filter("removed > 0").isEmpty()


def test_location_merge_recovers_from_crash_without_data_loss(star):
    november_files = list_data_files(star, FACT, NOVEMBER_PARTITION)
    with pytest.raises(SimulatedCrash):
        merge_duplicate_locations(CrashingWarehouse(star, DIM_LOCATION))
    merge_duplicate_locations(star)
    assert collect_sorted(star.read(DIM_LOCATION), "location_sk") == [(1,), (2,)]
    assert collect_sorted(star.read(FACT), "fact_id", "location_sk") == [
        (1, 1),
        (2, 2),
        (4, 2),
        (5, 1),
    ]
    assert list_data_files(star, FACT, NOVEMBER_PARTITION) == november_files
    assert merge_duplicate_locations(star).isEmpty()


def test_merge_readings_applies_corrections_idempotently(spark, star):
    def make_reading(clean_id, day, location_name, value):
        measured_at = parse_utc(f"{day}T12:00")
        return (
            clean_id,
            "a",
            None,
            "k",
            measured_at,
            location_name,
            None,
            None,
            "pm25",
            "",
            value,
            "L",
        )

    table = corrections.CURRENT_VALUES
    corrections.rebuild_current_values(star)
    november_files = list_data_files(star, table, NOVEMBER_PARTITION)
    readings = [
        make_reading(1, "2024-12-31", "Van", 8.0),
        make_reading(2, "2025-01-01", "North", 6.0),
        make_reading(3, "2025-01-01", "North", None),
        make_reading(4, "2025-01-02", "North", 7.0),
    ]
    for _ in range(2):
        corrections.merge_readings(star, frame(spark, CLEAN, readings))
        assert collect_sorted(star.read(table), "action", "value_num", "load_id") == [
            ("inserted", 7.0, "L"),
            ("kept", 1.0, load(1)),
            ("kept", 8.0, load(1)),
            ("updated", None, "L"),
        ]
    assert list_data_files(star, table, NOVEMBER_PARTITION) == november_files
