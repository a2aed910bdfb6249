"""Test that incremental inserts shuffle full rows once, and only keys when no rows are new."""

import pytest
from airshed.operators import incremental
from airshed.plans.ledger import DataError
from airshed.plans.normalize import normalize, parse_ok_loads
from tests.support import frame, payload, stage, collect_sorted


def test_large_rescan_keeps_only_new_and_invalid_rows(warehouse, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_HASHES", 5)
    stage(warehouse, 1, [payload(value=str(value)) for value in range(12)])
    normalize(warehouse)
    # Use a deliberately unparseable latitude in a reading whose dedup key already exists.
    stage(
        warehouse,
        2,
        [payload(value="99"), payload(value="1"), payload(value="2", lat="north")],
    )
    with warehouse.scratch() as scratch:
        batch = parse_ok_loads(warehouse, scratch)
        assert (batch.size, collect_sorted(batch.rows, "raw_id")) == (
            15,
            [(2000,), (2002,)],
        )
        with pytest.raises(DataError, match="raw row 2002"):
            batch.require_sound()


@pytest.mark.parametrize("broadcast", [0, 100])
def test_markers_select_full_rows_with_ties_and_edge_case_keys(
    spark, warehouse, monkeypatch, broadcast
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_HASHES", broadcast)
    expected = [(None, "ab", 1), (1, "AB" * 16, 2), (1, "ab" * 16, 3)]
    duplicates = [(1, "stored", 4), (2, "ab" * 16, 5), expected[1]]
    df = frame(spark, "n long, key string, value int", duplicates + expected)
    markers = incremental.find_new_row_markers(df, df.filter("value = 4"), "key", ["n"])
    with warehouse.scratch() as scratch:
        assert (
            collect_sorted(
                incremental.select_marked_rows(
                    df, markers, "key", ["n"], "key", scratch
                )
            )
            == expected
        )
