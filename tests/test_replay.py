"""Tests for backfilling a streaming job from a stored table."""

from functools import partial

from airshed.streaming.loading import normalize_rows
from airshed.streaming.replay import Backlog, replay
from airshed.tables import CLEAN, RAW
from tests.support import frame, load, payload, collect_sorted


def test_replay_normalizes_backlog_without_shuffling_payload(
    spark, warehouse, shuffles
):
    rows = [(n, load(n), "feed_a", payload(value=str(n % 4))) for n in range(6)]
    replay(
        partial(normalize_rows, warehouse),
        Backlog(RAW, frame(spark, RAW, rows), "raw_id"),
    )
    assert collect_sorted(warehouse.read(CLEAN), "load_id") == [
        (load(n),) for n in range(4)
    ]
    assert not any("payload" in columns for columns in shuffles)
