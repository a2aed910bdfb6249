"""Test which data is shuffled when each load is processed as a separate run."""

import pytest

from airshed.operators import joins
from airshed.plans.per_load import run_each_load
from tests.support import load, payload, stage, collect_sorted


@pytest.mark.parametrize("few", [True, False])
def test_extra_shuffles_occur_only_when_loads_exceed_broadcast_limit(
    warehouse, shuffles, monkeypatch, few
):
    if not few:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    stage(warehouse, 1, [payload(), payload(value="11")])
    stage(warehouse, 2, [payload(), payload(value="12")])
    report = run_each_load(warehouse, "replay")
    assert collect_sorted(report) == [
        (load(1), "ok", 2, 2, 2),
        (load(2), "ok", 2, 1, 1),
    ]
    assert sum("value_num" in columns for columns in shuffles) == (2 if few else 4)
