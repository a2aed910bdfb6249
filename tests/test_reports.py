"""Tests for report logic that is easiest to verify on small, hand-written inputs."""

from datetime import date

from airshed.analytics.index import compute_daily_aqi
from airshed.analytics.series import compute_rolling_means
from airshed.quality.checks import count_required_column_nulls
from airshed.quality.profiles import find_name_variants
from airshed.tables import DIM_LOCATION, FACT
from tests.support import parse_utc, frame, append_rows, collect_sorted


def test_aqi_matches_published_breakpoints(spark):
    expected = {
        0.0: 0,
        9.09: 50,
        9.1: 51,
        35.4: 100,
        35.5: 101,
        225.5: 301,
        325.4: 500,
        425.3: 699,
    }
    daily_df = frame(
        spark,
        "date_id date, location_name string, parameter_code string, mean double",
        [(date(2025, 1, 1), str(mean), "pm25", mean) for mean in expected],
    )
    assert (
        dict(
            collect_sorted(compute_daily_aqi(daily_df), "double(location_name)", "aqi")
        )
        == expected
    )


def test_name_variants_map_to_spelling_with_most_facts(spark):
    canonical_name = "Caf\N{LATIN SMALL LETTER E WITH ACUTE} Corner"
    variants = [
        canonical_name,
        "Cafe\N{COMBINING ACUTE ACCENT} Corner",
        canonical_name.upper(),
        f" {canonical_name}  ",
    ]
    locations_df = frame(
        spark, DIM_LOCATION, list(enumerate([*variants, "Cafe Corner", "A", "A"]))
    )
    facts_df = frame(spark, FACT, [{"location_sk": key} for key in (0, 0, 1, 4, 4, 4)])
    expected = [
        (name, count, canonical_name, 4) for name, count in zip(variants, (2, 1, 0, 0))
    ]
    assert collect_sorted(find_name_variants(facts_df, locations_df)) == sorted(
        expected
    )


def test_counts_nulls_only_in_required_columns(warehouse):
    append_rows(warehouse, DIM_LOCATION, [(1, "North"), (2, None), (3, "")])
    actual = collect_sorted(count_required_column_nulls(warehouse).filter("nulls > 0"))
    assert actual == [("dim_location", "location_name", 1, 3)]


def test_outlier_does_not_affect_rolling_mean_after_24_hours(spark):
    readings = {
        "2025-01-01T06": 1e300,
        "2025-01-01T06:00:00.000001": 0.25,
        "2025-01-02T06": 0.5,
    }
    rows = [
        (n, None, 1, 1, parse_utc(timestamp), value)
        for n, (timestamp, value) in enumerate(readings.items())
    ]
    actual = collect_sorted(
        compute_rolling_means(frame(spark, FACT, rows)), "fact_id", "samples", "mean"
    )
    assert actual == [(0, 1, 1e300), (1, 2, 5e299), (2, 2, 0.375)]
