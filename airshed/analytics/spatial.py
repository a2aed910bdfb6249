"""Spatial analysis of stations. Locations without valid coordinates have no neighbours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.analytics.measures import (
    compute_hourly_means,
    compute_means,
    get_location_points,
)
from airshed.functions import sphere
from airshed.functions.statistics import pearson, slope
from airshed.functions.values import settled
from airshed.operators.joins import join_group_summary
from airshed.operators.linkage import with_spatial_components
from airshed.operators.proximity import nearest, find_pairs_within_radius
from airshed.runtime.scratch import ScratchDir, materialize


def compute_grid_means(
    readings: DataFrame, locations: DataFrame, cells_per_degree: int = 2
) -> DataFrame:
    """Compute daily means per parameter on a latitude/longitude grid, weighting stations equally."""
    return (
        compute_means(readings, "location_sk", "parameter_code", "date_id")
        .join(locations.filter(sphere.HAS_POSITION), "location_sk")
        .groupBy(
            expr(f"int(floor(latitude * {cells_per_degree})) AS cell_row"),
            expr(f"int(floor(longitude * {cells_per_degree})) AS cell_col"),
            "parameter_code",
            "date_id",
        )
        .agg(
            expr("count(*) AS locations"),
            expr("avg(mean) AS value_avg"),
            expr("max(mean) AS value_max"),
        )
    )


def find_nearest_stations(
    locations: DataFrame, k: int = 3, radius_m: int = 50_000
) -> DataFrame:
    """Find each location's ``k`` nearest neighbours in the radius, for comparisons and fallbacks."""
    neighbours = nearest(
        materialize(get_location_points(locations)), "location_sk", k, radius_m
    )
    return neighbours.withColumnRenamed("neighbour", "neighbour_sk")


def station_days(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the daily ``mean`` and the ``point`` of each location with valid coordinates."""
    return compute_means(readings, "location_sk", "date_id").join(
        get_location_points(locations), "location_sk"
    )


def with_neighbour_estimate(
    daily_means: DataFrame, join_keys: Sequence[str] = (), radius_m: int = 25_000
) -> DataFrame:
    """Estimate each row's ``mean`` from neighbours with the same ``date_id`` and ``join_keys``.

    Adds the ``neighbours`` count and an inverse-square distance weighted ``estimate``; neighbours
    within a kilometre get weight 1. Daily values are collected into one array per point, bounded
    by the date range, so points are paired only once. Rows at the same point are pre-aggregated,
    so co-located stations cost no more to pair than a single station.
    """
    point_keys = [*join_keys, "point"]
    daily_means = materialize(daily_means)
    point_series = materialize(
        daily_means.groupBy(*point_keys, "date_id")
        .agg(expr("count(*) AS stations"), expr("sum(mean) AS total"))
        .groupBy(*point_keys)
        .agg(expr("collect_list(struct(date_id, stations, total)) AS days"))
    )
    distance_km = (
        f"greatest({sphere.great_circle_distance('point', 'other.point')} / 1000, 1)"
    )
    neighbour_totals = (
        find_pairs_within_radius(point_series, sphere.arc_to_chord(radius_m), join_keys)
        .selectExpr(
            *point_keys,
            "other.days",
            f"{distance_km} AS km",
            "point = other.point AS here",
        )
        .selectExpr(
            *point_keys, "here", "if(here, 0, 1 / (km * km)) AS weight", "inline(days)"
        )
        .groupBy(*point_keys, "date_id")
        .agg(
            expr("sum(if(here, stations, 0)) - 1 AS beside"),
            expr("sum(if(here, total, 0)) AS total"),
            expr("sum(stations) - 1 AS neighbours"),
            expr("sum(weight * stations) AS weight"),
            expr("sum(weight * total) AS weighted"),
        )
    )
    return join_group_summary(
        daily_means, neighbour_totals, [*point_keys, "date_id"]
    ).selectExpr(
        *daily_means.columns,
        "neighbours",
        "try_divide(weighted + (total - mean), weight + beside) AS estimate",
    )


def fit_colocation_calibrations(
    readings: DataFrame, locations: DataFrame, radius_m: int = 100, min_hours: int = 24
) -> DataFrame:
    """Fit a linear regression between the hourly means of each pair of co-located sensors.

    Hourly means are collected into arrays, bounded by the time range, so sensors are paired once.
    """
    sensors = materialize(
        compute_hourly_means(readings, "location_sk")
        .groupBy("location_sk")
        .agg(expr("collect_list(struct(hour, mean)) AS hours"))
        .filter(f"size(hours) >= {min_hours}")
        .join(get_location_points(locations), "location_sk")
    )
    aligned_means = """map_values(map_zip_with(
        map_from_entries(hours), map_from_entries(other.hours), (hour, x, y) -> struct(x, y)
    ))"""
    return (
        find_pairs_within_radius(sensors, sphere.arc_to_chord(radius_m))
        .filter("location_sk != other.location_sk")
        .selectExpr(
            "location_sk AS sensor_sk",
            "other.location_sk AS reference_sk",
            f"inline_outer({aligned_means}) AS (sensor, reference)",
        )
        .filter("sensor IS NOT NULL AND reference IS NOT NULL")
        .groupBy("sensor_sk", "reference_sk")
        .agg(
            expr("count(*) AS hours"),
            expr("avg(sensor) AS sensor_mean"),
            expr("avg(reference) AS reference_mean"),
            expr(f"{slope('sensor', 'reference')} AS slope"),
            expr(f"pow({pearson('sensor', 'reference')}, 2) AS r_squared"),
        )
        .filter(f"hours >= {min_hours}")
    )


def resolve_sites(locations: DataFrame, radius_m: int = 200) -> DataFrame:
    """Cluster locations into physical sites across feeds, renames and small position changes."""
    components = with_spatial_components(
        materialize(get_location_points(locations)),
        radius_m,
        ScratchDir(locations.sparkSession),
    )
    site_members = locations.join(components, "location_sk", "left").selectExpr(
        "location_sk", "src", "coalesce(component, string(location_sk)) AS site"
    )
    summaries = site_members.groupBy("site").agg(
        expr("min(location_sk) AS site_sk"),
        expr("count(*) AS members"),
        expr("count(DISTINCT src) AS sources"),
    )
    return join_group_summary(site_members, summaries, ["site"]).drop("src", "site")


def detect_regional_events(
    daily_means: DataFrame, limit: float, radius_m: int = 25_000
) -> DataFrame:
    """Cluster the ``station_days`` rows above the limit into events connected in space and time."""
    scratch = ScratchDir(daily_means.sparkSession)
    exceedances = scratch.keep(daily_means.filter(f"{settled('mean')} > {limit}D"))
    return (
        with_spatial_components(
            exceedances, radius_m, scratch, layer="unix_date(date_id)"
        )
        .groupBy("component")
        .agg(
            expr("min(date_id) AS first_day"),
            expr("min(struct(date_id, location_sk)).location_sk AS origin_sk"),
            expr("max(date_id) AS last_day"),
            expr("count(*) AS station_days"),
            expr("count(DISTINCT location_sk) AS locations"),
            expr("max(mean) AS peak_mean"),
        )
        .drop("component")
    )
