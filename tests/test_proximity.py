"""Test grid searches against brute force on dense clusters, ties, the antimeridian and a pole."""

import math
import random
from itertools import product

import pytest

from airshed.analytics.measures import get_location_points
from airshed.functions.sphere import EARTH_RADIUS_M, arc_to_chord
from airshed.operators.linkage import with_spatial_components
from airshed.operators.proximity import nearest, find_pairs_within_radius
from airshed.runtime.scratch import ScratchDir
from tests.support import connected_sets, frame, group_by_label, collect_sorted

METRE = math.degrees(1 / EARTH_RADIUS_M)


def haversine(point_a, point_b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


def make_points(spark, coords):
    rows = [(key, *coord) for key, coord in enumerate(coords)]
    return get_location_points(
        frame(spark, "location_sk bigint, latitude double, longitude double", rows)
    )


def pairwise_distances(coords):
    return {
        (i, j): haversine(a, b)
        for (i, a), (j, b) in product(enumerate(coords), repeat=2)
    }


@pytest.fixture(scope="module")
def places():
    rng = random.Random(11)

    def generate_cluster(latitude, longitude, spread_deg, count):
        for _ in range(count):
            unwrapped_lon = longitude + rng.uniform(-spread_deg, spread_deg)
            yield latitude + rng.uniform(-spread_deg, spread_deg), (
                unwrapped_lon + 180
            ) % 360 - 180

    coords = [
        *[(0.0, 0.0)] * 150,
        *generate_cluster(0, 0, 0.01, 40),
        *generate_cluster(48, 11, 0.00002, 40),
        *generate_cluster(48, 11, 2, 80),
        *generate_cluster(-10, 180, 0.008, 60),
        *((90 - rng.random() / 200, rng.uniform(-180, 180)) for _ in range(30)),
        *generate_cluster(0, 0, 80, 20),
    ]
    return rng.sample(coords, len(coords))


def test_pairs_within_radius_match_brute_force(spark, as_if_large, places):
    pairs = find_pairs_within_radius(make_points(spark, places), arc_to_chord(500))
    expected = [
        pair
        for pair, distance_m in pairwise_distances(places).items()
        if distance_m <= 500
    ]
    assert (
        collect_sorted(pairs, "location_sk", "other.location_sk AS other") == expected
    )


def test_nearest_neighbours_match_brute_force(spark, places):
    distances = pairwise_distances(places)
    keys = range(len(places))
    expected = [
        (key, rank, other, distance_m)
        for key in keys
        for rank, (distance_m, other) in enumerate(
            sorted(
                (round(distances[key, other]), other) for other in keys if other != key
            )[:3],
            1,
        )
        if distance_m <= 50_000
    ]
    assert (
        collect_sorted(nearest(make_points(spark, places), "location_sk", 3, 50_000))
        == expected
    )


@pytest.mark.parametrize("layers", [1, 5])
def test_spatial_components_match_brute_force(spark, places, layers):
    components = with_spatial_components(
        make_points(spark, places), 200, ScratchDir(spark), f"location_sk % {layers}"
    )
    edges = [
        (i, j)
        for (i, j), distance_m in pairwise_distances(places).items()
        if distance_m <= 200 and abs(i % layers - j % layers) <= 1
    ]
    assert group_by_label(
        collect_sorted(components, "location_sk", "component")
    ) == connected_sets(edges)


@pytest.mark.parametrize(("nudge", "groups"), [(0.2, 2), (0.7, 1)])
def test_dense_parallel_lines_merge_only_when_bridge_point_is_within_radius(
    spark, nudge, groups
):
    def diagonal_to_lat_lon(along, across):
        return (along + across) * METRE / math.sqrt(2), (
            along - across
        ) * METRE / math.sqrt(2)

    coords = [
        diagonal_to_lat_lon(step / 10, across)
        for step in range(1000)
        for across in (0, 200.5)
    ]
    components = with_spatial_components(
        make_points(spark, [*coords, diagonal_to_lat_lon(37, nudge)]),
        200,
        ScratchDir(spark),
    )
    assert components.select("component").distinct().count() == groups
