"""Geospatial helpers for a spherical Earth model.

Positions are 3D Cartesian points, stored as structs of ``x``, ``y`` and ``z`` in metres. Chord
distance increases monotonically with great-circle distance, and a 3D grid has no discontinuity at
the antimeridian or the poles.
"""

import math

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")

HAS_POSITION = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def point(latitude: str, longitude: str) -> str:
    """Convert a latitude and longitude in degrees to a Cartesian point."""
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    return f"""struct(
        {EARTH_RADIUS_M} * cos({lat_rad}) * cos({lon_rad}) AS x,
        {EARTH_RADIUS_M} * cos({lat_rad}) * sin({lon_rad}) AS y,
        {EARTH_RADIUS_M} * sin({lat_rad}) AS z
    )"""


def _vector_norm(component_template: str) -> str:
    """Return the Euclidean norm of a vector, given an ``{axis}`` template for its components."""
    components = (component_template.format(axis=axis) for axis in AXES)
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"


def chord_distance(point_a: str, point_b: str) -> str:
    """Return the Euclidean distance between two points."""
    return _vector_norm(f"{point_a}.{{axis}} - {point_b}.{{axis}}")


def great_circle_distance(point_a: str, point_b: str) -> str:
    """Return the great-circle distance between two points, in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return f"({diameter} * asin(least({chord_distance(point_a, point_b)} / {diameter}, 1)))"


def arc_to_chord(distance_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord distance."""
    diameter = 2 * EARTH_RADIUS_M
    return diameter * math.sin(min(distance_m / diameter, math.pi / 2))


def grid_cell(position: str, cell_size: str) -> str:
    """Return the grid cell containing a point, as an array of three integer indices."""
    return f"array({', '.join(f'floor({position}.{axis} / {cell_size})' for axis in AXES)})"


def bounding_box(position: str) -> str:
    """Aggregate points into an axis-aligned bounding box with corners ``low`` and ``high``."""
    low, high = (
        ", ".join(f"{agg_func}({position}.{axis}) AS {axis}" for axis in AXES)
        for agg_func in ("min", "max")
    )
    return f"struct(struct({low}) AS low, struct({high}) AS high)"


def min_box_distance(box_a: str, box_b: str) -> str:
    """Return the minimum distance between two bounding boxes."""
    return _vector_norm(
        f"greatest({box_a}.low.{{axis}} - {box_b}.high.{{axis}},"
        f" {box_b}.low.{{axis}} - {box_a}.high.{{axis}}, 0)"
    )


def max_distance_in_box(position: str, box: str) -> str:
    """Return the maximum distance from a point in a bounding box to any other point in it."""
    return _vector_norm(
        f"greatest({position}.{{axis}} - {box}.low.{{axis}},"
        f" {box}.high.{{axis}} - {position}.{{axis}})"
    )
