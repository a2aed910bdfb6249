"""Single-linkage clustering of points without an all-pairs comparison.

Space is divided into grid cells small enough that all points in a cell are linked, so each
occupied cell is a single node regardless of its density. Two nodes are linked if any pair of their
points is. Bounding boxes and one sample point per node usually decide this; otherwise only the
subcells that may be in range of each other are checked, on progressively finer grids.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions import sphere
from airshed.operators.components import find_connected_components, with_component
from airshed.operators.proximity import find_pairs_within_radius
from airshed.runtime.scratch import ScratchDir

_SUBDIVISION_FACTOR = 8
# Cells with at most this many points are split into individual points instead of subcells.
_BRUTE_FORCE_THRESHOLD = 64


def with_spatial_components(
    points: DataFrame, max_distance_m: float, scratch: ScratchDir, layer: str = "0"
) -> DataFrame:
    """Add a ``component`` shared by rows transitively linked by ``point`` distance.

    Linked rows are at most ``max_distance_m`` apart and differ by at most one in ``layer``, an
    integer expression such as a day number. ``points`` is read several times.
    """
    radius = sphere.arc_to_chord(max_distance_m)
    cell_size = 0.999 * radius / math.sqrt(3)
    node_expr = f"to_json(array_prepend({sphere.grid_cell('point', f'{cell_size}D')}, bigint({layer})))"
    nodes = points.selectExpr("*", f"{layer} AS _layer", f"{node_expr} AS node")
    labels = find_connected_components(
        _find_edges(nodes, radius, cell_size, scratch), scratch
    )
    return with_component(nodes, labels).drop("node", "_layer")


def _find_edges(
    points: DataFrame, radius: float, cell_size: float, scratch: ScratchDir
) -> DataFrame:
    """Return the node pairs ``(a, b)`` that have points within ``radius`` of each other."""
    parent_id_expr = "node"
    pairs = _find_neighbouring_nodes(points, radius)
    edges = None
    while True:
        pairs, metrics = scratch.measure(
            pairs.filter(_boxes_within_distance(radius)).selectExpr(
                "a",
                "b",
                f"{sphere.chord_distance('a.point', 'b.point')} <= {radius}D AS linked",
            ),
            largest_open="max(if(linked, NULL, greatest(a.size, b.size)))",
        )
        new_edges = pairs.filter("linked").selectExpr(
            "a.node AS first", "b.node AS second"
        )
        edges = new_edges if edges is None else edges.unionByName(new_edges)
        if metrics["largest_open"] is None:
            return edges.toDF("a", "b")

        cell_size /= _SUBDIVISION_FACTOR
        use_brute_force = metrics["largest_open"] <= _BRUTE_FORCE_THRESHOLD
        subcell_id_expr = f"struct(node, {'point' if use_brute_force else sphere.grid_cell('point', f'{cell_size}D')})"
        subcells = _summarize_parts(
            points, f"{subcell_id_expr} AS id", f"{parent_id_expr} AS whole"
        )
        pairs = pairs.join(
            new_edges, expr("a.node = first AND b.node = second"), "left_anti"
        )
        pairs = _subdivide_pairs(
            _subdivide_pairs(pairs, "a", subcells).filter(
                _boxes_within_distance(radius)
            ),
            "b",
            subcells,
        )
        parent_id_expr = subcell_id_expr


def _summarize_parts(points: DataFrame, *group_exprs: str) -> DataFrame:
    """Compute the bounding ``box``, a sample ``point`` and the ``size`` of each group in a node.

    ``size`` is the number of points, or 1 if they all coincide.
    """
    return (
        points.groupBy("node", *map(expr, group_exprs))
        .agg(
            expr(f"{sphere.bounding_box('point')} AS box"),
            expr("min(point) AS point"),
            expr("count(*) AS size"),
        )
        .withColumn("size", expr("if(box.low = box.high, 1, size)"))
    )


def _find_neighbouring_nodes(points: DataFrame, radius: float) -> DataFrame:
    # Nodes in adjacent layers join on the higher layer. The grid bounds the neighbours per node.
    nodes = _summarize_parts(points, "_layer").selectExpr(
        "*", "node AS id", "explode(array(_layer, _layer + 1)) AS meeting"
    )
    struct_template = "struct({0}node, {0}id, {0}box, {0}point, {0}size)"
    return (
        find_pairs_within_radius(nodes, 3 * radius, on=["meeting"])
        .filter("node < other.node AND meeting = greatest(_layer, other._layer)")
        .selectExpr(
            f"{struct_template.format('')} AS a",
            f"{struct_template.format('other.')} AS b",
        )
    )


def _boxes_within_distance(radius: float) -> str:
    return f"{sphere.min_box_distance('a.box', 'b.box')} <= {radius}D"


def _subdivide_pairs(pairs: DataFrame, endpoint: str, subcells: DataFrame) -> DataFrame:
    """Expand each pair into one row per subcell of the cell at ``endpoint``."""
    other_endpoint = "b" if endpoint == "a" else "a"
    return pairs.join(subcells, expr(f"{endpoint}.id = whole")).selectExpr(
        other_endpoint, f"struct(node, id, box, point, size) AS {endpoint}"
    )
