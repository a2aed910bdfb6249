"""Spatial proximity joins, implemented as equi-joins on grid cells.

All inputs must have a ``point`` column built by ``functions.sphere.point``, and are read several
times.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions import sphere
from airshed.operators.joins import join_group_summary
from airshed.runtime import settings

# Wider cells mean fewer lookups per point but more candidates per lookup.
_CELL_SIDE_TO_RADIUS_RATIO = 2


def _explode_nearby_cells(df: DataFrame, radius: str, cell_size: str) -> DataFrame:
    """Replicate each row for every grid ``cell`` within ``radius`` of its point."""
    columns = df.columns
    for axis in sphere.AXES:
        first, last = (
            f"floor((point.{axis} {sign} {radius}) / {cell_size})" for sign in "-+"
        )
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS _{axis}")
    return df.selectExpr(*columns, "array(_x, _y, _z) AS cell")


def find_pairs_within_radius(
    df: DataFrame, radius: float, on: Sequence[str] = ()
) -> DataFrame:
    """Pair each row with itself and every ``other`` row within ``radius`` that matches on ``on``.

    ``radius`` is a chord distance. The result should be filtered or aggregated in the tasks that
    produce it. Rows in dense cells are salted into blocks to spread their comparisons across many
    tasks.
    """
    spark = df.sparkSession
    cell_size = f"{radius * _CELL_SIDE_TO_RADIUS_RATIO}D"
    join_keys = [*on, "cell"]
    query_df = _explode_nearby_cells(df, f"{radius}D", cell_size)
    indexed_df = df.selectExpr(
        *on, f"{sphere.grid_cell('point', cell_size)} AS cell", "struct(*) AS other"
    )
    num_partitions = settings.get_shuffle_partitions(spark)
    num_blocks_expr = f"least(ceil(pow(count(*), 2) / {settings.get_task_rows(spark)}), {num_partitions})"
    dense_cells = (
        indexed_df.groupBy(*join_keys)
        .agg(expr(f"{num_blocks_expr} AS blocks"))
        .filter("blocks > 1")
    )
    indexed_df = join_group_summary(
        indexed_df, dense_cells, join_keys, "left"
    ).selectExpr(
        "* EXCEPT (blocks)", "pmod(xxhash64(other), coalesce(blocks, 1)) AS block"
    )
    query_df = join_group_summary(query_df, dense_cells, join_keys, "left").selectExpr(
        "* EXCEPT (blocks)", "explode(sequence(0, coalesce(blocks, 1) - 1)) AS block"
    )
    join_keys.append("block")
    # Set the partition count explicitly: these partitions are small but can be compute-heavy.
    return (
        query_df.repartition(num_partitions, *join_keys)
        .join(indexed_df.hint("merge"), join_keys)
        .filter(f"{sphere.chord_distance('point', 'other.point')} <= {radius}D")
        .selectExpr(*df.columns, "other")
    )


def nearest(df: DataFrame, key: str, k: int, max_distance_m: int) -> DataFrame:
    """Find each row's ``k`` nearest neighbours within ``max_distance_m`` by great-circle distance.

    Returns ``key``, a 1-based rank (``place``), the ``neighbour`` key and ``distance_m`` in whole
    metres; ties go to the lower key. The search radius adapts to each point, so the cost stays
    near linear even when many rows are close together or share the same coordinates.
    """
    num_candidates = k + 1  # A point's candidates may include the row itself.
    # Among rows at the same point, only those with the lowest keys can be nearest neighbours.
    keyed_df = df.selectExpr(f"{key} AS neighbour", "point")
    candidates = _first(keyed_df, "point", "neighbour", num_candidates).drop("place")
    # Cell sizes are 1 m, 2 m, 4 m and so on; each point uses the smallest that covers its radius.
    cell_sizes = [
        2**level for level in range(math.ceil(math.log2(max_distance_m + 1)) + 1)
    ]
    query_df = _compute_search_radius(
        candidates, cell_sizes, num_candidates, max_distance_m
    ).selectExpr("*", "int(pow(2, ceil(log2(reach)))) AS side")
    indexed_df = _explode_grid_levels(candidates, cell_sizes).withColumnRenamed(
        "point", "other"
    )
    matches_df = (
        _explode_nearby_cells(query_df, "reach", "side")
        .join(indexed_df, ["side", "cell"])
        .filter(f"{sphere.chord_distance('point', 'other')} <= reach")
        .selectExpr(
            "point",
            "neighbour",
            f"floor({sphere.great_circle_distance('point', 'other')} + 0.5D) AS distance_m",
        )
        .filter(f"distance_m <= {max_distance_m}")
    )
    top_matches_df = _first(
        matches_df, "point", "distance_m, neighbour", num_candidates
    ).drop("place")
    neighbours_df = join_group_summary(df, top_matches_df, ["point"]).filter(
        f"neighbour != {key}"
    )
    ranked_df = _first(neighbours_df, key, "distance_m, neighbour", k)
    return ranked_df.select(key, "place", "neighbour", "distance_m")


def _explode_grid_levels(df: DataFrame, cell_sizes: Sequence[int]) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(array({', '.join(map(str, cell_sizes))})) AS side"
    ).selectExpr("*", f"{sphere.grid_cell('point', 'side')} AS cell")


def _compute_search_radius(
    candidates: DataFrame,
    cell_sizes: Sequence[int],
    num_candidates: int,
    max_distance_m: int,
) -> DataFrame:
    """Compute a radius (``reach``) per distinct point that covers its nearest ``num_candidates``.

    Any cell containing the point and at least that many candidates gives an upper bound, capped at
    ``max_distance_m``. An extra metre covers candidates that tie after rounding to whole metres.
    """
    indexed_df = _explode_grid_levels(candidates, cell_sizes)
    eligible_cells = (
        indexed_df.groupBy("side", "cell")
        .agg(expr("count(*) AS size"), expr(f"{sphere.bounding_box('point')} AS box"))
        .filter(f"size >= {num_candidates}")
    )
    radius_expr = f"least(min({sphere.max_distance_in_box('point', 'box')}), {max_distance_m}) + 1"
    return (
        join_group_summary(indexed_df, eligible_cells, ["side", "cell"], "left")
        .groupBy("point")
        .agg(expr(f"{radius_expr} AS reach"))
    )


def _first(df: DataFrame, partition_by: str, order_by: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows per group with their rank (``place``).

    Spark also applies the limit before the shuffle.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place"
    )
    return df.selectExpr("*", rank_expr).filter(f"place <= {limit}")
