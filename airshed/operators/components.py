"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.runtime import settings
from airshed.runtime.scratch import ScratchDir


def find_connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a ``component``, the id of a member node.

    Node ids are strings; nodes with only a self-loop are omitted. Each iteration contracts every
    node into its lowest-ranked neighbour, until no edges remain. The first iteration ranks by id,
    which resolves cliques and stars centred on their smallest node. Later iterations rank by a
    reseeded hash. That shrinks any graph by a constant fraction, so even a long chain needs only
    O(log n) iterations, and the cost of a high-degree node is bounded by its edge count.
    """
    spark, contractions = edges.sparkSession, []
    edges, metrics = scratch.measure(_normalize_edges(edges), size="count(*)")
    while edge_count := metrics["size"]:
        # The graph shrinks quickly, so coalesce to avoid writing many small files.
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            edge_count // settings.get_task_rows(spark),
        )
        contractions.append(
            scratch.keep(
                _choose_leaders(edges, seed=len(contractions)).coalesce(num_partitions)
            )
        )
        contracted_edges = _normalize_edges(
            _relabel_edges(edges, contractions[-1])
        ).coalesce(num_partitions)
        edges, metrics = scratch.measure(contracted_edges, size="count(*)")

    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for leaders in reversed(contractions):
        labels = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = labels.selectExpr("node", "coalesce(component, leader) AS component")
    return scratch.keep(labels) if contractions else labels


def with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``; an isolated node is its own component."""
    return df.join(labels, "node", "left").withColumn(
        "component", expr("coalesce(component, node)")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    rank_expr = f"xxhash64({seed}, {{}})".format if seed else str
    lower_endpoint = f"if({rank_expr('a')} < {rank_expr('b')}, a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{lower_endpoint} AS leader"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(leader, {rank_expr('leader')}) AS leader")
    )


def _relabel_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in ("ab", "ba"):
        edges = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        edges = edges.selectExpr(f"leader AS {endpoint}", other_endpoint)
    return edges
