"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.frames import ScratchDir
from reelmood.llm.skew import get_hot_key_salts, salted_join


def find_connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same orderable type. Each step is a min aggregation and
    a join, so adjacency lists are never collected. A path of n nodes takes about log n steps.
    """
    node_cols = edges.columns
    edges = edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges = scratch.store(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(scratch.store(_large_star(edges))))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own smallest root, if it has one."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    hot_key_salts = get_hot_key_salts(edges.groupBy("root").count(), ["root"])
    joined = salted_join(edges, min_roots, ["root"], hot_key_salts, ["node"], "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest root and link its other roots to that root."""
    joined = edges.join(_min_root_per_node(edges), "node")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    roles = edges.selectExpr(
        "stack(2, node, 1, false, root, 0, true) AS (node, roots, is_root)"
    )
    totals = roles.groupBy("node").agg(
        F.expr("sum(roots) + int(max(is_root)) AS roles")
    )
    return totals.filter("roles > 1").count() == 0
