"""Graph algorithms implemented as iterative joins on a table of distinct ``parent`` to ``child`` edges.

Each algorithm runs to convergence with no depth limit and materializes its state between passes.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.rows import null_to_zero, explode_records
from barforge.operators.skew import with_group_aggregates
from barforge.runtime import materialize, materialize_with_count

# Materializing a pass costs more than traversing an edge, so each pass covers several hops.
HOPS_PER_PASS = 5


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its in-degree (``parents``) and out-degree (``children``)."""
    endpoints = [
        {"node": F.col("parent"), "incoming": False},
        {"node": F.col("child"), "incoming": True},
    ]
    return (
        edges.select(explode_records(endpoints))
        .groupBy("node")
        .agg(
            F.count_if("incoming").alias("parents"),
            F.count_if(~F.col("incoming")).alias("children"),
        )
    )


def compute_shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``origin``, with the shortest path length in ``hops``."""
    frontier = origins.select("origin", F.col("origin").alias("node"))
    visited = frontier.withColumn("hops", F.lit(0)).filter("false")
    for depth in count(0, HOPS_PER_PASS):
        is_frontier = F.col("hops") == depth + HOPS_PER_PASS
        discovered = (
            _expand_frontier(frontier, edges, depth)
            .groupBy("origin", "node")
            .agg(F.min("hops").alias("hops"))
        )
        discovered, frontier_size = materialize_with_count(
            discovered.join(visited, ["origin", "node"], "left_anti"), is_frontier
        )
        visited = visited.unionByName(discovered)
        frontier = discovered.filter(is_frontier).drop("hops")
        if not frontier_size:
            return visited


def compute_topological_levels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its degrees and ``wave``, the length of the longest path ending at it.

    The set of nodes at which a walk of k edges can end shrinks as k grows, and a node's wave is the largest k for
    which it is in the set. Nodes that remain at convergence are in or downstream of a cycle and get a null wave.
    """
    nodes, frontier_size = materialize_with_count(compute_degrees(edges))
    frontier, pass_results = nodes.select("node"), []
    for depth in count(0, HOPS_PER_PASS):
        max_depth = depth + HOPS_PER_PASS
        previous_size = frontier_size
        discovered = (
            _expand_frontier(frontier, edges, depth)
            .groupBy("node")
            .agg(F.max("hops").alias("hops"))
        )
        discovered, frontier_size = materialize_with_count(
            discovered, F.col("hops") == max_depth
        )
        pass_results.append(discovered)
        frontier = discovered.filter(F.col("hops") == max_depth).drop("hops")
        if frontier_size in (0, previous_size):
            break
    levels = (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy("node")
        .agg(F.max("hops").alias("wave"))
    )
    return nodes.join(levels, "node", "left").withColumn(
        "wave", F.nullif(null_to_zero("wave"), F.lit(max_depth))
    )


def _expand_frontier(frontier: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """Return the union of the frontiers after each of the next ``HOPS_PER_PASS`` hops, preserving other columns."""
    layers = []
    for hops in range(depth + 1, depth + HOPS_PER_PASS + 1):
        outgoing_edges = frontier.join(
            edges.withColumnRenamed("parent", "node"), "node"
        )
        frontier = (
            outgoing_edges.drop("node").withColumnRenamed("child", "node").distinct()
        )
        layers.append(frontier.withColumn("hops", F.lit(hops)))
    return reduce(DataFrame.unionByName, layers)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves have no row.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). It needs a logarithmic number of passes in practice and never adds edges.
    """
    node, root = F.col("node"), F.col("root")
    links = edges.select(
        F.greatest("parent", "child").alias("node"),
        F.least("parent", "child").alias("root"),
    )
    links = materialize(links.filter(node != root).distinct())
    while not _is_star_forest(links):
        min_neighbors = materialize(
            links.groupBy(node.alias("root")).agg(F.min(root).alias("above"))
        )
        links = links.join(min_neighbors, "root", "left").select(
            node, F.coalesce("above", root).alias("root")
        )
        small_star_links = with_group_aggregates(
            links, ["node"], F.min(root).alias("smallest")
        ).select(
            F.when(root == F.col("smallest"), node).otherwise(root).alias("node"),
            F.col("smallest").alias("root"),
        )
        links = materialize(small_star_links.distinct())
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node links to at most one root and that no root links to another node."""
    degrees = compute_degrees(
        links.select(F.col("root").alias("parent"), F.col("node").alias("child"))
    )
    return degrees.filter(
        F.col("parents") + F.least("children", F.lit(1)) > 1
    ).isEmpty()
