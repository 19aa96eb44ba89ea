"""Shortest paths and connected components over an edge list ``(source, target)``.

Both take a number of iterations that is logarithmic in the longest path length. Each iteration
is materialized to shared storage, so lineage stays short and a lost executor costs at most one
iteration. A node's full adjacency list is never collected in one place.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from gatehouse.operators.joins import (
    balanced_join,
    grid_join,
    pack_join_keys,
    get_max_pairs_per_task,
)
from gatehouse.plans.workspace import cached, materialize
from gatehouse.sources.local import collect

# Per-iteration budget of candidate paths for each path already known.
_CANDIDATES_PER_PATH = 8


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``(source, target, hops)`` for every reachable pair of distinct nodes.

    Once every path of up to ``depth`` hops is known, each longer one is a path of exactly
    ``depth`` hops followed by a known path. One join can thus double the depth.
    """
    unique_edges = (
        edges.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )
    new_paths = known_paths = materialize(unique_edges.withColumn("hops", lit(1)))
    depth = 1
    while True:
        frontier = new_paths.filter(col("hops") == depth).select(
            "source", col("target").alias("via")
        )
        extensions = known_paths.withColumnRenamed("source", "via")
        with cached(_count_paths_per_node(frontier, extensions)) as path_counts:
            hop_increment, candidate_count = _choose_hop_increment(path_counts, depth)
            if candidate_count == 0:
                return known_paths
            within_increment = col("hops") <= hop_increment
            if candidate_count > get_max_pairs_per_task(edges.sparkSession):
                sizes = _compute_join_sizes(path_counts.filter(within_increment))
                candidate_paths = grid_join(
                    frontier, extensions.filter(within_increment), "via", sizes=sizes
                )
            else:
                candidate_paths = balanced_join(
                    frontier, extensions.filter(within_increment), "via"
                )
        extended_paths = (
            candidate_paths.filter(col("source") != col("target"))
            .groupBy("source", "target")
            .agg((F.min("hops") + depth).alias("hops"))
        )
        new_paths = materialize(
            extended_paths.join(known_paths, ["source", "target"], "left_anti")
        )
        known_paths = known_paths.unionByName(new_paths)
        depth += hop_increment


def _count_paths_per_node(frontier: DataFrame, extensions: DataFrame) -> DataFrame:
    """Count each intermediate node's incoming paths, and its outgoing paths by ``hops``."""
    incoming = frontier.groupBy("via").agg(count("*").cast("double").alias("arriving"))
    outgoing = extensions.groupBy("via", "hops").agg(count("*").alias("leaving"))
    return outgoing.join(incoming, "via", "left")


def _compute_join_sizes(path_counts: DataFrame) -> DataFrame:
    return path_counts.groupBy(pack_join_keys(["via"])).agg(
        F.max("arriving").alias("left_rows"), F.sum("leaving").alias("right_rows")
    )


def _choose_hop_increment(path_counts: DataFrame, depth: int) -> tuple[int, float]:
    """Return the next iteration's hop increment and the resulting number of candidate paths.

    Near a high-degree node, doubling would find the same pairs through many intermediate nodes.
    The join size is therefore computed from counts first, and the increment reduced to fit the
    candidate budget.
    """
    counts_by_hops = path_counts.groupBy("hops").agg(
        F.sum("leaving").alias("paths"),
        coalesce(F.sum(col("leaving") * col("arriving")), lit(0)).alias("candidates"),
    )
    hop_stats = sorted(collect(counts_by_hops, max_rows=depth))
    budget = _CANDIDATES_PER_PATH * sum(row.paths for row in hop_stats)
    cumulative_costs = list(accumulate(row.candidates for row in hop_stats)) or [0]
    hop_increment = max(1, sum(cost <= budget for cost in cumulative_costs))
    return hop_increment, cumulative_costs[hop_increment - 1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node with an edge to another node.

    The root is the smallest node in the component. This uses the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    Links always point from a node to a smaller one, and their number never grows.
    """
    links = materialize(
        edges.filter(col("source") != col("target"))
        .select(
            greatest("source", "target").alias("node"),
            least("source", "target").alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.union(links.select("root").distinct().select("root", "root"))


def _min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link from its root to that root's own smallest root, if it has one."""
    joined = balanced_join(links, _min_roots(links), {"root": "node"}, "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's link to its smallest root, and link its other roots to that root."""
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = balanced_join(links, _min_roots(links), "node")
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one link."""
    endpoints = links.select(
        posexplode(array("root", "node")).alias("has_root", "name")
    )
    degrees = endpoints.groupBy("name").agg(
        F.max("has_root").alias("has_root"), count("*").alias("uses")
    )
    return degrees.filter((col("has_root") == 1) & (col("uses") > 1)).isEmpty()
