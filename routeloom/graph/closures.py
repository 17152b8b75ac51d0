"""Articulation point analysis: what closing each airport would disconnect (based on Tarjan and Vishkin, 1985).

Build a BFS spanning tree of each component and identify each tree edge by its child node. Two tree edges are in
the same block (biconnected component) if they share a cycle, which is determined from the non-tree edges.
Removing an airport leaves one connected component for each block among its incident edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    posexplode,
    shiftright,
    struct,
    try_element_at,
)

from routeloom.core.frames import union_all
from routeloom.core.joins import RepeatedJoin, lookup_join
from routeloom.core.storage import Workspace
from routeloom.functions.aggregates import total
from routeloom.graph.components import connected_components
from routeloom.graph.links import join_to_endpoints, both_ways, to_undirected_pairs
from routeloom.graph.paths import breadth_first


def airport_closure_impact(links: DataFrame) -> DataFrame:
    """Compute exactly how removing each linked airport splits its component, ignoring link direction.

    ``pieces`` counts the resulting components, ``stranded_airports`` the airports outside the largest one, and
    ``broken_pairs`` the airport pairs that become disconnected.
    """
    workspace = Workspace(links.sparkSession, "closures")
    pairs = workspace.save(to_undirected_pairs(links).select("source", "dest"))
    root_paths = _compute_root_paths(pairs, workspace)
    blocks = connected_components(
        _find_cycle_edge_pairs(pairs, root_paths, workspace), workspace
    )

    path = col("lineage")
    subtree_sizes = (
        root_paths.select(explode(path).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("size"))
    )
    tree = root_paths.select(
        "node", path[0].alias("root"), try_element_at(path, lit(-2)).alias("parent")
    )
    tree = (
        tree.join(subtree_sizes, "node")
        .join(blocks, "node", "left")
        .withColumn("label", coalesce("label", "node"))
    )
    tree = workspace.save(tree)
    workspace.keep_only(tree)
    return _compute_closure_impact(tree)


def _compute_root_paths(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``node`` with its ``lineage``: the BFS tree path from its component's highest-degree airport."""
    edges = both_ways(pairs)
    degrees = edges.groupBy(col("source").alias("node")).count()
    components = (
        connected_components(pairs, workspace).join(degrees, "node").groupBy("label")
    )
    roots = components.agg(
        max_by("node", struct("count", "node")).alias("origin")
    ).drop("label")
    with RepeatedJoin(edges, "source") as outgoing:
        layers = breadth_first(outgoing, roots, workspace)

    # Pointer jumping: each iteration prepends the path of the furthest known ancestor, doubling the length covered.
    paths = workspace.save(
        workspace.together(*layers).select(
            "node", "previous", array("node").alias("lineage")
        )
    )
    for _ in range((len(layers) - 1).bit_length()):
        ancestor_paths = paths.toDF("previous", "further", "above")
        joined = lookup_join(
            paths, ancestor_paths, "previous", "left", spread_by=["node"]
        )
        extended = joined.select(
            "node", "further", concat(coalesce("above", array()), "lineage")
        )
        paths = workspace.save(extended.toDF(*paths.columns))
    workspace.keep_only(pairs, paths)
    return paths.drop("previous")


def _find_cycle_edge_pairs(
    pairs: DataFrame, root_paths: DataFrame, workspace: Workspace
) -> DataFrame:
    """Find enough pairs of tree edges on a common cycle to connect each biconnected component.

    A non-tree edge forms a cycle with the tree paths from its endpoints up to their lowest common ancestor
    (``fork``). For each node, only the edge with the shallowest such ancestor needs to be traced up the tree.
    """
    source_path = col("source_lineage")
    dest_path = col("dest_lineage")
    with_lca = join_to_endpoints(pairs, root_paths).withColumn(
        "fork", F.size(array_intersect(source_path, dest_path))
    )
    cross_edges = with_lca.filter(
        col("fork") < least(F.size(source_path), F.size(dest_path))
    ).select("source", "dest", "fork")
    cross_edges = workspace.save(cross_edges)
    min_lca_depths = (
        both_ways(cross_edges)
        .groupBy(col("source").alias("node"))
        .agg(F.min("fork").alias("fork"))
    )
    path_nodes = min_lca_depths.join(root_paths, "node").select(
        "*", posexplode("lineage").alias("depth", "source")
    )
    parent_pairs = path_nodes.filter(col("depth") > col("fork")).select(
        "source", get("lineage", col("depth") - 1)
    )
    return cross_edges.drop("fork").union(parent_pairs.distinct())


def _compute_closure_impact(tree: DataFrame) -> DataFrame:
    """Compute closure metrics by grouping each airport's child subtrees by biconnected component.

    Subtrees in the same block as the airport's parent edge stay connected to the rest of the tree.
    """
    by_block = tree.filter(isnotnull("parent")).groupBy(
        col("parent").alias("node"), "label"
    )
    detached = by_block.agg(F.sum("size").alias("piece")).join(
        tree, ["node", "label"], "left_anti"
    )
    remaining_counts = tree.filter(isnull("parent")).select(
        "root", (col("size") - 1).alias("others")
    )
    airports = lookup_join(
        tree.select("node", "root"), remaining_counts, "root", spread_by=["node"]
    )

    size = col("piece")
    remaining_count = F.max("others")
    root_side_size = remaining_count - total(size)
    # Count pairs across detached components, plus pairs between a detached component and the root side.
    broken_pairs = (
        shiftright(total(size) * total(size) - total(size * size), 1)
        + total(size) * root_side_size
    )
    return (
        union_all([airports, detached])
        .groupBy(col("node").alias("airport_id"))
        .agg(
            (count(size) + (root_side_size > 0).cast("long")).alias("pieces"),
            (remaining_count - greatest(F.max(size), root_side_size)).alias(
                "stranded_airports"
            ),
            broken_pairs.alias("broken_pairs"),
        )
    )
