"""Community detection for regional markets: groups of airports far more densely linked than expected by chance.

Uses the Louvain method (Blondel et al., 2008) with synchronous node moves. Its objective, modularity,
discounts links to high-degree airports, so a hub does not collapse the network into one community.
"""

import math
from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    ceil,
    col,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from routeloom.core.frames import union_all
from routeloom.core.joins import RepeatedJoin, lookup_join
from routeloom.core.sizing import estimate_task_count
from routeloom.core.storage import Workspace
from routeloom.functions.aggregates import total
from routeloom.graph.links import (
    join_to_endpoints,
    assign_group_ids,
    partnerships,
    relabel,
)

_DEGREE_PER_SLICE = 100_000


def airport_communities(links: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Assign each linked airport to a community. The result is deterministic.

    Nodes move to their best community in sweeps, then each community is contracted into a single node. Both
    the sweeps and the contraction levels repeat until one improves modularity by less than ``min_gain``.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    workspace = Workspace(links.sparkSession, "communities")
    edges, total_degree = workspace.save_counted(
        partnerships(links).withColumn("weight", lit(1).cast("long"))
    )
    nodes, modularity = _init_singleton_communities(edges, total_degree, workspace)
    members = nodes.select("node", "label")
    seeds = count()
    gain = min_gain
    while total_degree and gain >= min_gain:
        assignments = _move_nodes(
            edges, nodes, total_degree, seeds, min_gain, workspace
        )
        by_community_pair = join_to_endpoints(edges, assignments).groupBy(
            "source_label", "dest_label"
        )
        edges = workspace.save(
            by_community_pair.sum("weight").toDF("source", "dest", "weight")
        )
        nodes, new_modularity = _init_singleton_communities(
            edges, total_degree, workspace
        )
        gain = new_modularity - modularity
        modularity = new_modularity
        if gain > 0:
            members = relabel(members, assignments)
    members = workspace.save(members)
    workspace.keep_only(members)
    return assign_group_ids(members, "community")


def _init_singleton_communities(
    edges: DataFrame, ends: int, workspace: Workspace
) -> tuple[DataFrame, float]:
    """Return each ``node`` with its ``degree`` and its own id as ``label``, plus the resulting modularity."""
    internal_weight = total(when(col("source") == col("dest"), col("weight"))).alias(
        "inner"
    )
    nodes = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree"), internal_weight
    )
    modularity_term = col("inner") / ends - F.pow(col("degree") / ends, 2)
    nodes, modularity = workspace.save_measured(
        nodes.withColumn("label", col("node")), _exact_sum(modularity_term)
    )
    return nodes.drop("inner"), modularity


def _exact_sum(term: Column) -> Column:
    """Sum as exact decimals so that row order cannot affect modularity comparisons."""
    return total(term.cast("decimal(18, 17)")).cast("double")


def _move_nodes(
    edges: DataFrame,
    nodes: DataFrame,
    ends: int,
    seeds: Iterator[int],
    min_gain: float,
    workspace: Workspace,
) -> DataFrame:
    """Run local-moving sweeps until one gains less than ``min_gain``, and return the best ``label`` per ``node``.

    Each sweep measures the modularity of its input assignment. The first sweep's gain is not checked: all nodes
    move simultaneously into communities whose members are also leaving, so the gain only appears in the second.
    """
    degrees = nodes.select(col("node").alias("dest"), "degree")
    non_loop_edges = edges.filter(col("source") != col("dest"))
    non_loop_edges = workspace.save(
        lookup_join(non_loop_edges, degrees, "dest", spread_by=["source"])
    )
    best_assignments = nodes
    best_modularity = -math.inf
    with RepeatedJoin(non_loop_edges, "source") as outgoing:
        for sweep, seed in enumerate(seeds):
            # After the first sweep, deactivate a quarter of the nodes each time to break oscillations.
            is_active = (
                pmod(xxhash64(lit(seed), "node"), lit(4)) > 0 if sweep else lit(True)
            )
            assignments = _best_labels(
                _options(outgoing, nodes, estimate_task_count(non_loop_edges)),
                ends,
                is_active,
            )
            updated_nodes, modularity = workspace.save_measured(
                assignments, _exact_sum(col("quality"))
            )
            gain = modularity - best_modularity
            if sweep and gain > 0:
                workspace.discard(best_assignments)
                best_assignments, best_modularity = nodes, modularity
            if gain < min_gain:
                break
            nodes = updated_nodes
    workspace.discard(non_loop_edges, updated_nodes)
    return best_assignments.select("node", "label")


def _options(
    outgoing: RepeatedJoin, nodes: DataFrame, num_partitions: int
) -> DataFrame:
    """List each node's candidate communities (its own and its neighbours') with its edge ``weight`` into each.

    A node's candidates land in one partition, or are salted across several for a hub, so only the best candidate
    per partition is shuffled again.
    """
    communities = nodes.groupBy("label").agg(
        F.sum("degree").alias("volume"), (F.count("*") == 1).alias("lone")
    )
    members = lookup_join(
        nodes.drop("quality"), communities, "label", spread_by=["node"]
    )
    senders = members.drop("degree").withColumnRenamed("node", "source")
    messages = outgoing.join(senders, sized_like=nodes).withColumnRenamed(
        "dest", "node"
    )
    num_salts = ceil(col("degree") / _DEGREE_PER_SLICE)
    options = union_all([members, messages]).withColumn(
        "slice", pmod(F.hash("label"), num_salts)
    )
    options = options.repartition(num_partitions, "node", "slice").groupBy(
        *members.columns, "slice"
    )
    return options.agg(
        total("weight").alias("weight"), bool_or(isnull("weight")).alias("is_own")
    )


def _best_labels(options: DataFrame, ends: int, awake: Column) -> DataFrame:
    """Move each active node to its best candidate. ``quality`` is its modularity contribution before the move."""
    is_own = col("is_own")
    is_singleton = col("lone")
    volume_without_node = col("volume") - when(is_own, col("degree")).otherwise(0)
    gain = col("weight") - volume_without_node / ends * col("degree")
    candidate = struct(
        gain.alias("gain"), bitwise_not("label").alias("order"), "label", "lone"
    )
    modularity_term = (col("weight") - col("volume") / ends * col("degree")) / ends
    by_node = options.filter(is_own | awake).groupBy("node", "degree")
    best_candidates = by_node.agg(
        F.max(candidate).alias("best"),
        F.max(when(is_own & is_singleton, col("label"))).alias("lone_label"),
        F.max(when(is_own, modularity_term)).alias("quality"),
    )
    # Two singletons would swap labels indefinitely, so only the one with the larger label moves.
    label = when(col("best.lone"), least("best.label", "lone_label")).otherwise(
        col("best.label")
    )
    return best_candidates.select("node", "degree", label.alias("label"), "quality")
