"""Connected components of the route network: weak, strong and per airline."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from routeloom.core.frames import explode_variants, union_all
from routeloom.core.joins import lookup_join
from routeloom.core.storage import Workspace
from routeloom.graph.links import (
    join_to_endpoints,
    both_ways,
    to_undirected_pairs,
    assign_group_ids,
    relabel,
)
from routeloom.operators.merging import distinct_airport_ids
from routeloom.schemas import ROUTE_ENDPOINT_COLUMNS


def _priority(node_col: str, seed: int) -> Column:
    """Hash nodes into a pseudorandom order without ties. Raw ids are the worst case on a sequentially numbered chain."""
    return xxhash64(lit(seed), node_col)


def connected_components(
    edges: DataFrame, workspace: Workspace, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Assign a component ``label`` to each ``node`` on an edge, treating each ``scope`` key as a separate graph.

    Uses Boruvka contraction. Each node points to its minimum-priority neighbour, and nodes whose pointers
    lead to the same root are merged. The graph shrinks by a constant factor per iteration, so even a long
    chain takes few iterations, and a star around a hub takes just one.
    """
    edges, edge_count = workspace.save_counted(edges.select(*scope, "source", "dest"))
    labels = edges.toDF(*scope, "node", "label")
    for seed in count():
        if not edge_count:
            return labels
        merges = _contract_nodes(edges, scope, seed, workspace)
        labels = relabel(labels, merges, scope) if seed else merges
        contracted, edge_count = workspace.save_counted(
            _contract_edges(edges, merges, scope)
        )
        workspace.discard(edges)
        edges = contracted


def _contract_nodes(
    edges: DataFrame, scope: tuple[str, ...], seed: int, workspace: Workspace
) -> DataFrame:
    min_neighbour = min_by("dest", _priority("dest", seed)).alias("next")
    pointers = workspace.save(
        both_ways(edges).groupBy(*scope, col("source").alias("node")).agg(min_neighbour)
    )
    # Pointer jumping: two joins cover four hops, because the second follows pointers doubled by the first.
    first_hop = pointers.toDF(*scope, "node", "at")
    doubled = lookup_join(
        first_hop,
        pointers.toDF(*scope, "at", "next"),
        [*scope, "at"],
        spread_by=["node"],
    )
    doubled = workspace.save(doubled.select(*scope, "node", "at", "next"))
    second_hop = doubled.select(*scope, "node", col("next").alias("via"))
    final_hops = lookup_join(
        second_hop,
        doubled.toDF(*scope, "via", "at", "next"),
        [*scope, "via"],
        spread_by=["node"],
    )
    # A pointer chain ends in a two-node cycle; use its minimum-priority node as the representative.
    label = when(_priority("at", seed) < _priority("next", seed), col("at")).otherwise(
        col("next")
    )
    merges = workspace.save(final_hops.select(*scope, "node", label.alias("label")))
    workspace.discard(pointers, doubled)
    return merges


def _contract_edges(
    edges: DataFrame, merges: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Replace endpoints with their labels, then drop self-loops and duplicate edges."""
    relabelled = join_to_endpoints(edges, merges, scope=scope).select(
        *scope, "source_label", "dest_label"
    )
    return (
        relabelled.toDF(*scope, "source", "dest")
        .filter(col("source") != col("dest"))
        .distinct()
    )


def _label_all_airports(airports: DataFrame, labels: DataFrame) -> DataFrame:
    """Label every airport, defaulting to its own id if it has no edges."""
    nodes = distinct_airport_ids(airports).toDF("node").join(labels, "node", "left")
    return nodes.withColumn("label", coalesce("label", "node"))


def weakly_connected_components(links: DataFrame, airports: DataFrame) -> DataFrame:
    """Assign each airport to its connected component, ignoring link direction."""
    workspace = Workspace(links.sparkSession, "components")
    members = workspace.save(
        _label_all_airports(airports, connected_components(links, workspace))
    )
    workspace.keep_only(members)
    return assign_group_ids(members, "component")


def airline_network_components(routes: DataFrame) -> DataFrame:
    """Return each airline's airport count, connected component count (``islands``) and largest component size."""
    workspace = Workspace(routes.sparkSession, "islands")
    endpoints = least(*ROUTE_ENDPOINT_COLUMNS).alias("source"), greatest(
        *ROUTE_ENDPOINT_COLUMNS
    ).alias("dest")
    members = connected_components(
        routes.select("airline", *endpoints).distinct(), workspace, scope=("airline",)
    )
    sizes_by_airline = members.groupBy("airline", "label").count().groupBy("airline")
    return sizes_by_airline.agg(
        F.sum("count").alias("airports"),
        F.count("*").alias("islands"),
        F.max("count").alias("largest_island"),
    )


def strongly_connected_components(links: DataFrame, airports: DataFrame) -> DataFrame:
    """Assign each airport to its strongly connected component (SCC) of mutually reachable airports.

    Most links are bidirectional, and contracting those leaves only the few one-way links to search for cycles.
    """
    workspace = Workspace(links.sparkSession, "strong-components")
    links = workspace.save(links.select("source", "dest"))
    bidirectional_labels = connected_components(
        to_undirected_pairs(links).filter(col("out") & col("back")), workspace
    )
    labels = workspace.save(_label_all_airports(airports, bidirectional_labels))

    # A node shares an SCC with any node that is both its ancestor and its descendant. Nodes whose
    # minimum-priority ancestor or descendant differ share no cycle, so the edges between them can be dropped.
    is_resolved = col("ancestor") == col("descendant")
    labels_match = col("source_relatives") == col("dest_relatives")
    edges, edge_count = workspace.save_counted(_contract_edges(links, labels))
    for seed in count():
        if not edge_count:
            break
        min_labels = _find_min_ancestor_and_descendant(edges, seed, workspace)
        labels = relabel(
            labels, min_labels.filter(is_resolved).select("node", "ancestor")
        )
        unresolved = min_labels.filter(~is_resolved).select(
            "node", struct("ancestor", "descendant").alias("relatives")
        )
        edges, edge_count = workspace.save_counted(
            join_to_endpoints(edges, unresolved)
            .filter(labels_match)
            .select("source", "dest")
        )
    members = workspace.save(labels)
    workspace.keep_only(members)
    return assign_group_ids(members, "group")


def _find_min_ancestor_and_descendant(
    edges: DataFrame, seed: int, workspace: Workspace
) -> DataFrame:
    """Find the minimum-priority ancestor and descendant of each ``node``, including the node itself.

    Labels (``mark``) propagate along the edges in both directions at once. Each node also sends its label directly
    to all nodes labelled with its id (pointer jumping), so a long cycle converges in few iterations.
    """
    arcs = edges.select(
        explode_variants(
            {"forward": lit(True), "sender": "source", "node": "dest"},
            {"forward": lit(False), "sender": "dest", "node": "source"},
        )
    )
    candidates = arcs.select(
        "forward",
        explode_variants(
            {"node": "node", "mark": "sender", "is_own": lit(False)},
            {"node": "node", "mark": "node", "is_own": lit(True)},
            {"node": "sender", "mark": "sender", "is_own": lit(True)},
        ),
    )
    min_label = min_by("mark", _priority("mark", seed))
    has_improved = (min_label != F.max(when(col("is_own"), col("mark")))).alias(
        "improved"
    )
    labels = None
    while True:
        previous = labels
        updated = candidates.groupBy("forward", "node").agg(
            min_label.alias("mark"), has_improved
        )
        labels, changed_count = workspace.save_measured(updated, count_if("improved"))
        workspace.discard(previous)
        if not changed_count:
            break
        arcs_with_shortcuts = arcs.unionByName(
            labels.select("forward", col("mark").alias("sender"), "node")
        )
        senders = labels.select("forward", col("node").alias("sender"), "mark")
        messages = lookup_join(
            arcs_with_shortcuts, senders, ["forward", "sender"], spread_by=["node"]
        )
        candidates = union_all([messages, labels.withColumn("is_own", lit(True))])
    return labels.groupBy("node").agg(
        F.max(when(col("forward"), col("mark"))).alias("ancestor"),
        F.max(when(~col("forward"), col("mark"))).alias("descendant"),
    )
