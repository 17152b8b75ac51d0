"""Airport centrality metrics: PageRank, k-core number and multi-hop reachability."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
)

from routeloom.core.frames import union_all
from routeloom.core.joins import RepeatedJoin, lookup_join
from routeloom.core.sizing import with_join_hint
from routeloom.core.storage import Workspace
from routeloom.graph.blocks import Block, BlockGraph
from routeloom.graph.links import both_ways, to_undirected_pairs, distinct_nodes

_PAGERANK_CHECKPOINT_INTERVAL = 6
_CORE_CHECKPOINT_INTERVAL = 3
# While more than this fraction of estimates decrease, finding the affected nodes costs more than a full recompute.
_ACTIVE_FRACTION_THRESHOLD = 0.02


def airport_pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank ``score`` of each linked airport, weighting links by ``routes``.

    Iteration stops when the remaining relative error of every score, extrapolated from the latest change, is
    below a quarter of ``tolerance``. Dangling nodes need no special handling: their rank would follow the same
    teleport distribution as all other nodes, which only rescales the scores.
    """
    workspace = Workspace(links.sparkSession, "pagerank")
    links = workspace.save(links)
    step = partial(_pagerank_step, damping)
    decay = damping**_PAGERANK_CHECKPOINT_INTERVAL
    error = np.inf
    with BlockGraph(links, weight="routes") as graph:
        state = workspace.save(graph.step(_init_pagerank, {}, ["shares", "scores"]))
        while error > tolerance / 4:
            messages = state
            for _ in range(_PAGERANK_CHECKPOINT_INTERVAL - 1):
                messages = graph.step(step, {"shares": messages}, ["shares"])
            state = workspace.save(
                graph.step(
                    step, {"shares": messages, "scores": state}, ["shares", "scores"]
                )
            )
            score_table = graph.table(
                _pagerank_table,
                {"scores": state},
                "airport_id long, score double, change double",
            )
            scores, max_change = workspace.save_measured(score_table, F.max("change"))
            workspace.keep_only(state, scores)
            error = (max_change or 0) * decay / (1 - decay)
    workspace.keep_only(scores)
    (total_score,) = scores.agg(F.sum("score")).first()
    return scores.select("airport_id", (col("score") / total_score).alias("score"))


def _init_pagerank(block: Block) -> None:
    _save_and_send_scores(block, np.ones(len(block.nodes)))


def _pagerank_step(damping: float, block: Block) -> None:
    scores = np.full(len(block.nodes), 1.0 - damping)
    for lane, messages in block.lanes("shares").items():
        node_indices, _, contributions = block.deliver(lane, messages, "share")
        scores += damping * block.totals(node_indices, contributions)
    _save_and_send_scores(block, scores)


def _save_and_send_scores(block: Block, scores: np.ndarray) -> None:
    """Save the scores and their relative change since the last save, then send contributions per outgoing route."""
    block.keep(
        "scores",
        score=scores,
        change=np.abs(block.read("scores").get("score", scores) / scores - 1),
    )
    senders = np.flatnonzero(block.outgoing_weights)
    block.send(
        "shares", 0, senders, share=scores[senders] / block.outgoing_weights[senders]
    )


def _pagerank_table(block: Block) -> pa.Table:
    return pa.table({"airport_id": block.nodes, **block.read("scores")})


def airport_core_numbers(links: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each airport's degree (``partners``) and core number, the largest k for which it is in a k-core.

    Each estimate starts at the degree and is lowered to the h-index of the neighbours' estimates until
    convergence (Lu, Zhou, Zhang and Stanley, 2016). Once few estimates are still changing, only airports affected
    by a neighbour's decrease are recomputed, so a long chain does not cost a full scan of the links per iteration.
    """
    workspace = Workspace(links.sparkSession, "cores")
    pairs = workspace.save(to_undirected_pairs(links).select("source", "dest"))
    edges = both_ways(pairs)
    has_decreased = col("core") < col("before")
    degrees, node_count = workspace.save_counted(
        edges.groupBy("source").agg(count("*").alias("core"))
    )
    cores, changed_count = degrees, node_count
    with BlockGraph(pairs) as graph:
        initial_estimates = graph.step(
            partial(_send_core_estimates, np.iinfo(np.int32).max), {}, ["estimates"]
        )
        state = workspace.save(
            graph.step(
                _core_step, {"estimates": initial_estimates}, ["estimates", "cores"]
            )
        )
        while changed_count > _ACTIVE_FRACTION_THRESHOLD * node_count:
            messages = state
            for _ in range(_CORE_CHECKPOINT_INTERVAL - 1):
                messages = graph.step(
                    _core_step, {"estimates": messages}, ["estimates"]
                )
            state = workspace.save(
                graph.step(
                    _core_step,
                    {"estimates": messages, "cores": state},
                    ["estimates", "cores"],
                )
            )
            core_table = graph.table(
                _core_table, {"cores": state}, "source long, core long, before long"
            )
            cores, changed_count = workspace.save_measured(
                core_table, count_if(has_decreased)
            )
            workspace.keep_only(pairs, degrees, cores, state)
    with RepeatedJoin(edges, "source") as outgoing:
        while changed_count:
            current = cores.select("source", "core")
            updates = _recompute_affected_cores(
                outgoing, cores.filter(has_decreased), current, edges, node_count
            )
            merged = (
                current.union(updates)
                .groupBy("source")
                .agg(F.min("core"), F.max("core"))
            )
            cores, changed_count = workspace.save_measured(
                merged.toDF("source", "core", "before"), count_if(has_decreased)
            )
            workspace.keep_only(pairs, degrees, cores)
    workspace.keep_only(degrees, cores)
    core_numbers = cores.select("source", "core").toDF("airport_id", "core_number")
    return _merge_airport_metrics(
        airports, degrees.toDF("airport_id", "partners"), core_numbers
    )


def _send_core_estimates(cores: np.ndarray | int, block: Block) -> None:
    for lane in 0, 1:
        block.send(
            "estimates",
            lane,
            np.arange(len(block.nodes)),
            cores,
            partners=np.ones(len(block.nodes)),
        )


def _core_step(block: Block) -> None:
    """Lower each estimate to the h-index of its neighbours' estimates and save it with the last saved value."""
    received = (
        block.deliver(lane, messages, "partners")
        for lane, messages in block.lanes("estimates").items()
    )
    node_indices, estimates, counts = map(np.concatenate, zip(*received))
    degrees = block.totals(node_indices, counts).astype(np.int64)
    # Each airport has a contiguous range of histogram bins, one for every k from its degree down to 1.
    end_offsets = np.cumsum(degrees)
    bin_nodes = np.repeat(np.arange(len(degrees)), degrees)
    histogram = np.bincount(
        end_offsets[node_indices] - np.minimum(estimates, degrees[node_indices]),
        counts,
        len(bin_nodes),
    )
    at_least_k = np.cumsum(histogram) - (end_offsets - degrees)[bin_nodes]
    k = end_offsets[bin_nodes] - np.arange(len(bin_nodes))
    cores = block.totals(bin_nodes, at_least_k >= k).astype(np.int64)
    block.keep("cores", core=cores, before=block.read("cores").get("core", cores))
    _send_core_estimates(cores, block)


def _core_table(block: Block) -> pa.Table:
    return pa.table({"source": block.nodes, **block.read("cores")})


def _h_index(estimates: DataFrame, airport_col: str) -> DataFrame:
    """Compute each airport's h-index: the largest k such that k of its rows have a ``core`` of at least k.

    Rows are pre-aggregated by estimate, so a hub's window partition holds one row per distinct estimate.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy(airport_col).orderBy(desc("core"))
    )
    candidates = (
        estimates.groupBy(airport_col, "core")
        .count()
        .select(airport_col, least("core", cumulative_count).alias("core"))
    )
    return candidates.groupBy(airport_col).max("core").toDF("source", "core")


def _recompute_affected_cores(
    outgoing: RepeatedJoin,
    changed: DataFrame,
    cores: DataFrame,
    edges: DataFrame,
    node_count: int,
) -> DataFrame:
    """Recompute estimates for airports with a neighbour whose estimate has just dropped below their own."""
    decreases = (
        outgoing.join(changed, rows=node_count)
        .groupBy("dest")
        .agg(F.min("core"), F.max("before"))
    )
    affected = decreases.toDF("source", "to", "from").join(
        with_join_hint(cores, node_count), "source"
    )
    affected = affected.filter((col("to") < col("core")) & (col("core") <= col("from")))
    affected_edges = outgoing.join(affected.select("source"), rows=node_count)
    neighbour_cores = lookup_join(
        affected_edges,
        cores.toDF("dest", "core"),
        "dest",
        skewed_like=edges,
        spread_by=["source"],
        rows=node_count,
    )
    return _h_index(neighbour_cores, "source")


def approx_airport_reach(
    links: DataFrame, airports: DataFrame, precision: int = 10
) -> DataFrame:
    """Count the other airports reachable from each airport within one hop (exact), two and three (approximate).

    Each airport holds a HyperLogLog sketch of ``2 ** precision`` registers and merges it with those of its
    destinations once per hop (HyperANF, by Boldi, Rosa and Vigna). The reachable sets, which a hub makes nearly
    as large as the network, are never materialized. The default precision has a standard error of about 3%.
    """
    workspace = Workspace(links.sparkSession, "reach")
    links = workspace.save(links.select("source", "dest"))
    links_with_loops = links.union(
        workspace.save(distinct_nodes(links)).select("node", "node")
    )
    sketch = hll_sketch_agg("dest", precision).alias("sketch")
    reachable = workspace.save(
        links_with_loops.groupBy("source").agg(sketch, (count("*") - 1).alias("reach"))
    )
    metrics = [reachable.select("source", "reach").toDF("airport_id", "reach_1")]
    with RepeatedJoin(links_with_loops, "dest") as incoming:
        for hops in 2, 3:
            dest_sketches = incoming.join(
                reachable.select(col("source").alias("dest"), "sketch")
            )
            merged = dest_sketches.groupBy("source").agg(
                hll_union_agg("sketch").alias("sketch")
            )
            reachable = workspace.save(
                merged.withColumn("reach", hll_sketch_estimate("sketch") - 1)
            )
            metrics.append(
                reachable.select("source", "reach").toDF("airport_id", f"reach_{hops}")
            )
    workspace.discard(links)
    monotonic_reach = {
        "reach_2": greatest("reach_1", "reach_2"),
        "reach_3": greatest("reach_1", "reach_2", "reach_3"),
    }
    return _merge_airport_metrics(airports, *metrics).withColumns(monotonic_reach)


def _merge_airport_metrics(airports: DataFrame, *metrics: DataFrame) -> DataFrame:
    """Merge metric tables into one row per airport in a single shuffle, filling missing values with 0."""
    combined = union_all([airports.select("airport_id"), *metrics])
    return (
        combined.groupBy("airport_id")
        .agg(*(F.max(name).alias(name) for name in combined.columns[1:]))
        .fillna(0)
    )
