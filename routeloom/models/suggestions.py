"""Recommend new partner airports by link prediction over two-hop neighbours.

An airport's partners form its neighbourhood. A member's affinity is the fraction of that neighbourhood it is already
connected to, counting itself. A pair of airports is scored by the maximum product of their affinities across shared
neighbourhoods, so a densely connected regional base carries much more weight than a global hub.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from routeloom.core.frames import build_struct, union_all
from routeloom.core.joins import aggregate_in_bounded_tasks, lookup_join
from routeloom.core.storage import Workspace
from routeloom.graph.connections import find_triangle_detours
from routeloom.graph.links import both_ways, to_undirected_pairs
from routeloom.models.evaluation import EvaluationResult, is_held_out, report

_MAX_SORTABLE_PARTNERS = 100_000
_PAGE_SIZE = 32


def suggest_partners(
    pairs: DataFrame, k: int = 5, sortable_partners: int = _MAX_SORTABLE_PARTNERS
) -> DataFrame:
    """Return the top ``k`` new partners per airport, given a persisted table with one row per undirected edge.

    A neighbourhood's ranking is the same for all members, and each skips only itself and its existing partners.
    The first ``known + k`` entries therefore always contain its top ``k``, which avoids a full self-join.
    """
    workspace = Workspace(pairs.sparkSession, "suggestions")
    pairs = pairs.withColumns({"out": lit(True), "back": lit(True), "km": lit(0.0)})
    partners = both_ways(pairs.select("source", "dest"))
    # ``known`` counts the member itself, plus one for each triangle containing its edge to ``via``.
    connections = partners.union(
        find_triangle_detours(pairs, workspace).select("source", "dest")
    ).toDF("via", "member")
    neighbours = connections.groupBy("via", "member").agg(count("*").alias("known"))
    degrees = partners.groupBy(col("source").alias("via")).agg(count("*").alias("size"))
    neighbours = lookup_join(
        neighbours, degrees, "via", skewed_like=partners.toDF("via", "member")
    )
    neighbours = workspace.save(
        _with_neighbour_rank(workspace.save(neighbours), sortable_partners)
    )

    scores = aggregate_in_bounded_tasks(
        union_all([_generate_candidates(neighbours, k), partners]),
        ["source"],
        ["dest"],
        F.max("score").alias("score"),
        bool_or(isnull("score")).alias("is_partner"),
        skewed_like=neighbours.withColumnRenamed("member", "source"),
        growth=k,
    )
    rank = row_number().over(
        Window.partitionBy("source").orderBy(desc("score"), "dest")
    )
    top_k = (
        scores.filter(~col("is_partner"))
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )
    top_k = top_k.select("source", col("rank").cast("long"), "dest", "score")
    suggestions = workspace.save(
        top_k.toDF("airport_id", "rank", "suggested_airport_id", "score")
    )
    workspace.keep_only(suggestions)
    return suggestions


def _generate_candidates(neighbours: DataFrame, k: int) -> DataFrame:
    """Pair each member (``source``) with its neighbourhood's top-ranked members (``dest``), joining page by page."""

    def get_page_index(rank: Column) -> Column:
        return floor((rank - 1) / _PAGE_SIZE)

    affinity = col("known") / col("size")
    max_rank = least("size", col("known") + k)
    page_requests = neighbours.drop("place").withColumn(
        "page", explode(sequence(lit(0), get_page_index(max_rank)))
    )
    entries = collect_list(
        build_struct(place="place", dest="member", other=affinity)
    ).alias("entries")
    pages = neighbours.groupBy("via", get_page_index(col("place")).alias("page")).agg(
        entries
    )
    candidates = lookup_join(
        page_requests, pages, ["via", "page"], spread_by=["member"]
    ).select(*page_requests.columns, inline("entries"))
    candidates = candidates.filter(
        (col("place") <= max_rank) & (col("member") != col("dest"))
    )
    return candidates.select(
        col("member").alias("source"), "dest", (affinity * col("other")).alias("score")
    )


def _with_neighbour_rank(neighbours: DataFrame, sortable_partners: int) -> DataFrame:
    """Rank each neighbourhood from 1 by descending ``known``. Hubs are ranked in salted blocks that are then offset."""
    block_keys = ["via", "known", "block"]
    salted = neighbours.withColumn(
        "block", pmod(xxhash64("member"), ceil(col("size") / sortable_partners))
    )
    running_count = F.sum("count").over(
        Window.partitionBy("via").orderBy(desc("known"), "block")
    )
    offsets = (
        salted.groupBy(*block_keys)
        .count()
        .select(*block_keys, (running_count - col("count")).alias("offset"))
    )
    ranked = salted.withColumn(
        "number", row_number().over(Window.partitionBy(*block_keys).orderBy("member"))
    )
    return ranked.join(offsets, block_keys).select(
        *neighbours.columns, (col("offset") + col("number")).alias("place")
    )


def suggest_new_routes(links: DataFrame, k: int = 5) -> EvaluationResult:
    """Hold out 20% of the edges, suggest partners from the rest, flag held-out matches, and report recall."""
    held_out = is_held_out("source", "dest")
    pairs = to_undirected_pairs(links).select("source", "dest")
    pairs, num_held_out = Workspace(links.sparkSession, "partnerships").save_measured(
        pairs, count_if(held_out)
    )
    suggestions = suggest_partners(pairs.filter(~held_out), k)

    join_keys = ["airport_id", "suggested_airport_id"]
    ground_truth = (
        both_ways(pairs.filter(held_out))
        .toDF(*join_keys)
        .withColumn("is_hidden_partner", lit(True))
    )
    predictions = suggestions.join(ground_truth, join_keys, "left").fillna(
        {"is_hidden_partner": False}
    )
    predictions = predictions.select(
        "airport_id", "rank", "suggested_airport_id", "is_hidden_partner"
    )
    recall = (
        predictions.filter("is_hidden_partner").count() / (2 * num_held_out)
        if num_held_out
        else None
    )
    return report(predictions, "share of partnerships found", recall)
