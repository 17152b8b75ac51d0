"""One-stop connections. Pairs through a hub are counted in closed form; only triangles are enumerated."""

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    lit,
    min_by,
    when,
)

from routeloom.core.frames import explode_variants, build_struct, union_all
from routeloom.core.joins import lookup_join
from routeloom.core.storage import Workspace
from routeloom.functions.aggregates import total
from routeloom.graph.links import join_to_endpoints, to_undirected_pairs


def find_triangle_detours(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Find each ``source``, ``via``, ``dest`` path in the materialized ``pairs`` that also has a direct link.

    ``via_km`` is the total distance of both legs. Each pair goes into the adjacency list of its lower-degree
    endpoint, so a hub's list is nearly empty and no list is longer than the square root of twice the number
    of pairs. Each triangle is found once, by intersecting two adjacency lists.
    """
    degrees = (
        pairs.select(explode(array("source", "dest")).alias("node"))
        .groupBy("node")
        .count()
    )
    is_degree_ordered = col("source_count") <= col("dest_count")
    oriented = join_to_endpoints(pairs, degrees).select(
        when(is_degree_ordered, col("source")).otherwise(col("dest")).alias("a"),
        when(
            is_degree_ordered, build_struct(to="dest", out="out", back="back", km="km")
        )
        .otherwise(build_struct(to="source", out="back", back="out", km="km"))
        .alias("side"),
    )
    adjacency = oriented.groupBy("a").agg(collect_list("side").alias("a_sides"))
    adjacency = workspace.save(adjacency.withColumn("a_partners", col("a_sides.to")))

    ab_edges = adjacency.withColumn("ab", explode("a_sides")).withColumn(
        "b", col("ab.to")
    )
    joined = lookup_join(ab_edges, adjacency.toDF("b", "b_sides", "b_partners"), "b")
    joined = joined.withColumn(
        "c", explode(array_intersect("a_partners", "b_partners"))
    )
    triangles = joined.select("a", "b", "c", "ab", _edge_to_c("a"), _edge_to_c("b"))
    detours = explode_variants(
        *(_detour_columns(*order) for order in permutations("abc"))
    )
    return triangles.select(detours).filter("flown").drop("flown")


def _edge_to_c(vertex: str) -> Column:
    position = array_position(f"{vertex}_partners", col("c")).cast("int")
    return element_at(f"{vertex}_sides", position).alias(f"{vertex}c")


def _detour_columns(source: str, via: str, dest: str) -> dict[str, Column | str]:
    def edge_name(start: str, end: str) -> str:
        return min(start, end) + max(start, end)

    def has_link(start: str, end: str) -> Column:
        return col(f"{edge_name(start, end)}.{'out' if start < end else 'back'}")

    return {
        "source": source,
        "via": via,
        "dest": dest,
        "via_km": col(f"{edge_name(source, via)}.km")
        + col(f"{edge_name(via, dest)}.km"),
        "flown": has_link(source, via) & has_link(via, dest) & has_link(source, dest),
    }


def hub_connections(links: DataFrame) -> DataFrame:
    """Count the ordered airport pairs connected through each airport, and how many of them have no direct link."""
    workspace = Workspace(links.sparkSession, "connections")
    pairs = workspace.save(to_undirected_pairs(links))
    incident_edges = pairs.select(
        explode_variants(
            {"via": "source", "arrives": "back", "departs": "out"},
            {"via": "dest", "arrives": "out", "departs": "back"},
        )
    )
    directly_linked = find_triangle_detours(pairs, workspace).select(
        "via", lit(1).alias("linked")
    )
    inbound = count_if("arrives")
    outbound = count_if("departs")
    connections = inbound * outbound - count_if(col("arrives") & col("departs"))
    return (
        union_all([incident_edges, directly_linked])
        .groupBy(col("via").alias("airport_id"))
        .agg(
            inbound.alias("inbound"),
            outbound.alias("outbound"),
            connections.alias("connections"),
            (connections - total("linked")).alias("unlinked_connections"),
        )
    )


def best_one_stop_alternative(links_with_distance: DataFrame) -> DataFrame:
    """Count each link's one-stop alternatives and return the distance and connecting airport of the shortest."""
    workspace = Workspace(links_with_distance.sparkSession, "alternatives")
    pairs = workspace.save(to_undirected_pairs(links_with_distance))
    directions = explode_variants(
        {"source": "source", "dest": "dest", "flown": "out"},
        {"source": "dest", "dest": "source", "flown": "back"},
    )
    direct_links = pairs.select(directions, "km").filter("flown")
    return (
        union_all([direct_links, find_triangle_detours(pairs, workspace)])
        .groupBy(
            col("source").alias("source_airport_id"),
            col("dest").alias("dest_airport_id"),
        )
        .agg(
            F.max("km").alias("direct_km"),
            count("via").alias("via_count"),
            F.min("via_km").alias("via_km"),
            min_by("via", "via_km").alias("via_airport_id"),
        )
    )
