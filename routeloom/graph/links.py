"""The route network as a graph. A link is a directed edge from ``source`` to ``dest`` with at least one route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from routeloom.core.frames import explode_variants
from routeloom.core.joins import lookup_join, lookup_joins
from routeloom.operators.distances import with_distance
from routeloom.operators.merging import filter_between_known_airports, join_endpoints
from routeloom.operators.places import positions
from routeloom.schemas import ROUTE_ENDPOINT_COLUMNS


def links(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the links between distinct, known airports, with the number of ``routes`` on each."""
    route_counts = routes.groupBy(*ROUTE_ENDPOINT_COLUMNS).count()
    return filter_between_known_airports(
        route_counts, airports, skewed_like=routes
    ).toDF("source", "dest", "routes")


def links_with_distance(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the links between distinct, known airports, with their distance in ``km``."""
    pairs = (
        routes.select(*ROUTE_ENDPOINT_COLUMNS)
        .filter(col("source_airport_id") != col("dest_airport_id"))
        .distinct()
    )
    distances = with_distance(
        join_endpoints(pairs, positions(airports), "inner", skewed_like=routes)
    )
    return distances.select(*ROUTE_ENDPOINT_COLUMNS, "distance_km").toDF(
        "source", "dest", "km"
    )


def both_ways(edges: DataFrame) -> DataFrame:
    """Return each edge and a reversed copy with ``source`` and ``dest`` swapped."""
    other_cols = [name for name in edges.columns if name not in ("source", "dest")]
    return edges.select(
        *other_cols,
        explode_variants(
            {"source": "source", "dest": "dest"}, {"source": "dest", "dest": "source"}
        ),
    )


def to_undirected_pairs(edges: DataFrame) -> DataFrame:
    """Deduplicate edges into undirected pairs, with the smaller id as ``source``.

    ``out`` and ``back`` flag which directions exist. ``km`` is the input distance, or 0 if that column is absent.
    """
    is_forward = col("source") < col("dest")
    km = F.min("km") if "km" in edges.columns else lit(0.0)
    pairs = edges.groupBy(
        least("source", "dest").alias("low"), greatest("source", "dest").alias("high")
    )
    return pairs.agg(bool_or(is_forward), bool_or(~is_forward), km).toDF(
        "source", "dest", "out", "back", "km"
    )


def partnerships(edges: DataFrame) -> DataFrame:
    """Return a symmetric edge list: every pair of linked airports, once in each direction."""
    return both_ways(to_undirected_pairs(edges).select("source", "dest"))


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node``."""
    return edges.select(explode(array("source", "dest")).alias("node")).distinct()


def join_to_endpoints(
    edges: DataFrame,
    node_attrs: DataFrame,
    how: str = "inner",
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Join a table keyed by ``scope`` and ``node`` to both endpoints, prefixing its columns ``source_`` and ``dest_``."""
    endpoints, lookups = ("source", "dest"), []
    for endpoint in endpoints:
        names = [
            (
                endpoint
                if name == "node"
                else name if name in scope else f"{endpoint}_{name}"
            )
            for name in node_attrs.columns
        ]
        lookups.append((node_attrs.toDF(*names), [*scope, endpoint]))
    return lookup_joins(edges, lookups, how, spread_by=endpoints)


def relabel(
    members: DataFrame, merges: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Replace each member's ``label`` with the one it was merged into, if any. Both tables map a node to a label."""
    join_keys = [*scope, "label"]
    joined = lookup_join(
        members,
        merges.toDF(*join_keys, "merged"),
        join_keys,
        "left",
        spread_by=["node"],
    )
    return joined.select(*scope, "node", coalesce("merged", "label").alias("label"))


def assign_group_ids(members: DataFrame, prefix: str) -> DataFrame:
    """Convert materialized ``node`` and ``label`` rows to each ``airport_id`` with its group's minimum id and size."""
    groups = members.groupBy("label").agg(
        F.min("node").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    joined = lookup_join(members, groups, "label", spread_by=["node"])
    return joined.drop("label").withColumnRenamed("node", "airport_id")
