"""Deduplicate airports into master records and remap routes to the master ids."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    row_number,
)

from routeloom.core.frames import explode_variants
from routeloom.core.joins import lookup_join
from routeloom.core.storage import Workspace, write_table
from routeloom.graph.components import weakly_connected_components
from routeloom.operators.merging import distinct_endpoint_ids, join_endpoints
from routeloom.operators.places import DUPLICATE_RADIUS_METRES, get_valid_positions
from routeloom.operators.spatial import find_pairs_within_distance
from routeloom.schemas import (
    AIRPORT_ATTRIBUTES,
    AIRPORTS,
    ENDPOINT_ROLES,
    ROUTE_ENDPOINT_COLUMNS,
    ROUTES,
)


class ConsolidationResult(NamedTuple):
    """Output tables: master airport records, the ``airport_id`` to ``master_id`` mapping, and remapped routes."""

    masters: DataFrame
    mapping: DataFrame
    routes: DataFrame

    def overview(self) -> DataFrame:
        """Return each airport id with its master record and the master's outgoing and incoming route counts."""
        endpoints = (
            {"master_id": f"{role}_airport_id", "leaves": lit(role == "source")}
            for role in ENDPOINT_ROLES
        )
        count_aggs = count_if("leaves").alias("outgoing_routes"), count_if(
            ~col("leaves")
        ).alias("incoming_routes")
        route_counts = (
            self.routes.select(explode_variants(*endpoints))
            .groupBy("master_id")
            .agg(*count_aggs)
        )
        enriched_masters = self.masters.withColumnRenamed(
            "airport_id", "master_id"
        ).join(route_counts, "master_id", "left")
        joined_df = lookup_join(
            self.mapping,
            enriched_masters.fillna(0, route_counts.columns[1:]),
            "master_id",
            spread_by=["airport_id"],
        )
        return joined_df.select("airport_id", *enriched_masters.columns)


def consolidate_airports(
    routes: DataFrame,
    airports: DataFrame,
    output_dir: str,
    max_metres: int = DUPLICATE_RADIUS_METRES,
) -> ConsolidationResult:
    """Deduplicate airports and overwrite the ``masters``, ``mapping`` and ``routes`` tables under ``output_dir``.

    Airports with the same name within ``max_metres`` of each other are duplicates, and matching is transitive.
    The smallest id in each group is the master id. Its first row, ordered by coordinates and then by the other
    attributes, is the master record. Each route between known airports is written once, with the master ids.
    """
    components = weakly_connected_components(
        _build_duplicate_edges(airports, max_metres), airports
    )
    mapping = write_table(
        components.select("airport_id", col("component_id").alias("master_id")),
        f"{output_dir}/mapping",
    )

    sort_order = map(
        asc_nulls_last, dict.fromkeys(["latitude", "longitude", *AIRPORT_ATTRIBUTES])
    )
    ranked_df = airports.withColumn(
        "row", row_number().over(Window.partitionBy("airport_id").orderBy(*sort_order))
    )
    master_ids = mapping.filter(col("airport_id") == col("master_id"))
    masters = (
        ranked_df.filter(col("row") == 1)
        .join(master_ids, "airport_id", "left_semi")
        .select(*AIRPORTS.names)
    )

    remapped_routes = _remap_to_master_ids(routes, mapping)
    return ConsolidationResult(
        write_table(masters, f"{output_dir}/masters"),
        mapping,
        write_table(remapped_routes, f"{output_dir}/routes"),
    )


def _remap_to_master_ids(routes: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return routes between known airports, remapped to master ids. Only changed or unknown ids are joined."""
    endpoint_mapping = (
        distinct_endpoint_ids(routes)
        .join(mapping, "airport_id", "left")
        .withColumn("known", isnotnull("master_id"))
    )
    changed_or_unknown_ids = endpoint_mapping.filter(
        ~col("master_id").eqNullSafe(col("airport_id"))
    )
    changed_or_unknown_ids = Workspace(routes.sparkSession, "repointing").save(
        changed_or_unknown_ids
    )
    joined_df = join_endpoints(
        routes.dropna(subset=list(ROUTE_ENDPOINT_COLUMNS)), changed_or_unknown_ids
    )
    new_ids = {
        column: coalesce(f"{role}_master_id", column)
        for role, column in zip(ENDPOINT_ROLES, ROUTE_ENDPOINT_COLUMNS)
    }
    valid_routes = joined_df.filter(
        "source_known IS NOT FALSE AND dest_known IS NOT FALSE"
    )
    return valid_routes.withColumns(new_ids).select(*ROUTES.names)


def _build_duplicate_edges(airports: DataFrame, max_metres: int) -> DataFrame:
    """Build edges between nearby airports with the same name.

    Those with identical coordinates link only to their smallest id, which avoids generating all pairs.
    """
    location_key = ["name", "latitude", "longitude"]
    named_positions = get_valid_positions(airports).join(
        airports.select("airport_id", "name").distinct(), "airport_id"
    )
    workspace = Workspace(airports.sparkSession, "namesakes")
    named_positions = workspace.save(named_positions)
    locations = workspace.save(
        named_positions.groupBy(*location_key).agg(F.min("airport_id").alias("first"))
    )
    exact_match_edges = lookup_join(
        named_positions, locations, location_key, spread_by=["airport_id"]
    ).select("first", "airport_id")
    duplicate_names = workspace.save(
        locations.groupBy("name").count().filter(col("count") > 1).select("name")
    )
    candidates = workspace.save(
        lookup_join(
            locations, duplicate_names, "name", "left_semi", spread_by=["first"]
        )
    )
    proximity_edges = find_pairs_within_distance(
        candidates, "first", max_metres, alike=["name"]
    ).select("first", "other")
    return (
        exact_match_edges.union(proximity_edges)
        .toDF("source", "dest")
        .filter(col("source") != col("dest"))
    )
