"""Join routes to their source and destination airports.

Airport ids need not be unique: a route appears once for each pair of airport rows that match it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from routeloom.core.frames import select_columns
from routeloom.core.joins import lookup_joins
from routeloom.core.sizing import fits_broadcast, with_shuffle_hash_hint
from routeloom.core.storage import Workspace
from routeloom.schemas import ENDPOINT_ROLES, ROUTE_ENDPOINT_COLUMNS, endpoint_column


def as_endpoint(airports: DataFrame, role: str) -> DataFrame:
    """Rename all columns of a table keyed by ``airport_id`` for the ``source`` or ``dest`` endpoint of a route."""
    return airports.toDF(*(endpoint_column(role, name) for name in airports.columns))


def _join_airports_by_role(
    routes: DataFrame,
    airports: DataFrame,
    roles: Sequence[str],
    how: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join airports for each role, salting hot keys by the other endpoint.

    Skew from a single airport pair is left to Spark's adaptive skew join.
    """
    lookups = [(as_endpoint(airports, role), [f"{role}_airport_id"]) for role in roles]
    salt_columns = [name for name in ROUTE_ENDPOINT_COLUMNS if name in routes.columns]
    joined = lookup_joins(routes, lookups, how, skewed_like, spread_by=salt_columns)
    return select_columns(
        joined, list(dict.fromkeys([*routes.columns, *joined.columns]))
    )


def join_source(routes: DataFrame, airports: DataFrame, how: str = "left") -> DataFrame:
    """Append the source airport's columns to each route."""
    return _join_airports_by_role(routes, airports, ["source"], how)


def join_destination(
    routes: DataFrame, airports: DataFrame, how: str = "left"
) -> DataFrame:
    """Append the destination airport's columns to each route."""
    return _join_airports_by_role(routes, airports, ["dest"], how)


def join_endpoints(
    routes: DataFrame,
    airports: DataFrame,
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Append the source and then the destination airport columns, with nulls for unmatched endpoints by default.

    If ``routes`` is expensive to compute, pass a materialized table as ``skewed_like`` for hot key detection.
    """
    return _join_airports_by_role(routes, airports, ENDPOINT_ROLES, how, skewed_like)


def has_airport(role: str) -> Column:
    """Return whether a joined route matched an airport for ``role``. Relies on airport names being non-null."""
    return col(endpoint_column(role, "name")).isNotNull()


def filter_complete_routes(joined: DataFrame) -> DataFrame:
    """Keep the joined routes that matched both airports."""
    has_source, has_dest = (has_airport(role) for role in ENDPOINT_ROLES)
    return joined.filter(has_source & has_dest)


def merge_routes(
    routes: DataFrame, airports: DataFrame, by_source: bool = False
) -> DataFrame:
    """Inner join routes to both of their airports to build the serving table.

    ``by_source`` returns the same rows, optimized for grouping by source airport. The source is joined last with
    a shuffle hash hint, so the tasks that aggregate the routes do not also hold them in a sort buffer.
    """
    if not by_source:
        return join_endpoints(routes, airports, "inner")
    source, dest = (as_endpoint(airports, role) for role in ENDPOINT_ROLES)
    lookups = [
        (dest, ["dest_airport_id"]),
        (with_shuffle_hash_hint(source), ["source_airport_id"]),
    ]
    joined = lookup_joins(routes, lookups, spread_by=ROUTE_ENDPOINT_COLUMNS)
    return select_columns(
        joined, list(dict.fromkeys([*routes.columns, *source.columns, *dest.columns]))
    )


def distinct_airport_ids(airports: DataFrame) -> DataFrame:
    """Return the distinct ``airport_id`` values."""
    return airports.select("airport_id").distinct()


def distinct_endpoint_ids(routes: DataFrame) -> DataFrame:
    """Return the distinct source and destination ids as ``airport_id``."""
    return routes.select(
        explode(array(*ROUTE_ENDPOINT_COLUMNS)).alias("airport_id")
    ).distinct()


def filter_between_known_airports(
    routes: DataFrame, airports: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Keep routes between two different, known airports. Duplicate airport rows do not cause join fan-out.

    Routes are shuffled only if neither the known nor the unknown ids can be broadcast. If ``routes`` is expensive
    to compute, pass its materialized source table as ``skewed_like``; it must contain every id in ``routes``.
    """
    non_loop_routes = routes.filter(col("source_airport_id") != col("dest_airport_id"))
    known_ids = distinct_airport_ids(airports)
    if fits_broadcast(known_ids, rows=1) and not fits_broadcast(known_ids):
        unknown_ids = distinct_endpoint_ids(
            routes if skewed_like is None else skewed_like
        ).join(known_ids, "airport_id", "left_anti")
        unknown_ids = Workspace(routes.sparkSession, "unknown-airports").save(
            unknown_ids
        )
        if fits_broadcast(unknown_ids):
            return join_endpoints(non_loop_routes, unknown_ids, "left_anti")
    return join_endpoints(non_loop_routes, known_ids, "left_semi", skewed_like)
