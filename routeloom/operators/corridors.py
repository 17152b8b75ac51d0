"""Flight corridor density: total route kilometres per one-degree grid cell."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    asin,
    atan2,
    col,
    concat,
    cos,
    degrees,
    flatten,
    floor,
    get,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    posexplode,
    radians,
    sequence,
    sin,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from routeloom.core.frames import with_columns_evaluated_once
from routeloom.functions.geo import (
    EARTH_RADIUS_KM,
    is_in_range,
    is_zero_position,
    position,
)
from routeloom.operators.distances import with_distance
from routeloom.operators.merging import join_endpoints
from routeloom.schemas import ENDPOINT_ROLES, ROUTE_ENDPOINT_COLUMNS

# Nearly antipodal points have no well-defined shortest arc.
MAX_ARC_KM = 20_000
# Segments under a millimetre are rounding artifacts from an arc touching a cell boundary.
_MIN_SEGMENT_KM = 1e-6


def route_density_map(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Sum the lengths of the merged routes' great-circle arcs within each grid cell as ``route_km``.

    Cells are keyed by their south-west corner. Routes with invalid endpoint coordinates are excluded. Each
    distinct arc is split once, exactly at integer meridians and parallels, and weighted by its route count.
    """
    arcs = _parameterize_arcs(_distinct_arcs(routes, airports))
    base_angles = array(lit(0.0), "angle", pmod("apex", lit(math.pi)))
    split_angles = F.filter(
        concat(base_angles, _meridian_crossings(), _parallel_crossings()),
        lambda x: x <= col("angle"),
    )
    split_points = with_columns_evaluated_once(
        arcs, cuts=sort_array(split_angles)
    ).select("*", posexplode("cuts").alias("number", "leaves"))
    start_angle = get("cuts", col("number") - 1)
    end_angle = col("leaves")
    segments = split_points.withColumns(
        {
            "km": (end_angle - start_angle) * EARTH_RADIUS_KM,
            "middle": (start_angle + end_angle) / 2,
        }
    )

    x, y, z = _point_on_arc(col("middle"))
    latitude = least(floor(degrees(atan2(z, hypot(x, y)))), lit(89))
    longitude = (
        pmod(floor(col("source_longitude") + degrees(atan2(y, x))) + 180, lit(360))
        - 180
    )
    valid_segments = segments.filter(col("km") >= _MIN_SEGMENT_KM)
    by_cell = valid_segments.groupBy(
        latitude.alias("cell_latitude"), longitude.alias("cell_longitude")
    )
    return by_cell.agg(F.sum(col("km") * col("routes")).alias("route_km"))


def _distinct_arcs(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per unordered pair of positions, with its ``routes`` count and ``distance_km``."""
    valid_airports = airports.filter(
        is_in_range(position()) & ~is_zero_position(position())
    )
    positions = valid_airports.select(
        "airport_id", struct("latitude", "longitude").alias("place")
    )
    merged = join_endpoints(
        routes.groupBy(*ROUTE_ENDPOINT_COLUMNS).count(),
        positions,
        "inner",
        skewed_like=routes,
    )
    sorted_endpoints = [
        func("source_place", "dest_place").alias(role)
        for func, role in zip((least, greatest), ENDPOINT_ROLES)
    ]
    pairs = merged.groupBy(*sorted_endpoints).agg(F.sum("count").alias("routes"))
    coordinates = (
        f"{role}.{axis} AS {role}_{axis}"
        for role in ENDPOINT_ROLES
        for axis in ("latitude", "longitude")
    )
    return with_distance(pairs.selectExpr(*coordinates, "routes")).filter(
        col("distance_km") <= MAX_ARC_KM
    )


def _parameterize_arcs(arcs: DataFrame) -> DataFrame:
    """Parameterize each arc on a unit sphere rotated so that the arc starts at longitude 0.

    ``cos`` and ``sin`` encode the source latitude, ``north`` and ``east`` are the initial bearing's components,
    and ``angle`` is the central angle. The great circle reaches its maximum ``height`` above the equatorial
    plane at the angle ``apex`` from the source.
    """
    source_lat = radians("source_latitude")
    dest_lat = radians("dest_latitude")
    delta_lon = (
        pmod(col("dest_longitude") - col("source_longitude") + 180, lit(360)) - 180
    )
    northing = cos(source_lat) * sin(dest_lat) - sin(source_lat) * cos(dest_lat) * cos(
        radians(delta_lon)
    )
    bearing = atan2(cos(dest_lat) * sin(radians(delta_lon)), northing)
    heading_columns = {
        "turn": delta_lon,
        "cos": cos(source_lat),
        "sin": sin(source_lat),
        "north": cos(bearing),
        "east": sin(bearing),
    }
    tangent_z = col("north") * col("cos")
    angle = col("distance_km") / EARTH_RADIUS_KM
    circle_columns = {
        "apex": atan2(tangent_z, "sin"),
        "height": hypot(tangent_z, "sin"),
        "angle": angle,
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(arcs, **heading_columns), **circle_columns
    )


def _point_on_arc(angle: Column) -> tuple[Column, Column, Column]:
    cos_angle = cos(angle)
    sin_angle = sin(angle)
    north = col("north")
    cos_lat, sin_lat = col("cos"), col("sin")
    return (
        cos_lat * cos_angle - north * sin_lat * sin_angle,
        col("east") * sin_angle,
        sin_lat * cos_angle + north * cos_lat * sin_angle,
    )


def _meridian_crossings() -> Column:
    """Return the angles at which the arc's great circle crosses each integer meridian between its endpoints."""

    def compute_crossing_angle(meridian: Column) -> Column:
        offset = radians(meridian - col("source_longitude"))
        denominator = col("north") * col("sin") * sin(offset) + col("east") * cos(
            offset
        )
        return pmod(atan2(col("cos") * sin(offset), denominator), lit(math.pi))

    meridians = sequence(
        floor("source_longitude"), floor(col("source_longitude") + col("turn"))
    )
    return transform(meridians, compute_crossing_angle)


def _parallel_crossings() -> Column:
    """Return the northbound and southbound crossing angles of each integer parallel in the arc's latitude range."""
    two_pi, apex = lit(2 * math.pi), col("apex")
    vertex_lat = degrees(asin(least("height", lit(1.0))))
    north_vertex_lat = when(pmod(apex, two_pi) <= col("angle"), vertex_lat)
    south_vertex_lat = when(pmod(apex + math.pi, two_pi) <= col("angle"), -vertex_lat)
    endpoint_lats = "source_latitude", "dest_latitude"

    def compute_crossing_angles(parallel: Column) -> Column:
        apex_offset = acos(try_divide(sin(radians(parallel)), "height"))
        return array(pmod(apex - apex_offset, two_pi), pmod(apex + apex_offset, two_pi))

    parallels = sequence(
        floor(least(*endpoint_lats, south_vertex_lat)),
        floor(greatest(*endpoint_lats, north_vertex_lat)),
    )
    return flatten(transform(parallels, compute_crossing_angles))
