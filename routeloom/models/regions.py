"""Cluster airports into geographic regions with spherical k-means, for reports independent of country borders."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, count, expr, lit

from routeloom.core.frames import create_literal_df
from routeloom.core.storage import Workspace, write_table
from routeloom.functions.geo import AXES, haversine_km, position, unit_vector
from routeloom.operators.places import get_valid_positions
from routeloom.operators.spatial import cube

Vector = Sequence[float]

_CENTRES_SCHEMA = "region_id long, centre_latitude double, centre_longitude double"
# Gives 100 km grid cells, fewer than 80,000 of which intersect the earth's surface.
_SUMMARY_CUBES_PER_AXIS = 128
# Floating-point error allowed in the cost of a single point.
_EPSILON = 1e-14


def fit(places: DataFrame, regions: int = 20, tolerance: float = 0.005) -> DataFrame:
    """Fit at most ``regions`` cluster centres, iterating until the relative cost reduction is within ``tolerance``.

    Initial clustering runs on a weighted summary of bounded size, so only the last few iterations of Lloyd's
    algorithm scan the full dataset.
    """
    points = places.withColumns(unit_vector(position()))
    centres = _initial_centres(points, regions)
    while centres:
        clusters = points.select(
            *AXES, _nearest_centre(centres).alias("closest")
        ).groupBy("closest.region_id")
        cluster_stats = clusters.agg(
            F.sum("closest.cost"), count("*"), array(*map(F.sum, AXES))
        ).collect()
        _, costs, sizes, vector_sums = zip(*sorted(cluster_stats))
        updated_cost = 2 * (
            sum(sizes) - sum(math.hypot(*vector_sum) for vector_sum in vector_sums)
        )
        if sum(costs) - updated_cost <= tolerance * sum(costs) + _EPSILON * sum(sizes):
            break
        centres = [_project_to_sphere(vector_sum) for vector_sum in vector_sums]
    rows = [
        (
            region_id,
            math.degrees(math.atan2(z, math.hypot(x, y))),
            math.degrees(math.atan2(y, x)),
        )
        for region_id, (x, y, z) in enumerate(centres)
    ]
    return create_literal_df(places.sparkSession, rows, _CENTRES_SCHEMA)


def _initial_centres(points: DataFrame, regions: int) -> list[Vector]:
    grid_cells = points.groupBy(cube(lit(_SUMMARY_CUBES_PER_AXIS)).alias("cube"))
    summary = grid_cells.agg(
        array(*map(avg, AXES)).alias("middle"), count("*").alias("weight")
    )
    workspace = Workspace(points.sparkSession, "regions")
    try:
        # Sort the summary so that the centres do not depend on the input partitioning.
        summary, num_cells = workspace.save_counted(
            summary.repartition(1).sortWithinPartitions("cube")
        )
        if num_cells <= regions or regions == 1:
            return [_project_to_sphere(row.middle) for row in summary.take(regions)]
        kmeans = KMeans(k=regions, weightCol="weight", seed=1)
        model = kmeans.fit(summary.withColumn("features", array_to_vector("middle")))
        return [
            _project_to_sphere(centre.tolist()) for centre in model.clusterCenters()
        ]
    finally:
        workspace.clear()


def _project_to_sphere(vector: Vector) -> Vector:
    """Normalise a vector to unit length. The zero vector maps arbitrarily to the north pole."""
    norm = math.hypot(*vector)
    return [component / norm for component in vector] if norm else [0.0, 0.0, 1.0]


def _nearest_centre(centres: Sequence[Vector]) -> Column:
    """Return a struct of the nearest centre's squared Euclidean distance (``cost``) and index (``region_id``)."""
    costs = (
        " + ".join(f"pow({axis} - {coord!r}D, 2)" for axis, coord in zip(AXES, centre))
        for centre in centres
    )
    candidates = (
        f"struct({cost} AS cost, {region_id}L AS region_id)"
        for region_id, cost in enumerate(costs)
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def assign_regions(places: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each place to its nearest fitted centre and add the ``distance_km`` to that centre."""
    vectors = (
        centres.coalesce(1)
        .orderBy("region_id")
        .select(*unit_vector(position("centre_")).values())
        .collect()
    )
    region_id = (
        _nearest_centre(vectors)["region_id"] if vectors else lit(None).cast("long")
    )
    assigned = places.withColumns(unit_vector(position())).select(
        *places.columns, region_id.alias("region_id")
    )
    distance = haversine_km(position(), position("centre_")).alias("distance_km")
    return assigned.join(broadcast(centres), "region_id", "left").select(
        *places.columns, *centres.columns, distance
    )


def airport_regions(
    airports: DataFrame, model_path: str, regions: int = 20
) -> DataFrame:
    """Cluster the airports with valid coordinates, save the centres, and assign each airport to a region."""
    places = Workspace(airports.sparkSession, "places").save(
        get_valid_positions(airports)
    )
    centres = write_table(fit(places, regions).coalesce(1), model_path)
    return assign_regions(places, centres).drop("latitude", "longitude")
