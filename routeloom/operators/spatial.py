"""Exact spatial proximity joins, indexed by a 3D grid of cubes enclosing the unit sphere.

Using 3D coordinates avoids special cases at the poles and the antimeridian. Euclidean (chord) distance gives
the same ordering as great-circle distance and never exceeds it.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
)

from routeloom.core.frames import with_columns_evaluated_once, union_all
from routeloom.core.joins import lookup_join
from routeloom.core.sizing import estimate_task_count
from routeloom.core.storage import Workspace
from routeloom.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    haversine_km,
    position,
    unit_vector,
    km_to_metres,
)

_METRE = 1 / (EARTH_RADIUS_KM * 1000)
# Distances are compared in whole metres, so the search radius must extend slightly beyond the nearest point.
_TOLERANCE = 2 * _METRE
# Cubes per axis at each level of the search tree, from a single root cube down to 12 m cubes.
_BRANCHING_FACTOR = 4
_LEVELS = [_BRANCHING_FACTOR**level for level in range(11)]
_LEAF_SIZE = 64
_COORDINATE_COLUMNS = ["latitude", "longitude"]


def _axis_index(coordinate: Column, resolution: Column) -> Column:
    return least(
        greatest(floor((coordinate + 1) / 2 * resolution), lit(0)), resolution - 1
    )


def _cube_id(resolution: Column, x: Column, y: Column, z: Column) -> Column:
    """Encode grid indices as a cube id. The ``resolution`` offset prevents id collisions between levels."""
    return ((resolution + x) * resolution + y) * resolution + z


def cube(resolution: Column) -> Column:
    """Return the id of the cube containing the row's ``x``, ``y`` and ``z``, at ``resolution`` cubes per axis."""
    return _cube_id(resolution, *(_axis_index(col(axis), resolution) for axis in AXES))


def _axis_index_ranges(radius: Column, resolution: Column) -> list[list[Column]]:
    """Return the first and last grid index within ``radius`` of the row's point on each axis."""
    return [
        [_axis_index(col(axis) + offset, resolution) for offset in (-radius, radius)]
        for axis in AXES
    ]


def _explode_cubes_in_radius(
    points: DataFrame, radius: Column, resolution: Column
) -> DataFrame:
    """Explode each point into one row per ``cube`` within ``radius`` on every axis."""
    for axis, (first, last) in zip(AXES, _axis_index_ranges(radius, resolution)):
        points = points.withColumn(f"slot_{axis}", explode(sequence(first, last)))
    return points.withColumn(
        "cube", _cube_id(resolution, *(col(f"slot_{axis}") for axis in AXES))
    )


def find_pairs_within_distance(
    points: DataFrame, key: str, max_metres: int, alike: Sequence[str] = ()
) -> DataFrame:
    """Return all point pairs at most ``max_metres`` apart, as the smaller key, the ``other`` key and ``distance_m``.

    Each point is joined only to points in the cubes its search radius overlaps, with the ``alike`` columns as
    additional join keys, so the cost is proportional to the output size.
    """
    radius = max_metres * _METRE + _TOLERANCE
    resolution = lit(min(max(int(1 / radius), 1), _LEVELS[-1]))
    point_vectors = points.withColumns(unit_vector(position()))
    lookup_df = point_vectors.select(
        *alike, cube(resolution), key, *_COORDINATE_COLUMNS
    )
    lookup_df = lookup_df.toDF(
        *alike, "cube", "other", "other_latitude", "other_longitude"
    )
    # Use a fixed partition count to spread dense cubes across tasks, since their join output far exceeds their input.
    probe_df = point_vectors.repartition(
        points.sparkSession.sparkContext.defaultParallelism, key
    )
    probe_df = _explode_cubes_in_radius(probe_df, lit(radius), resolution)
    distance = km_to_metres(haversine_km(position(), position("other_"))).alias(
        "distance_m"
    )
    pairs = lookup_join(probe_df, lookup_df, [*alike, "cube"], spread_by=[key]).filter(
        col(key) < col("other")
    )
    return pairs.select(key, "other", distance).filter(col("distance_m") <= max_metres)


def join_nearest(
    points: DataFrame, sites: DataFrame, label: str, leaf_sites: int = _LEAF_SIZE
) -> DataFrame:
    """Add the nearest site's ``label`` and ``distance_m`` to each point, or nulls if there are no sites.

    The result is exact at any distance, and ties in whole metres are broken by ascending label. Sites are indexed
    in a tree that splits cubes with more than ``leaf_sites`` sites. The branch-and-bound search starts from the
    smallest cube enclosing a search radius set by a nearby site, and expands only the children that could contain
    the nearest neighbour. This avoids comparing a remote point with every site in a dense region.
    """
    workspace = Workspace(points.sparkSession, "nearest")
    vector = unit_vector(position())
    sites = workspace.save(
        sites.groupBy(*_COORDINATE_COLUMNS)
        .agg(F.min(label).alias(label))
        .withColumns(vector)
    )
    is_internal_node = (col("sites") > leaf_sites) & (col("per_axis") < _LEVELS[-1])
    memberships, levels = _build_tree_memberships(sites, is_internal_node, workspace)
    tree = workspace.save(_aggregate_cube_stats(memberships))

    query_points = points.select(*_COORDINATE_COLUMNS).distinct().withColumns(vector)
    leaves = []
    candidates = _find_starting_cubes(query_points, tree, levels)
    while True:
        candidates = candidates.select(
            *_COORDINATE_COLUMNS,
            *AXES,
            "radius",
            "cube",
            is_internal_node.alias("divided"),
        )
        frontier, num_to_expand = workspace.save_measured(
            candidates, count_if("divided")
        )
        leaves.append(
            frontier.filter(~col("divided")).select(*_COORDINATE_COLUMNS, "cube")
        )
        if not num_to_expand:
            break
        candidates = _prune_candidates(
            lookup_join(
                frontier.filter("divided").withColumnRenamed("cube", "parent"),
                tree,
                "parent",
            )
        )

    def to_distance_struct(site: Column) -> Column:
        distance = km_to_metres(
            haversine_km(position(), (site["latitude"], site["longitude"]))
        )
        return struct(distance.alias("distance_m"), site[label].alias(label))

    leaf_matches = lookup_join(
        union_all(leaves),
        _group_sites_by_leaf(
            memberships, tree.filter(is_internal_node), label, leaf_sites
        ),
        "cube",
    )
    leaf_matches = leaf_matches.select(
        *_COORDINATE_COLUMNS,
        array_min(transform("sites", to_distance_struct)).alias("site"),
    )
    nearest_sites = leaf_matches.groupBy(*_COORDINATE_COLUMNS).agg(
        F.min("site").alias("site")
    )
    nearest_sites = workspace.save(
        nearest_sites.select(*_COORDINATE_COLUMNS, f"site.{label}", "site.distance_m")
    )
    workspace.keep_only(nearest_sites)
    return lookup_join(points, nearest_sites, _COORDINATE_COLUMNS, "left").select(
        *points.columns, label, "distance_m"
    )


def _group_sites_by_leaf(
    memberships: DataFrame, internal_nodes: DataFrame, label: str, batch_size: int
) -> DataFrame:
    """Collect each leaf cube's ``sites`` into bounded-size arrays, so a point joins to a whole batch in one row."""
    leaf_memberships = lookup_join(
        memberships,
        internal_nodes.select("cube"),
        "cube",
        "left_anti",
        spread_by=_COORDINATE_COLUMNS,
    )
    batch_id = floor(
        (
            row_number().over(Window.partitionBy("cube").orderBy(*_COORDINATE_COLUMNS))
            - 1
        )
        / max(batch_size, 1)
    )
    batches = leaf_memberships.withColumn("page", batch_id).groupBy("cube", "page")
    return batches.agg(
        collect_list(struct(*_COORDINATE_COLUMNS, label)).alias("sites")
    ).drop("page")


def _explode_levels(points: DataFrame, levels: list[int]) -> DataFrame:
    return points.withColumn("per_axis", explode(lit(levels))).withColumn(
        "cube", cube(col("per_axis"))
    )


def _build_tree_memberships(
    sites: DataFrame, is_internal_node: Column, workspace: Workspace
) -> tuple[DataFrame, list[int]]:
    """Return one row per site and ``cube`` on its root-to-leaf path, along with the tree's levels."""
    cubes = _explode_levels(
        sites.repartition(estimate_task_count(sites), *_COORDINATE_COLUMNS), _LEVELS
    )
    cubes = cubes.groupBy("cube", "per_axis").agg(count("*").alias("sites"))
    internal_nodes, max_resolution = workspace.save_measured(
        cubes.filter(is_internal_node), F.max("per_axis")
    )
    levels = (
        _LEVELS[: _LEVELS.index(max_resolution) + 2] if max_resolution else _LEVELS[:1]
    )
    children = _explode_levels(sites, levels).filter(col("per_axis") > 1)
    children = children.withColumn(
        "parent", cube(floor(col("per_axis") / _BRANCHING_FACTOR))
    )
    children = lookup_join(
        children,
        internal_nodes.select(col("cube").alias("parent")),
        "parent",
        "left_semi",
    )
    return (
        workspace.save(union_all([_explode_levels(sites, levels[:1]), children])),
        levels,
    )


def _aggregate_cube_stats(memberships: DataFrame) -> DataFrame:
    """Return each cube's ``parent``, site count, bounding box and one representative site (``witness``)."""
    bbox_aggs = (
        agg_fn(axis).alias(f"{prefix}_{axis}")
        for axis in AXES
        for prefix, agg_fn in (("low", F.min), ("high", F.max))
    )
    cubes = memberships.groupBy("cube", "per_axis", "parent")
    return cubes.agg(
        count("*").alias("sites"), F.min(struct(*AXES)).alias("witness"), *bbox_aggs
    )


def _euclidean_norm(offsets: Iterable[Column]) -> Column:
    x, y, z = (F.pow(offset, 2) for offset in offsets)
    return sqrt(x + y + z)


def _radius_upper_bound() -> Column:
    """Return an upper bound on the nearest-site distance, using the distance to the cube's representative site."""
    return (
        _euclidean_norm(col(f"witness.{axis}") - col(axis) for axis in AXES)
        + _TOLERANCE
    )


def _axis_distance_to_box(axis: str) -> Column:
    return greatest(
        col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"), lit(0.0)
    )


def _find_starting_cubes(
    query_points: DataFrame, tree: DataFrame, levels: list[int]
) -> DataFrame:
    """Bound each point's search radius using its enclosing cubes, and select the smallest that contains the radius."""
    enclosing_cubes = lookup_join(
        _explode_levels(query_points, levels), tree.select("cube", "witness"), "cube"
    ).groupBy(*_COORDINATE_COLUMNS, *AXES)
    search_bounds = enclosing_cubes.agg(
        F.min(_radius_upper_bound()).alias("radius"), F.max("per_axis").alias("deepest")
    )

    def contains_search_radius(resolution: Column) -> Column:
        x, y, z = (
            low == high for low, high in _axis_index_ranges(col("radius"), resolution)
        )
        return (resolution <= col("deepest")) & x & y & z

    start_levels = search_bounds.withColumn(
        "level", array_max(F.filter(lit(levels), contains_search_radius))
    )
    return lookup_join(
        with_columns_evaluated_once(start_levels, cube=cube(col("level"))), tree, "cube"
    )


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Tighten each point's search radius using its candidate cubes, and drop those whose bounding box is outside it."""
    is_within_radius = col("gap") <= col("radius")
    bounds = {
        "gap": _euclidean_norm(map(_axis_distance_to_box, AXES)),
        "radius": least("radius", _radius_upper_bound()),
    }
    pruned_df = candidates.withColumns(bounds).filter(is_within_radius)
    return pruned_df.withColumn(
        "radius", F.min("radius").over(Window.partitionBy(*_COORDINATE_COLUMNS))
    ).filter(is_within_radius)
