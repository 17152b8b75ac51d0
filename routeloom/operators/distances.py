"""Great-circle distances of merged routes and their distribution statistics."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_if,
    floor,
    isnan,
    least,
    lit,
    when,
)

from routeloom.core.frames import (
    with_columns_evaluated_once,
    create_literal_df,
    explode_variants,
)
from routeloom.core.medians import (
    Description,
    Distribution,
    describe_cells,
    middle_ranks,
)
from routeloom.functions.aggregates import percent
from routeloom.functions.geo import (
    EARTH_RADIUS_KM,
    HALF_CIRCUMFERENCE_KM,
    haversine_km,
    position,
    km_to_metres,
)
from routeloom.schemas import ENDPOINT_ROLES, ROUTE_KEY, endpoint_column

DISTANCE_BOUNDS = (0.0, HALF_CIRCUMFERENCE_KM)
HISTOGRAM_BINS = 50


def with_distance(merged: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Add ``distance_km`` between the source and destination coordinates."""
    return merged.withColumn(
        "distance_km", haversine_km(position("source_"), position("dest_"), radius_km)
    )


def filter_positive_distances(routes: DataFrame) -> DataFrame:
    """Keep routes with a positive distance. Spark orders NaN above every number, so it is excluded explicitly."""
    return routes.filter((col("distance_km") > 0) & ~isnan("distance_km"))


class DistanceProfile(NamedTuple):
    """Summary statistics for ``all`` and ``positive`` distances, with histogram ``bins`` for the positive ones."""

    all: Description
    positive: Description
    bins: list[tuple[int, float, float, int]]

    def markers(self, spark: SparkSession) -> DataFrame:
        """Return the mean and median used as histogram markers."""
        return create_literal_df(
            spark,
            [(self.positive.mean, self.positive.median)],
            "mean_km double, median_km double",
        )

    def histogram(self, spark: SparkSession) -> DataFrame:
        """Return the histogram bins as a DataFrame."""
        return create_literal_df(
            spark,
            self.bins,
            "bin long, lower_km double, upper_km double, route_count long",
        )


def profile_distances(
    routes: DataFrame, bins: int = HISTOGRAM_BINS, medians: bool = True
) -> DistanceProfile:
    """Profile distances in two passes: one for the range, means and median cells, one for bins and medians.

    A third pass is needed only when a cell containing a median is too large to sort.
    """
    # Emit the distance from a generator so it is not recomputed for every predicate that references it.
    distances = with_columns_evaluated_once(routes, km=col("distance_km")).filter(
        ~isnan("km")
    )
    distribution = Distribution(distances, "km", DISTANCE_BOUNDS)
    cell_groups = distribution.cells, [
        cell for cell in distribution.cells if cell.low > 0
    ]
    overall, positive = (describe_cells(cells, ()) for cells in cell_groups)
    median_ranks = middle_ranks(overall.rows * medians), middle_ranks(
        positive.rows * medians, overall.rows - positive.rows
    )

    edges, bin_index = (
        _equal_width_bins(positive.min, positive.max, bins)
        if positive.rows and bins
        else ([], None)
    )
    values, counts = distribution.values_at(set.union(*median_ranks), bin_index)
    stats = (
        describe_cells(cells, [values[rank] for rank in ranks])
        for cells, ranks in zip(cell_groups, median_ranks)
    )
    return DistanceProfile(
        *stats, [(index, *edge, counts[index]) for index, edge in enumerate(edges)]
    )


def _equal_width_bins(
    low: float, high: float, bins: int
) -> tuple[list[tuple[float, float]], Column]:
    """Return the bin edges and an expression for the bin index of a positive ``value``."""
    low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
    km, width = col("value"), (high - low) / bins
    # Floating-point division can be off by one bin near an edge, so correct it against the reported edges.
    estimated_bin = floor((km - low) / width)
    correction = (
        when(km < estimated_bin * width + low, -1)
        .when(km >= (estimated_bin + 1) * width + low, 1)
        .otherwise(0)
    )
    edges = [
        (index * width + low, index * width + low + width) for index in range(bins)
    ]
    return edges, when(km > 0, least(estimated_bin + correction, lit(bins - 1)))


def compute_distance_stats(routes: DataFrame) -> DataFrame:
    """Compute mean, min and max distance in one pass, including zeros. The result is empty if none is positive."""
    km = col("distance_km")
    stats = routes.agg(
        avg(km).alias("mean_km"), F.min(km).alias("min_km"), F.max(km).alias("max_km")
    )
    return stats.filter(col("max_km") > 0)


def compute_distance_median(routes: DataFrame) -> DataFrame:
    """Return one row with the exact median of all distances, including zeros."""
    return create_literal_df(
        routes.sparkSession,
        [(profile_distances(routes, bins=0).all.median,)],
        "median_km double",
    )


def compute_histogram_markers(routes: DataFrame) -> DataFrame:
    """Return one row with the histogram markers: the mean and exact median of the positive distances."""
    return profile_distances(routes, bins=0).markers(routes.sparkSession)


def compute_distance_histogram(
    routes: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count positive distances in equal-width bins over their range. The result is empty if there are none.

    Each bin includes its lower edge, and the last also includes its upper edge. Empty bins are listed. If all
    distances are equal, the bins span half a kilometre on either side.
    """
    return profile_distances(routes, bins, medians=False).histogram(routes.sparkSession)


def default_distance_bands() -> dict[str, Column]:
    """Return the standard short-haul and medium-haul distance bands, which overlap."""
    km = col("distance_km")
    return {
        "under_1500": km < 1500,
        "under_3000": km < 3000,
        "500_to_2000": km.between(500, 2000),
    }


def compute_distance_band_share(
    routes: DataFrame, bands: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute the count and percentage of routes in each band. ``bands`` maps band names to predicates."""
    counts = {
        name: count_if(predicate)
        for name, predicate in (bands or default_distance_bands()).items()
    }
    shares = (
        {
            "band": lit(name),
            "route_count": count,
            "share_pct": percent(count, F.count("*")),
        }
        for name, count in counts.items()
    )
    return routes.agg(explode_variants(*shares))


def get_longest_route(routes: DataFrame) -> DataFrame:
    """Return the longest route, comparing whole metres and breaking ties by the other output columns in order."""
    location_columns = [
        endpoint_column(role, name)
        for role in ENDPOINT_ROLES
        for name in ("name", "city", "country")
    ]
    output_columns = [*ROUTE_KEY, *location_columns]
    sort_keys = km_to_metres(col("distance_km")).desc(), *(
        asc_nulls_last(name) for name in output_columns
    )
    return routes.select(*output_columns, "distance_km").orderBy(*sort_keys).limit(1)
