"""Data quality checks for cleaning and merging: rejection counts, rejected rows and id recovery."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnan,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from routeloom.core.frames import (
    combine_single_rows,
    with_columns_evaluated_once,
    explode_variants,
    union_all,
)
from routeloom.core.joins import lookup_join
from routeloom.errors import DataCheckError
from routeloom.functions.aggregates import percent, total
from routeloom.functions.parsing import parse_integer
from routeloom.operators import cleaning
from routeloom.operators.distances import with_distance
from routeloom.operators.merging import join_endpoints, merge_routes
from routeloom.operators.summary import direct_route_aggs, distinct_count_aggs
from routeloom.schemas import (
    AIRPORTS,
    ENDPOINT_ROLES,
    ROUTE_ENDPOINT_COLUMNS,
    ROUTE_KEY,
)

# Cleaning rules in the order they are applied, each mapped to its rejection reasons.
AIRPORT_RULES = {
    "airport_identity": ["missing_id", "missing_name"],
    "airport_coordinates": ["bad_coordinates"],
}
ROUTE_RULES = {
    "route_ids_present": ["missing_id"],
    "route_ids_numeric": ["non_numeric_id"],
}


def require_non_empty(
    df: DataFrame, stage: str, error: type[DataCheckError] = DataCheckError
) -> DataFrame:
    """Return ``df``, or raise ``error`` naming the stage if it is empty. The scan stops at the first row."""
    if df.isEmpty():
        raise error(f"No rows in {stage}")
    return df


def rejection_count_aggs(rules: Mapping[str, Sequence[str]]) -> list[Column]:
    """Build aggregates over ``reason``: the ``rows_in`` total and a rejected row count named after each rule."""
    rejected_counts = (
        count_if(col("reason").isin(*reasons)).alias(rule)
        for rule, reasons in rules.items()
    )
    return [count("*").alias("rows_in"), *rejected_counts]


def compute_cleaning_funnel(
    raw_airports: DataFrame, raw_routes: DataFrame
) -> DataFrame:
    """Count the input, kept and removed rows for each cleaning rule and for the merge.

    Like cleaning itself, this fails on a named airport with an unparseable id.
    """
    airports = raw_airports.select(cleaning.airport_rejection().alias("reason"))
    airports = airports.filter(
        assert_true(
            ~col("reason").eqNullSafe("bad_id"), "Unreadable airport_id"
        ).isNull()
    )
    routes = raw_routes.select(cleaning.route_rejection().alias("reason"))
    orphan_counts = count_orphan_routes(
        cleaning.clean_routes(raw_routes), cleaning.clean_airports(raw_airports)
    )
    stages = (
        airports.agg(*rejection_count_aggs(AIRPORT_RULES)),
        routes.agg(*rejection_count_aggs(ROUTE_RULES)),
        orphan_counts.select("joined_rows", "removed_rows").toDF(
            "rows_in", "route_endpoints"
        ),
    )
    rule_order = [rule for stage in stages for rule in stage.columns[1:]]
    return union_all(_build_funnel_steps(stage, rule_order) for stage in stages)


def _build_funnel_steps(
    rejected_counts: DataFrame, rule_order: Sequence[str]
) -> DataFrame:
    steps, rows_in = [], col("rows_in")
    for rule in rejected_counts.columns[1:]:
        rows_kept = rows_in - col(rule)
        step = {
            "step": lit(rule_order.index(rule) + 1).cast("long"),
            "rule_name": lit(rule),
        }
        steps.append(
            {**step, "rows_in": rows_in, "rows_kept": rows_kept, "rows_removed": rule}
        )
        rows_in = rows_kept
    return rejected_counts.select(explode_variants(*steps))


def compute_quality_metrics(raw_routes: DataFrame, merged: DataFrame) -> DataFrame:
    """Return one row with the raw feed's retention rate and the serving table's coverage metrics."""
    coverage_columns = {
        "airlines": "airline",
        "source_airports": "source_airport_id",
        "source_countries": "source_country",
    }
    valid_distance_count = count_if(
        col("distance_km").isNotNull() & ~isnan("distance_km")
    )
    merged_metrics = with_distance(merged).agg(
        count("*").alias("valid_routes"),
        *distinct_count_aggs(coverage_columns),
        *direct_route_aggs(),
        percent(valid_distance_count, count("*")).alias("distance_pct"),
    )
    metrics = combine_single_rows(
        raw_routes.agg(count("*").alias("input_routes")), merged_metrics
    )
    retention = percent(col("valid_routes"), col("input_routes")).alias("retention_pct")
    return metrics.select(
        "input_routes",
        "valid_routes",
        retention,
        *coverage_columns,
        "direct_pct",
        "distance_pct",
    )


def find_rejected_airports(raw_airports: DataFrame) -> DataFrame:
    """Return the unmodified raw airport rows rejected by cleaning, each with its ``reason``."""
    return with_columns_evaluated_once(
        raw_airports, reason=cleaning.airport_rejection()
    ).filter(col("reason").isNotNull())


def find_unmatched_routes(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per route dropped by the merge, with a ``reason`` identifying the unmatched endpoint."""
    has_source, has_dest = (_is_known(role) for role in ENDPOINT_ROLES)
    reason = (
        when(has_source, "unknown_dest")
        .when(has_dest, "unknown_source")
        .otherwise("unknown_both")
    )
    unmatched = join_endpoints(routes, _copies(airports)).filter(
        ~has_source | ~has_dest
    )
    return unmatched.select(*routes.columns, reason.alias("reason"))


def find_rejected_routes(raw_routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the unmodified raw route rows rejected by cleaning or the merge, each with its ``reason``."""
    # Unparseable ids become null here, so rows rejected by cleaning are also unmatched.
    parsed_ids = (
        parse_integer(col(name)).alias(name) for name in ROUTE_ENDPOINT_COLUMNS
    )
    rejected = find_unmatched_routes(
        raw_routes.select(struct("*").alias("raw"), *parsed_ids), airports
    )
    return rejected.select("raw.*", "reason").withColumn(
        "reason", coalesce(cleaning.route_rejection(), "reason")
    )


def recover_route_ids(raw_routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return routes rejected by cleaning, backfilling missing or invalid ids from unambiguous airport codes."""
    codes = airports.select(
        "airport_id", explode(array("iata", "icao")).alias("code")
    ).dropna()
    code_lookup = codes.groupBy("code").agg(
        F.min("airport_id").alias("first"), F.max("airport_id").alias("last")
    )
    code_lookup = code_lookup.filter(col("first") == col("last")).select(
        "code", "first"
    )

    output_columns = [
        "airline",
        "source_airport",
        "dest_airport",
        *ROUTE_ENDPOINT_COLUMNS,
    ]
    rejected = cleaning.normalize_nulls(
        raw_routes.filter(cleaning.route_rejection().isNotNull()).select(
            *output_columns
        )
    )
    routes = cleaning.default_airline(
        cleaning.cast_ids(rejected, ROUTE_ENDPOINT_COLUMNS, strict=False)
    )
    for role in ENDPOINT_ROLES:
        code_column = f"{role}_airport"
        id_column = f"{role}_airport_id"
        routes = lookup_join(
            routes,
            code_lookup.toDF(code_column, "owner"),
            code_column,
            "left",
            skewed_like=rejected,
        )
        routes = routes.withColumn(id_column, coalesce(id_column, "owner")).drop(
            "owner"
        )
    is_recovered = (
        col("source_airport_id").isNotNull() & col("dest_airport_id").isNotNull()
    )
    return routes.select(*output_columns, is_recovered.alias("recovered"))


def _copies(airports: DataFrame) -> DataFrame:
    """Count rows per airport id. Joining these counts gives the merge's cardinality without running it."""
    return airports.groupBy("airport_id").agg(count("*").alias("copies"))


def _is_known(role: str) -> Column:
    return col(f"{role}_copies").isNotNull()


def orphan_count_aggs(
    has_source: Column, has_dest: Column, weight: Column
) -> list[Column]:
    """Build merge audit aggregates. A route with neither airport counts as one removal and as missing at both ends."""
    predicates = {
        "joined_rows": lit(True),
        "missing_source": ~has_source,
        "missing_dest": ~has_dest,
        "missing_both": ~has_source & ~has_dest,
        "removed_rows": ~has_source | ~has_dest,
        "complete_rows": has_source & has_dest,
    }
    return [
        total(when(predicate, weight)).alias(name)
        for name, predicate in predicates.items()
    ]


def count_orphan_routes(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row counting the joined routes that are complete or missing a source, a destination or both."""
    joined = join_endpoints(routes.select(*ROUTE_ENDPOINT_COLUMNS), _copies(airports))
    joined_rows = coalesce("source_copies", lit(1)) * coalesce("dest_copies", lit(1))
    return joined.agg(
        *orphan_count_aggs(_is_known("source"), _is_known("dest"), joined_rows)
    )


def _explode_distinct_endpoints(joined: DataFrame) -> DataFrame:
    """Explode each route into one row per distinct endpoint, with its ``airport_id`` and ``copies``."""
    endpoint_variants = (
        {
            "role": lit(role),
            "airport_id": f"{role}_airport_id",
            "copies": f"{role}_copies",
        }
        for role in ENDPOINT_ROLES
    )
    is_loop = col("source_airport_id") == col("dest_airport_id")
    return joined.select("*", explode_variants(*endpoint_variants)).filter(
        ~is_loop | (col("role") == "source")
    )


def find_missing_airports(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Find ids referenced by routes but missing from ``airports``, with counts of affected routes and airlines."""
    joined = join_endpoints(routes.select(*ROUTE_KEY), _copies(airports))
    unmatched_endpoints = _explode_distinct_endpoints(
        joined.filter(~_is_known("source") | ~_is_known("dest"))
    ).filter(col("copies").isNull())
    return unmatched_endpoints.groupBy("airport_id").agg(
        count_if(col("source_airport_id") == col("airport_id")).alias("as_source"),
        count_if(col("dest_airport_id") == col("airport_id")).alias("as_dest"),
        count("*").alias("lost_routes"),
        count_distinct("airline").alias("airlines"),
    )


def find_duplicate_airport_ids(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Find duplicate airport ids, with their distinct row counts and the fan-out they cause in the serving table."""
    versions = airports.groupBy(*AIRPORTS.names).count().groupBy("airport_id")
    id_counts = versions.agg(
        F.sum("count").alias("row_count"), count("*").alias("versions")
    )
    merged_rows = col("source_copies") * col("dest_copies")
    fanout_routes = merge_routes(
        routes.select(*ROUTE_ENDPOINT_COLUMNS), _copies(airports)
    ).filter(merged_rows > 1)
    fanout_by_id = (
        _explode_distinct_endpoints(fanout_routes)
        .filter(col("copies") > 1)
        .groupBy("airport_id")
    )
    fanout_by_id = fanout_by_id.agg(
        count("*").alias("route_count"), F.sum(merged_rows).alias("merged_rows")
    )
    duplicates = id_counts.filter(col("row_count") > 1).join(
        fanout_by_id, "airport_id", "left"
    )
    return duplicates.fillna(0, ["route_count", "merged_rows"])


def to_non_null_flags(df: DataFrame, *keys: str) -> DataFrame:
    """Replace non-null values outside ``keys`` with true, since :func:`reconcile` only checks for nulls."""
    return df.withColumns(
        {name: when(isnotnull(name), True) for name in df.columns if name not in keys}
    )


def reconcile(
    expected: DataFrame, actual: DataFrame, weight_column: str | None = None
) -> DataFrame:
    """Compare expected and actual row counts and non-null counts for each column of ``actual``.

    ``weight_column`` names a column of ``expected`` holding the number of rows that each row represents.
    """

    def compute_counts(
        df: DataFrame, prefix: str, weight_column: str | None = None
    ) -> DataFrame:
        weight = col(weight_column) if weight_column else lit(1)
        non_null_flags = (
            isnotnull(name) if name in df.columns else lit(False)
            for name in actual.columns
        )
        non_null_counts = (
            total(when(is_non_null, weight)) for is_non_null in non_null_flags
        )
        return df.agg(
            total(weight).alias(f"{prefix}_rows"),
            array(*non_null_counts).alias(f"{prefix}_counts"),
        )

    column_names = posexplode(lit(actual.columns)).alias("place", "column_name")
    column_counts = combine_single_rows(
        compute_counts(expected, "expected", weight_column),
        compute_counts(actual, "actual"),
    ).select("*", column_names)
    comparison = column_counts.select(
        (col("place") + 1).cast("long").alias("ordinal"),
        "column_name",
        "expected_rows",
        "actual_rows",
        *(
            get(f"{prefix}_counts", "place").alias(f"{prefix}_filled")
            for prefix in ("expected", "actual")
        ),
    )
    row_counts_match = col("expected_rows") == col("actual_rows")
    return comparison.withColumn(
        "ok", row_counts_match & (col("expected_filled") == col("actual_filled"))
    )
