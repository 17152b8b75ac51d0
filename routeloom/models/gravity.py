"""A gravity model of routes between countries: route counts increase with country size and decrease with distance."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log

from routeloom.core.frames import create_literal_df
from routeloom.core.storage import Workspace, write_table
from routeloom.schemas import ENDPOINT_ROLES


def _regression_terms() -> dict[str, Column]:
    log_terms = {
        f"log_{name}": log(name) for name in ("source_routes", "dest_routes", "mean_km")
    }
    return {"constant": lit(1.0), **log_terms}


def international_flows(routes: DataFrame) -> DataFrame:
    """Compute route count and mean distance per ordered pair of distinct countries, plus each side's route total."""
    international = routes.filter(col("source_country") != col("dest_country"))
    flows = international.groupBy("source_country", "dest_country")
    flows = flows.agg(
        count("*").alias("route_count"), avg("distance_km").alias("mean_km")
    )
    # Window partitions stay small: at most one row per country.
    route_totals = {
        f"{role}_routes": F.sum("route_count").over(
            Window.partitionBy(f"{role}_country")
        )
        for role in ENDPOINT_ROLES
    }
    return flows.filter(col("mean_km") > 0).withColumns(route_totals)


def fit(flows: DataFrame) -> dict[str, float]:
    """Fit a least-squares regression for the logarithm of ``route_count`` and return its coefficients.

    The normal equations are aggregated in Spark and solved with a pseudo-inverse, which handles collinear terms.
    """
    terms = _regression_terms()
    factors = [*terms.values(), log("route_count")]
    sums = flows.agg(
        *(F.sum(term * factor) for term in terms.values() for factor in factors)
    ).first()
    moments = np.array([value or 0.0 for value in sums]).reshape(
        len(terms), len(factors)
    )
    coefficients = np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-13)[0]
    return dict(zip(terms, coefficients.tolist()))


def gravity_model(routes: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the model. A ``service_ratio`` above 1 marks a country pair with more routes than expected."""
    spark = routes.sparkSession
    flows = Workspace(spark, "gravity").save(international_flows(routes))
    coefficients = fit(flows)
    model = create_literal_df(
        spark, list(coefficients.items()), "term string, coefficient double"
    )
    write_table(model.coalesce(1), model_path)
    expected_routes = exp(
        sum(term * coefficients[name] for name, term in _regression_terms().items())
    )
    prediction_cols = {
        "expected_routes": expected_routes,
        "service_ratio": col("route_count") / expected_routes,
    }
    return flows.withColumns(prediction_cols).drop("source_routes", "dest_routes")
