"""Tests for route density against finely sampled arcs, and for consolidating duplicate airports."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from routeloom.core.frames import create_literal_df
from routeloom.operators.corridors import route_density_map
from routeloom.plans.consolidate import consolidate_airports
from routeloom.queries import places
from routeloom.queries.inputs_sql import MERGED_CTE
from routeloom.schemas import AIRPORTS, ROUTES
from tests.support import (
    make_airport,
    bag,
    collect_by_key,
    great_circle_km,
    open_duckdb,
    make_route,
    vector,
)


def sample_arc_cells(arc_counts: Counter, step_km: float) -> Counter:
    km_by_cell = Counter()
    for (start, end), route_count in arc_counts.items():
        if km := great_circle_km(start, end):
            steps = math.ceil(km / step_km)
            angles = (np.arange(steps) + 0.5) / steps * km / 6371
            x, y, z = np.outer(vector(*start), np.sin(km / 6371 - angles)) + np.outer(
                vector(*end), np.sin(angles)
            )
            lat, lon = np.floor(
                np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
            ).astype(int)
            for cell, count in zip(
                *np.unique(lat * 360 + lon + 180, return_counts=True)
            ):
                km_by_cell[cell // 360, cell % 360 - 180] += (
                    route_count * km * count / steps
                )
    return km_by_cell


def compute_density(spark, arcs: list[tuple]) -> dict:
    airports = [
        make_airport(2 * i + endpoint, *arc[endpoint])
        for i, arc in enumerate(arcs)
        for endpoint in (0, 1)
    ]
    routes = [make_route(2 * i, 2 * i + 1) for i in range(len(arcs))]
    density_df = route_density_map(
        create_literal_df(spark, routes, ROUTES),
        create_literal_df(spark, airports, AIRPORTS),
    )
    return {(lat, lon): km for lat, lon, km in density_df.collect()}


def test_density_matches_sampled_arcs_including_antimeridian_and_poles(spark):
    rng = random.Random(1)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    over_poles = [((80, 10.5), (70, -169.5)), ((-85, 0.5), (-85, -179.4))]
    at_poles = [((90, 33), (88.5, 7.5)), ((-60, 20.5), (-90, 0))]
    over_antimeridian = [
        ((10.2, 179.5), (9.7, -179.5)),
        ((9.7, -179.5), (10.2, 179.5)),
        ((45.3, -180), (45.6, 179.999)),
    ]
    short_arcs = [((5.5, 5.5), (5.5, 5.5)), ((1.5, 1.5), (1.5, 1.5001))]
    arcs = [
        *zip(points[::2], points[1::2]),
        *over_poles,
        *at_poles,
        *over_antimeridian,
        *short_arcs,
    ]
    actual = compute_density(spark, arcs)
    expected = sample_arc_cells(Counter(arcs), step_km=0.05)
    assert {
        cell: actual.get(cell, 0) for cell in expected | Counter(actual)
    } == pytest.approx(
        {cell: expected[cell] for cell in expected | Counter(actual)}, abs=0.2
    )


def test_density_counts_cell_boundary_segments_once_and_excludes_invalid_routes(spark):
    boundary_arcs = [
        ((0, 10), (0, 40)),
        ((10, 20), (50, 20)),
        ((5, 180), (25, -180)),
        ((80, 0), (80, 180)),
    ]
    invalid_arcs = [
        ((0, 0), (5, 5)),
        ((91, 5), (5, 5)),
        ((5, 181), (5, 5)),
        ((10, 10), (-10, -170)),
    ]
    km_by_cell = compute_density(spark, boundary_arcs + invalid_arcs)
    assert sum(km_by_cell.values()) == pytest.approx(
        sum(great_circle_km(*arc) for arc in boundary_arcs)
    )
    assert all(
        -90 <= lat < 90 and -180 <= lon < 180 and 0 < km < 112
        for (lat, lon), km in km_by_cell.items()
    )


def test_density_matches_sampled_arcs_on_supplied_dataset(spark, data_dir):
    endpoint_columns = (
        "(source_latitude, source_longitude), (dest_latitude, dest_longitude)"
    )
    arcs = (
        open_duckdb(data_dir)
        .sql(
            f"WITH {MERGED_CTE} SELECT {endpoint_columns} FROM merged WHERE distance_km <= 20000"
        )
        .fetchall()
    )
    valid_arcs = (
        arc
        for arc in arcs
        if all(abs(lat) <= 90 and abs(lon) <= 180 and (lat or lon) for lat, lon in arc)
    )
    expected = sample_arc_cells(
        Counter(tuple(sorted(arc)) for arc in valid_arcs), step_km=0.1
    )
    actual = Counter(
        {
            (lat, lon): km
            for lat, lon, km in places.route_density_map(spark, data_dir).collect()
        }
    )
    assert actual.total() == pytest.approx(expected.total())
    assert all(
        actual[cell] == pytest.approx(expected[cell], rel=0.01, abs=5)
        for cell in actual | expected
    )


def test_consolidates_nearby_same_name_airports_transitively(spark, tmp_path):
    chain = [make_airport(5 - step, 1 + 0.008 * step, name="Twin") for step in range(3)]
    other_airports = [
        make_airport(6, name="Twin"),
        make_airport(7, name="Other"),
        make_airport(8, 1.5, name="Twin"),
        make_airport(3, 50.0),
    ]
    routes_df = create_literal_df(
        spark,
        [
            make_route(5, 7),
            make_route(5, 7),
            make_route(4, 6),
            make_route(3, 8),
            make_route(8, 99),
        ],
        ROUTES,
    )
    result = consolidate_airports(
        routes_df,
        create_literal_df(spark, chain + other_airports, AIRPORTS),
        str(tmp_path),
    )
    assert collect_by_key(result.mapping) == {3: 3, 4: 3, 5: 3, 6: 3, 7: 7, 8: 8}
    assert bag(result.masters) == Counter([chain[2], *other_airports[1:3]])
    assert bag(result.routes) == Counter(
        [make_route(3, 7), make_route(3, 7), make_route(3, 3), make_route(3, 8)]
    )
    assert collect_by_key(result.overview())[6] == (*chain[2], 4, 1)
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "mapping",
        "masters",
        "routes",
    ]
