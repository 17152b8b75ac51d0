"""Tests comparing proximity joins with brute-force results, focusing on spatial grid edge cases."""

import random
from itertools import combinations

import pytest

from routeloom.core.frames import create_literal_df
from routeloom.operators.spatial import find_pairs_within_distance, join_nearest
from tests.support import bag, collect_by_key, great_circle_km

PLACE_SCHEMA = "id long, latitude double, longitude double"


def generate_places(seed: int, count: int) -> list[tuple]:
    """Generate places clustered at a pole, the antimeridian and grid boundaries, plus a few scattered globally."""
    rng = random.Random(seed)

    def random_coordinates():
        latitude, longitude, spread = rng.choice(
            [
                (89.99, 0, 0.01),
                (0, 180, 0.02),
                (0, 0, 0.00003),
                (30, 90, 0.5),
                (45, 45, 0),
                (0, 0, 90),
            ]
        )
        lon_offset = (
            rng.uniform(-180, 180)
            if latitude > 89 or spread == 90
            else rng.uniform(-spread, spread)
        )
        return (
            latitude + rng.uniform(-spread, spread),
            (longitude + lon_offset + 180) % 360 - 180,
        )

    return [(place_id, *random_coordinates()) for place_id in range(count)]


def distance_metres(a: tuple, b: tuple) -> int:
    return int(great_circle_km(a[1:], b[1:]) * 1000 + 0.5)


@pytest.mark.parametrize("limit", [0, 1000, 9_000_000])
def test_finds_each_pair_within_distance_exactly_once(spark, limit):
    places = generate_places(1, 150)
    distances = (
        (a[0], b[0], distance_metres(a, b)) for a, b in combinations(places, 2)
    )
    expected = {pair: 1 for pair in distances if pair[2] <= limit}
    assert (
        bag(
            find_pairs_within_distance(
                create_literal_df(spark, places, PLACE_SCHEMA), "id", limit
            )
        )
        == expected
    )


@pytest.mark.parametrize("leaf_sites", [2, 64])
def test_join_nearest_matches_brute_force_and_breaks_ties_by_smallest_label(
    spark, leaf_sites
):
    points = generate_places(2, 150)
    sites = generate_places(3, 250)
    sites_df = create_literal_df(spark, sites, PLACE_SCHEMA).withColumnRenamed(
        "id", "site"
    )
    nearest_df = join_nearest(
        create_literal_df(spark, points, PLACE_SCHEMA), sites_df, "site", leaf_sites
    )
    expected = {
        point[0]: min((distance_metres(point, site), site[0]) for site in sites)
        for point in points
    }
    assert collect_by_key(nearest_df.select("id", "distance_m", "site")) == expected


def test_join_nearest_handles_antipodal_site_and_empty_sites(spark):
    points_df = create_literal_df(spark, [(1, 10.0, 20.0)], PLACE_SCHEMA)
    sites_df = create_literal_df(
        spark, [(2, -10.0, -160.0)], PLACE_SCHEMA
    ).withColumnRenamed("id", "site")
    assert join_nearest(points_df, sites_df, "site").first()[3:] == (2, 20_015_087)
    assert join_nearest(points_df, sites_df.limit(0), "site").first()[3:] == (
        None,
        None,
    )
