"""End-to-end tests from feed files to reports, on a network small enough to verify by hand."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from routeloom.core.frames import create_literal_df
from routeloom.core.storage import write_table
from routeloom.errors import MalformedFeedError, UnusableFeedError
from routeloom.operators import cleaning, distances, quality, rankings, summary
from routeloom.operators.merging import merge_routes
from routeloom.schemas import MERGED_ROUTES, RAW_ROUTES
from routeloom.sources import feeds
from routeloom.sources.feed_audit import audit_feeds
from tests.odd_data import AIRPORT_LINES, ROUTE_LINES
from tests.support import bag, collect_by_key, write_lines

QUARTER, HALF = 10007.543, 20015.087


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feeds")
    airports_df = feeds.scan_raw_airports(
        spark, write_lines(folder / "airports.csv", AIRPORT_LINES)
    )
    return airports_df, feeds.scan_raw_routes(
        spark, write_lines(folder / "routes.csv", ROUTE_LINES)
    )


@pytest.fixture(scope="module")
def routes(raw, tmp_path_factory):
    merged_df = merge_routes(
        cleaning.clean_routes(raw[1]), cleaning.clean_airports(raw[0])
    )
    return distances.with_distance(
        write_table(merged_df, str(tmp_path_factory.mktemp("merged")))
    )


def test_airport_parsing_handles_quotes_and_invalid_numbers(raw):
    beta_airport = collect_by_key(cleaning.clean_airports(raw[0]))[2]
    assert beta_airport == (
        'Beta "East", Intl',
        "B-town",
        "Xland",
        None,
        "XBBB",
        0.0,
        90.0,
        None,
    )


def test_cleaning_funnel_counts_rows_per_step(raw):
    assert collect_by_key(quality.compute_cleaning_funnel(*raw)) == {
        1: ("airport_identity", 7, 5, 2),
        2: ("airport_coordinates", 5, 4, 1),
        3: ("route_ids_present", 10, 9, 1),
        4: ("route_ids_numeric", 9, 8, 1),
        5: ("route_endpoints", 8, 5, 3),
    }


def test_route_orphaned_at_both_endpoints_is_counted_as_removed_once(raw):
    counts_df = quality.count_orphan_routes(
        cleaning.clean_routes(raw[1]), cleaning.clean_airports(raw[0])
    )
    assert counts_df.collect() == [(8, 2, 2, 1, 3, 5)]


def test_merged_routes_match_serving_schema(routes):
    assert routes.drop("distance_km").schema == MERGED_ROUTES


def test_rankings_break_ties_by_key_skip_nulls_and_group_airports_by_name(routes):
    assert rankings.get_top_airlines(routes).drop("label").collect() == [
        (1, "Unknown", 2),
        (2, "ZA", 2),
        (3, "ZB", 1),
    ]
    assert (
        rankings.get_top_airlines(routes.repartition(5), k=1).first().airline
        == "Unknown"
    )
    assert bag(rankings.get_top_countries(routes), "source_country", "route_count") == {
        ("Xland", 4): 1
    }
    busiest_df = rankings.get_busiest_airports(routes).select("label", "route_count")
    assert collect_by_key(busiest_df) == {"Alpha": 4, 'Beta "East", Intl': 1}
    assert (
        rankings.get_busiest_airports(routes, key="source_airport_id")
        .first()
        .route_count
        == 3
    )


def test_zero_distances_are_included_in_summary_but_not_histogram_markers(routes):
    expected = (5, 3, 3, 3, 1, 4, 80.0, QUARTER, QUARTER, 0, HALF)
    assert tuple(summary.compute_network_summary(routes).first()) == pytest.approx(
        expected, abs=1e-3
    )
    assert tuple(distances.compute_histogram_markers(routes).first()) == pytest.approx(
        (12509.429, QUARTER), abs=1e-3
    )


def test_histogram_includes_empty_bins_and_max_value(routes):
    counts = collect_by_key(
        distances.compute_distance_histogram(routes).select("bin", "route_count")
    )
    assert counts == dict.fromkeys(range(50), 0) | {0: 3, 49: 1}


def test_histogram_of_equal_distances_spans_one_km(spark):
    bins = collect_by_key(
        distances.compute_distance_histogram(
            create_literal_df(spark, [(100.0,)] * 3, "distance_km double")
        )
    )
    assert (bins[0][0], bins[49][1], bins[25][2]) == (99.5, pytest.approx(100.5), 3)


def test_distance_on_bin_edge_is_assigned_to_upper_bin(spark):
    bin_width = (0.7 - 0.1) / 50
    rows = [(0.1 + i * bin_width,) for i in range(50)] + [
        (0.7,),
        (float("nan"),),
        (None,),
    ]
    histogram_df = distances.compute_distance_histogram(
        create_literal_df(spark, rows, "distance_km double")
    )
    assert collect_by_key(histogram_df.select("bin", "route_count")) == dict.fromkeys(
        range(49), 1
    ) | {49: 2}


def test_distance_stats_are_empty_when_all_distances_are_zero(routes):
    zero_distance_df = routes.filter(col("distance_km") == 0)
    assert distances.compute_distance_histogram(zero_distance_df).isEmpty()
    assert distances.compute_distance_stats(zero_distance_df).isEmpty()
    assert summary.compute_network_summary(zero_distance_df).first()[-4:] == (None,) * 4


# The unparseable IDs and malformed lines below are synthetic test data.
def test_unparseable_airport_id_raises_even_if_row_would_be_dropped(spark, tmp_path):
    raw = feeds.scan_raw_airports(
        spark,
        write_lines(tmp_path / "a.csv", [*AIRPORT_LINES, "abc,Named,,,,,north,1"]),
    )
    stored_df = write_table(raw, str(tmp_path / "stored"))
    with pytest.raises(SparkRuntimeException, match="Unreadable airport_id"):
        cleaning.clean_airports(stored_df).select("name").collect()
    with pytest.raises(Exception, match="Unreadable airport_id"):
        quality.compute_cleaning_funnel(
            stored_df, create_literal_df(spark, [], RAW_ROUTES)
        ).collect()
    assert cleaning.clean_airports(stored_df, strict=False).count() == 4
    assert bag(quality.find_rejected_airports(stored_df), "reason")[("bad_id",)] == 1


def test_unnamed_airport_with_unparseable_id_is_dropped_without_error(spark, tmp_path):
    raw = feeds.scan_raw_airports(
        spark,
        write_lines(tmp_path / "a.csv", [*AIRPORT_LINES, "abc", "abc,NA,,,,,1,1"]),
    )
    assert (
        cleaning.clean_airports(write_table(raw, str(tmp_path / "stored"))).count() == 4
    )


def test_scan_pads_short_lines_and_skips_blank_lines(spark, tmp_path):
    raw = feeds.scan_raw_routes(
        spark, write_lines(tmp_path / "r.csv", ["ZA, 1 \r", "", " \t"])
    )
    assert raw.collect() == [("ZA", " 1 ", *[None] * 7)]


@pytest.mark.parametrize("line", ["ZA,1,A,1,B,2,,0,320,", 'ZA,1,"A,1,B,2'])
def test_scan_raises_on_malformed_line(spark, tmp_path, line):
    with pytest.raises(MalformedFeedError):
        feeds.scan_raw_routes(
            spark, write_lines(tmp_path / "r.csv", [*ROUTE_LINES, line])
        )


def test_scan_raises_on_missing_feed(spark, tmp_path):
    with pytest.raises(UnusableFeedError):
        feeds.scan_raw_routes(spark, str(tmp_path / "absent.csv"))


def test_audit_validates_feed_size_by_character_and_line_count(spark, tmp_path):
    lines_by_feed = {
        "empty": [],
        "small": ["é" * 8] * 111,
        "short": ["x" * 20] * 99,
        "enough": ["x" * 9] * 100,
    }
    paths = {
        name: write_lines(tmp_path / name, lines)
        for name, lines in lines_by_feed.items()
    }
    assert collect_by_key(
        audit_feeds(spark, paths | {"absent": str(tmp_path / "absent")})
    ) == {
        "absent": (0, 0, 0, "missing"),
        "empty": (0, 0, 0, "missing"),
        "small": (111, 999, 1887, "too_small"),
        "short": (99, 2079, 2079, "too_few_lines"),
        "enough": (100, 1000, 1000, "ok"),
    }
