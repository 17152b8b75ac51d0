import csv
import io
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from routeloom.core.frames import create_literal_df
from routeloom.functions import csv_lines, display, geo, parsing
from tests.support import great_circle_km


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_evaluates_to(spark, column_fn, expected: dict, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_null_markers_require_exact_case_sensitive_match(spark):
    missing = dict.fromkeys(
        [None, "", "\\N", "NA", "#N/A N/A", "-1.#QNAN", "<NA>", "None"], True
    )
    assert_evaluates_to(
        spark,
        parsing.is_missing,
        missing | dict.fromkeys([" ", " NA", "na", "NAN", "none", "\\n", "0"], False),
    )


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "5.": 5.0,
        ".5": 0.5,
        " \t-1.5e+2\x0b": -150.0,
        "+0012": 12.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        ".",
        "7F",
        "1d",
        "inf",
        "Infinity",
        "NAN",
        "12,5",
        "0x1A",
        "1e",
        "1e999",
    ]
    non_ascii = ["１２", "\xa01", "1\u2028"]
    assert_evaluates_to(
        spark, parsing.parse_number, valid | dict.fromkeys(invalid + non_ascii)
    )


def test_parse_integer_truncates_toward_zero_with_64_bit_precision(spark):
    truncated = {
        "2.9": 2,
        "-2.9": -2,
        "12e0": 12,
        " +012 ": 12,
        "-.5": 0,
        "\x0c7\x0b": 7,
        "0" * 30 + "1": 1,
    }
    exact = {str(number): number for number in (2**53 + 1, 2**63 - 1, -(2**63))}
    invalid = [
        str(2**63),
        str(-(2**63) - 1),
        f"{2**63}.0",
        "1e19",
        "1e999",
        "two",
        "1d",
        "\x011",
        None,
    ]
    assert_evaluates_to(
        spark, parsing.parse_integer, truncated | exact | dict.fromkeys(invalid)
    )


def test_aircraft_types_are_split_on_spaces_only(spark):
    assert_evaluates_to(
        spark,
        parsing.aircraft_types,
        {" b  a b ": ["b", "a"], "a\tb A": ["a\tb", "A"], " ": [], None: None},
    )


def fields_of(line):
    fields = csv_lines.split_fields(line)
    return when(~csv_lines.has_bad_quote(fields), fields)


def test_split_fields_enforces_strict_quoting(spark):
    # The malformed quotes are synthetic test data.
    malformed = dict.fromkeys(['"open', 'a,"b"c', '"a" ,b', '"a""', 'a,"'])
    valid = {
        "a,,b,": ["a", "", "b", ""],
        '"a,""b""",c': ['a,"b"', "c"],
        'a"b, "c",""': ['a"b', ' "c"', ""],
        '"back\\",x': ["back\\", "x"],
        '"",,""""': ["", "", '"'],
        '"🛫\u2028",': ["🛫\u2028", ""],
    }
    assert_evaluates_to(spark, fields_of, valid | malformed)


def test_very_long_lines_do_not_overflow_the_stack(spark):
    text = 'a,"' * 100_000
    lines = ['"' + text.replace('"', '""') + '"', '"a",' * 100_000 + "b"]
    assert evaluate(spark, fields_of, lines) == [[text], ["a"] * 100_000 + ["b"]]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text('a,"\\ é', min_size=1, max_size=10), min_size=100, max_size=200)
)
def test_split_fields_matches_strict_csv_reader(spark, lines):
    def parse_line(line):
        try:
            return next(csv.reader(io.StringIO(line), strict=True))
        except csv.Error:
            return None

    assert evaluate(spark, fields_of, lines) == [parse_line(line) for line in lines]


def compute_distances(spark, point_pairs) -> list:
    df = create_literal_df(
        spark,
        point_pairs,
        "a_latitude double, a_longitude double, b_latitude double, b_longitude double",
    )
    return [
        row[0]
        for row in df.select(
            geo.haversine_km(geo.position("a_"), geo.position("b_"))
        ).collect()
    ]


def test_known_distances(spark):
    point_pairs = [
        (0, 0, 0, 90),
        (0, 0, 0, 180),
        (0, 179.5, 0, -179.5),
        (12.3, 45.6, 12.3, 45.6),
        (None, 0, 0, 0),
    ]
    *distances, same_point_distance, null_input_distance = compute_distances(
        spark, point_pairs
    )
    assert distances == pytest.approx([10007.543, 20015.087, 111.195], abs=1e-3)
    assert (same_point_distance, null_input_distance) == (0, None)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.floats(-400, 400)] * 4), min_size=30, max_size=60))
def test_distance_is_symmetric_bounded_and_accurate_for_any_coordinates(
    spark, point_pairs
):
    point_pairs = point_pairs + [
        (lat, lon, -lat, lon + 180) for lat, lon, _, _ in point_pairs
    ]
    forward_km = compute_distances(spark, point_pairs)
    reverse_km = compute_distances(spark, [pair[2:] + pair[:2] for pair in point_pairs])
    assert forward_km == reverse_km
    assert all(0 <= km <= math.pi * 6371 for km in forward_km)
    assert forward_km == pytest.approx(
        [great_circle_km(pair[:2], pair[2:]) for pair in point_pairs], abs=1e-3
    )


def test_formatted_numbers_round_half_even_and_are_never_truncated(spark):
    assert_evaluates_to(
        spark,
        display.grouped_digits,
        {0.5: "0", 1.5: "2", 2.5: "2", 1234567.0: "1,234,567", None: None},
        "double",
    )
    assert_evaluates_to(
        spark,
        lambda value: display.grouped_digits(value, 1),
        {6.25: "6.2", 100.0: "100.0"},
        "double",
    )
    assert_evaluates_to(
        spark,
        lambda value: display.grouped_digits(value, min_width=5),
        {7: "    7", 13021: "13,021"},
        "long",
    )
    assert_evaluates_to(
        spark,
        lambda text: display.fixed_width(text, 3),
        {"🛫": "🛫  ", "🛫" * 4: "🛫" * 3, "": "   "},
    )
