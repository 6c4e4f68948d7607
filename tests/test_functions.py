import csv
import io
from math import exp, inf, isnan, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lanetide.functions import clock, geo, numeric, text


@pytest.fixture(scope="module")
def evaluate(table):
    def evaluate_expression(column_fn, values, data_type):
        df = table([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate_expression


def test_minute_of_day_parses_valid_times(evaluate):
    assert evaluate(clock.minute_of_day, ["0:0", "7", "07:05", "23:45"], "string") == [
        0,
        420,
        425,
        1425,
    ]


def test_minute_of_day_returns_null_for_invalid_times(evaluate):
    invalid_times = [
        None,
        "",
        "24:00",
        "7:60",
        "9:",
        ":30",
        "18.30",
        " 7:00",
        "7:00\n",
        "7:00:00",
        "-1:15",
        "007",
        "７",
    ]
    assert evaluate(clock.minute_of_day, invalid_times, "string") == [None] * len(
        invalid_times
    )


def test_hour_range_wraps_around_midnight(evaluate):
    assert evaluate(
        lambda hour: clock.in_hour_range(hour, clock.NIGHT_HOURS),
        [21, 22, 0, 5, 6],
        "int",
    ) == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_geohash_centres_are_exact(evaluate):
    assert evaluate(geo.geohash_centre, ["ezs42", "w283fw", "g1"], "string") == [
        (42.60498046875, -5.60302734375),
        (3.15582275390625, 101.7169189453125),
        (53.4375, -39.375),
    ]


def test_long_geohash_converges_to_corner(evaluate):
    assert evaluate(geo.geohash_centre, ["z" * 500, "0" * 500], "string") == [
        (90.0, 180.0),
        (-90.0, -180.0),
    ]


def test_geohash_validity(evaluate):
    assert (
        evaluate(
            geo.is_geohash,
            ["w283", "W283", "w283 ", "w283\n", "ail", "", None],
            "string",
        )
        == [True] + [False] * 6
    )


def test_great_circle_distance(evaluate):
    distances = evaluate(
        lambda lon: geo.great_circle_km(lit(0.0), lit(0.0), lit(0.0), lon),
        [0.0, 1.0, 180.0],
        "double",
    )
    assert distances == pytest.approx([0, 111.194927, 20015.086796])


def test_clip_preserves_null_and_nan(evaluate):
    *clipped, null_result, nan_result = evaluate(
        lambda value: numeric.clip(value, 0.0, 1.0),
        [-inf, -0.1, 0.5, 1.2, inf, None, nan],
        "double",
    )
    assert clipped == [0, 0, 0.5, 1, 1]
    assert null_result is None
    assert isnan(nan_result)


def test_band_upper_bounds_are_inclusive(evaluate):
    assert evaluate(
        lambda value: numeric.band(value, (5, 15)),
        [5.0, 5.1, 15.0, 15.1, None],
        "double",
    ) == [0, 1, 1, None, None]


def test_doubles_round_trip_through_sql_literals_and_constant_arrays(spark):
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, inf, None]
    assert (
        list(spark.range(1).selectExpr(*map(numeric.sql_double, values)).first())
        == values
    )
    assert spark.range(1).select(numeric.constant_array(values)).first()[0] == values


def test_kolmogorov_tail_matches_series_expansion(evaluate):
    points = [0.05, 0.4, 0.999, 1.0, 1.63, 6.0]
    expected = [
        2 * sum((-1) ** (k - 1) * exp(-2 * k * k * z * z) for k in range(1, 2000))
        for z in points
    ]
    assert evaluate(numeric.kolmogorov_tail, [0.0, *points], "double") == pytest.approx(
        [1, *expected], abs=1e-13
    )


def test_strip_removes_all_leading_and_trailing_whitespace(evaluate):
    padded = [f"{space}a b{space}" for space in text.WHITE_SPACE]
    assert set(evaluate(text.strip, padded, "string")) == {"a b"}
    assert evaluate(text.strip, ["\N{ZERO WIDTH SPACE}à", " \t"], "string") == [
        "\N{ZERO WIDTH SPACE}à",
        "",
    ]


def test_csv_fields(evaluate):
    lines = [
        "a,,b,",
        '"a,b","say ""hi""",""',
        'in"side,x',
        '"open,x',
        '"closed"early,x',
    ]
    assert evaluate(text.csv_fields, lines, "string") == [
        ["a", "", "b", ""],
        ["a,b", 'say "hi"', ""],
        ['in"side', "x"],
        None,
        None,
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"é\\', max_size=4), min_size=1, max_size=4),
        min_size=50,
        max_size=50,
    )
)
def test_csv_fields_round_trips_standard_quoting(evaluate, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert evaluate(text.csv_fields, buffer.getvalue().splitlines(), "string") == rows


def test_csv_fields_parses_very_long_fields(evaluate):
    assert evaluate(text.csv_fields, ['1,"' + 'a,""' * 50_000 + '"'], "string") == [
        ["1", 'a,"' * 50_000]
    ]


def test_number_parsing_is_strict(evaluate):
    raw_values = [" +12 ", "2.5", "1e3", "2147483648", "1d", "inf", "0x10", "\t1"]
    assert (
        evaluate(lambda value: text.parse_number(value, "int"), raw_values, "string")
        == [12] + [None] * 7
    )
    assert (
        evaluate(lambda value: text.parse_number(value, "double"), raw_values, "string")
        == [12, 2.5, 1000, 2**31] + [None] * 4
    )
