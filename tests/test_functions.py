"""Check column functions against hand-computed values and plain Python equivalents."""

import math
import random
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from areascore.config import STUDY_AREA
from areascore.functions import arrays, dates, geo, labels, measures, parsing, text
from tests.support import create_local_df

few_examples = settings(max_examples=5, deadline=None, database=None)


@pytest.fixture(scope="session")
def evaluate(spark):
    """Apply a column function to tuples of arguments that share one Spark data type."""

    def apply(function, data_type, arguments):
        rows = [row if isinstance(row, tuple) else (row,) for row in arguments]
        columns = [f"argument_{index}" for index in range(len(rows[0]))]
        df = create_local_df(
            spark, rows, ", ".join(f"{name} {data_type}" for name in columns)
        )
        return [row[0] for row in df.select(function(*map(F.col, columns))).collect()]

    return apply


TEXT_CASES = {
    text.suburb_name_key: {
        " Alder  Bay (NSW) ": "alder bay",
        "A   B": "a  b",
        "\t\xa0Château (nsw) (NSW)\n": "château",
        "Elm (Upper - NSW)": "elm (upper - nsw)",
        None: None,
    },
    text.source_name_key: {"\xa0Alder  Bay (NSW)\t": "alder  bay (nsw)", None: ""},
    text.strip: {
        "a b": "a b",
        "a\N{EM SPACE}": "a",
        "\x85~": "~",
        "é": "é",
        " ": "",
        "": "",
    },
    text.short_name: {"elm (upper) (nsw)": "elm", "elm(x)": "elm(x)"},
    text.clean_postcode: {
        "2026.0": "2026",
        "2000": "2000",
        "2.0.0": "2.0",
        "1.0\n": "1.0\n",
    },
    text.strip_code_token: {"SAL10SAL2": "102", "sal1": "sal1"},
    parsing.parse_number: {
        **{" 9.5e5 ": 950_000, "-.5": -0.5, "+7.": 7},
        **dict.fromkeys(
            ["", "POA", "NaN", "inf", "1,000", "15d", "0x1p4", "1e19", "5\n", "\t5"]
        ),
    },
    parsing.parse_whole_number: {
        "-12": -12,
        "+3": 3,
        **dict.fromkeys(["1.0", " 1", "9" * 20]),
    },
    parsing.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2023-02-29", "2023", "2023-1-5", "20230105", "0000-01-01"]),
        **dict.fromkeys(["2023-01-05\n", "2023-01-05 10:00", None]),
    },
    parsing.parse_clock_seconds: {
        **{"7:05:09": 25_509, "25:00:00": 90_000},
        **dict.fromkeys(["7:5:09", "07:60:00", "100:00:00", "07:05", None]),
    },
}
NUMBER_CASES = {
    parsing.round_to_whole: {1000.5: 1000, 1001.5: 1002, 1000.7: 1001},
    parsing.nan_to_null: {math.nan: None, 0.0: 0.0, None: None},
    measures.winsorize: {
        (0.0, 1.0, 9.0): 1,
        (10.0, 1.0, 9.0): 9,
        (None, 1.0, 9.0): None,
    },
    measures.clipped_score: {
        (3.0, 1.0, 9.0): 25,
        (None, 1.0, 9.0): None,
        (None, 7.0, 7.0): 50,
        (None, None, None): None,
    },
    measures.z_score: {
        (3.0, 1.0, 4.0): 0.5,
        (None, 1.0, 4.0): None,
        (None, 5.0, 0.0): 0,
    },
    measures.relative_change: {(3.0, 2.0): 0.5, (3.0, 0.0): None},
    labels.dollar_label: {
        1_050_000.5: "$1,050,000",
        1_050_001.5: "$1,050,002",
        None: None,
    },
    labels.decimal_label: {1234.25: "1234.2", 0.75: "0.8", -0.04: "0.0", None: None},
    labels.percent_label: {-0.005: "-0.5%", -0.0001: "0.0%", 0.052: "5.2%"},
    labels.minutes_label: {41.7: "42 min"},
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_functions(evaluate, function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, evaluate(function, "string", cases))) == cases


@pytest.mark.parametrize(
    "function", NUMBER_CASES, ids=lambda function: function.__name__
)
def test_numeric_functions(evaluate, function):
    cases = NUMBER_CASES[function]
    assert evaluate(function, "double", cases) == list(cases.values())


def test_parse_date_with_custom_format(evaluate):
    parsed = evaluate(
        lambda col: parsing.parse_date(col, "yyyyMMdd"), "string", ["20230105", "no"]
    )
    assert parsed == [date(2023, 1, 5), None]


def test_years_before_handles_leap_day():
    assert dates.years_before(date(2024, 2, 29), 1) == date(2023, 2, 28)
    assert dates.years_before(date(2024, 2, 29), 4) == date(2020, 2, 29)


@pytest.mark.parametrize("kind", ["string", "date", "timestamp_ntz"])
def test_period_bounds_are_inclusive(evaluate, kind):
    periods = dates.Period(date(2021, 5, 17), date(2022, 5, 17)), dates.Period(
        date(2025, 5, 17)
    )
    days = [
        "2021-05-16",
        "2021-05-17",
        "2022-05-17",
        "2022-05-18",
        "2025-05-17",
        "2099-01-01",
    ]
    in_range = evaluate(
        lambda col: dates.in_periods(col.cast(kind), *periods), "string", days
    )
    assert in_range == [False, True, True, False, True, True]


def test_row_sum_and_mean_skip_nulls(evaluate):
    rows = [(1.0, None), (1.0, -3.0), (None, None)]
    assert evaluate(lambda *values: measures.row_sum(values), "double", rows) == [
        1,
        -2,
        0,
    ]
    assert evaluate(lambda *values: measures.row_mean(values), "double", rows) == [
        1,
        -1,
        None,
    ]


def test_rates_are_suppressed_below_min_population(evaluate):
    rows = [(25, 500), (25, 499), (25, None), (None, 500)]
    rates = evaluate(
        lambda count, pop: measures.suppressed_rate(count, pop, 500), "bigint", rows
    )
    assert rates == [50, None, None, None]


def test_cagr_requires_min_sales_in_both_windows(evaluate):
    rows = [(2, 1, 3, 3), (2, 1, 3, 2), (2, 1, 2, 3), (2, 0, 3, 3), (2, None, 3, None)]
    growth = evaluate(
        lambda *cols: measures.guarded_cagr(*cols, years=5, min_n=3), "bigint", rows
    )
    assert growth == [pytest.approx(0.148698, abs=1e-6), None, None, None, None]


def test_headroom_is_negative_over_budget(evaluate):
    headroom = evaluate(
        lambda price: measures.budget_headroom(price, 12), "bigint", [6, 12, 24]
    )
    assert headroom == [1, 0, -0.5]


def test_bounding_box_is_inclusive(evaluate):
    points = [(-34.20, 150.50), (-34.2001, 150.50), (-34.0, math.nan)]
    in_bounds = evaluate(
        lambda lat, lon: geo.in_box(lat, lon, STUDY_AREA), "double", points
    )
    assert in_bounds == [True, False, False]


def test_haversine_matches_known_distances(evaluate):
    pairs = [
        (-33.0, 151.0, -34.0, 151.0),
        (5.0, 5.0, 5.0, 5.0),
        (0.0, 179.5, 0.0, -179.5),
    ]
    assert evaluate(geo.haversine_km, "double", pairs) == pytest.approx(
        [111.19508, 0, 111.19508]
    )


@few_examples
@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 0)), min_size=30))
def test_antipodal_points_are_half_a_circumference_apart(evaluate, points):
    pairs = [(lat, lon, -lat, lon + 180) for lat, lon in points]
    expected = [math.pi * geo.EARTH_RADIUS_KM] * len(pairs)
    assert evaluate(geo.haversine_km, "double", pairs) == pytest.approx(expected)


@few_examples
@given(st.lists(st.tuples(*[st.floats(-1e9, 1e9)] * 3), min_size=30))
def test_scores_stay_between_0_and_100(evaluate, triples):
    rows = [(value, *sorted(bounds)) for value, *bounds in triples]
    assert all(
        0 <= score <= 100 for score in evaluate(measures.clipped_score, "double", rows)
    )


def test_labels_round_the_exact_binary_value(evaluate):
    values = [hundredths / 100 for hundredths in range(5, 3000, 10)]
    assert evaluate(labels.decimal_label, "double", values) == [
        f"{value:.1f}" for value in values
    ]


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 100])
def test_binary_search_matches_numpy(evaluate, length):
    cut_points = sorted(random.Random(length).sample(range(200), length))
    column = arrays.constant_array(cut_points, "int")
    actual = evaluate(
        lambda value: arrays.count_below(column, length, value), "int", range(-1, 201)
    )
    assert actual == list(np.searchsorted(cut_points, range(-1, 201)))
