"""Unit tests for the column functions, using hand-picked values."""

import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartlens.functions import labels, numbers, places, times
from cartlens.functions.probability import student_t_p_value
from cartlens.operators.frames import literal_table
from tests.shop import NAN, INVALID_TIMESTAMPS


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression on each row, preserving order."""

    def evaluate_expression(expression, schema: str, *rows):
        df = literal_table(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_parse_timestamp_returns_null_for_malformed_or_invalid_input(evaluate):
    invalid = [
        *INVALID_TIMESTAMPS,
        "2023-3-1 10:15:00",
        "2023-03-01 10:15:00\n",
        "2023-03-01 10:15:60",
    ]
    parsed = evaluate(
        times.parse_timestamp("t"), "t string", "2024-02-29 23:59:59", *invalid
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59)] + [None] * len(invalid)


def test_strict_parsing_accepts_null_and_reports_invalid_value(evaluate):
    strict_expr = times.parse_timestamp("t", strict=True)
    assert evaluate(strict_expr, "t string", None) == [None]
    with pytest.raises(PySparkException, match="Unreadable time.*pending"):
        evaluate(strict_expr, "t string", "pending")


def test_day_arithmetic_ignores_dst_and_date_boundaries(evaluate):
    start = times.parse_timestamp("a")
    end = times.parse_timestamp("b")
    intervals = [
        ("2023-03-11 02:30:00", "2023-03-12 02:30:00"),
        ("2023-01-01 23:00:00", "2023-01-02 01:00:00"),
        ("2023-01-02 00:00:00", "2023-01-01 18:00:00"),
        ("2023-01-02 00:00:00", None),
    ]
    schema = "a string, b string"
    assert evaluate(times.days_between(start, end), schema, *intervals) == [
        1,
        1 / 12,
        -0.25,
        None,
    ]
    assert evaluate(times.whole_days_between(start, end), schema, *intervals) == [
        1,
        0,
        -1,
        None,
    ]
    assert evaluate(times.days_before(end, 1), schema, intervals[0]) == [
        datetime(2023, 3, 11, 2, 30)
    ]


def test_month_start_diff_and_label(evaluate):
    row = (datetime(2022, 11, 30, 23, 59), datetime(2023, 1, 1))
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(times.month_start("a"), schema, row) == [date(2022, 11, 1)]
    assert evaluate(times.calendar_month_diff("a", "b"), schema, row) == [2]
    assert evaluate(times.format_date_label("a"), schema, row) == ["November 2022"]


def test_month_range_handles_dst_transition_at_month_start(evaluate, settings):
    settings({"spark.sql.session.timeZone": "America/Asuncion"})
    bounds = (date(2023, 10, 1), date(2023, 11, 1))
    assert evaluate(times.month_range("a", "b"), "a date, b date", bounds) == [
        list(bounds)
    ]


def test_arithmetic_handles_nulls_and_division_by_zero(evaluate):
    assert evaluate(numbers.clip("x", 0, 4), "x double", -1.0, None, 5.0, 2.0) == [
        0,
        None,
        4,
        2,
    ]
    assert evaluate(numbers.nan_to_null("x"), "x double", NAN, 1.0) == [None, 1]
    assert evaluate(numbers.percent("x", "y"), "x int, y int", (1, 4), (1, 0)) == [
        25,
        None,
    ]
    null_freight = ("p double, f double", (10.0, None))
    assert evaluate(numbers.line_value("p", "f"), *null_freight) == [None]
    assert evaluate(numbers.line_value("p", "f", null_as_zero=True), *null_freight) == [
        10
    ]


def test_rounds_half_to_even(evaluate):
    assert evaluate(numbers.round_even("x"), "x double", 2.5, 3.5, -2.5) == [2, 4, -2]
    assert evaluate(numbers.round_even("x", 2), "x double", 1.015, 0.125) == [
        1.01,
        0.12,
    ]
    assert evaluate(labels.bin_label("a", "b"), "a double, b double", (-0.2, 12.5)) == [
        "0-12"
    ]


def test_late_and_churn_thresholds_are_exclusive(evaluate):
    delays = ("delay double", 0.0, 0.375, None)
    assert evaluate(labels.late_flag(), *delays) == [0, 1, 0]
    assert evaluate(labels.timeliness(), *delays) == ["On-Time", "Late", "Unknown"]
    flags = evaluate(labels.churn_flag("r"), "r double", 90.0, 90.5, None)
    assert flags == ["Active", "Churned", "Active"]


def test_category_name_falls_back_to_portuguese_then_unknown(evaluate):
    rows = [("home", "casa"), (None, "som"), (None, None)]
    names = evaluate(labels.category_name("en", "pt"), "en string, pt string", *rows)
    assert names == ["home", "som", "Unknown"]


def test_fixed_bins_are_left_open_and_right_closed(evaluate):
    bins = labels.fixed_bins("x", [-5, 0, 5], ["early", "late"])
    actual = evaluate(bins, "x double", -5.0, 0.0, 0.1, 5.0, 5.1, None)
    assert actual == [None, (1, "early"), (2, "late"), (2, "late"), None, None]


def test_zip_codes_are_zero_padded_without_truncation(evaluate):
    padded = evaluate(places.pad_zip("z"), "z string", "1015", "01015", "123456", None)
    assert padded == ["01015", "01015", "123456", None]


def test_city_key_normalizes_case_accents_unicode_form_and_whitespace(evaluate):
    spellings = [
        "São Vale",
        " SA\N{COMBINING TILDE}O \t VALE\n",
        "Vale-d'Água",
        "Łąka",
        None,
    ]
    keys = evaluate(places.city_key("c"), "c string", *spellings)
    assert keys == ["sao vale", "sao vale", "vale-d'agua", "łaka", None]


def test_great_circle_distance(evaluate):
    routes = [(3.0, 4.0, 3.0, 4.0), (0.0, 0.0, 90.0, 7.0), (8.0, 0.0, -8.0, 180.0)]
    schema = "a double, b double, c double, d double"
    distances = evaluate(
        places.great_circle_km(*"abcd"), schema, *routes, (None, 0.0, 0.0, 0.0)
    )
    assert distances[:3] == pytest.approx([0, 6371 * math.pi / 2, 6371 * math.pi])
    assert distances[3] is None


@pytest.mark.parametrize(
    ("dof", "closed_form", "statistics"),
    [
        (
            1,
            lambda t: 2 / math.pi * math.atan2(1, abs(t)),
            [0.0, -0.3, 1.0, 40.0, 1e100],
        ),
        (2, lambda t: 1 - abs(t) / math.sqrt(2 + t * t), [0.01, 2.12132, -30.0]),
        (
            1e11,
            lambda t: math.erfc(abs(t) / math.sqrt(2)),
            [1e-4, 0.9, 1.96, 10.0, 30.0],
        ),
    ],
)
def test_p_values_match_closed_forms_including_tails(
    evaluate, dof, closed_form, statistics
):
    actual = evaluate(student_t_p_value("t", F.lit(dof)), "t double", *statistics)
    tolerance = 1e-9 if dof < 10 else 1e-4
    assert actual == pytest.approx(
        [closed_form(t) for t in statistics], rel=tolerance, abs=0
    )


def test_p_value_is_zero_below_threshold_and_null_for_null_input(evaluate):
    assert evaluate(student_t_p_value("t", F.lit(1e6)), "t double", 37.3, None) == [
        0,
        None,
    ]
