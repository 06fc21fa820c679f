"""Tests for column expressions, using synthetic edge cases for each format."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from fareloom.functions import array_text, arrays, bookings, dates, numbers
from fareloom.functions.text import plain_form, strip_literal
from fareloom.schemas import DOUBLE, LONG, TEXT, TIME
from tests.samples import make_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(function, inputs, data_type="string"):
        df = make_df(spark, f"n int, value {data_type}", list(enumerate(inputs)))
        return [
            result
            for _, result in sorted(df.select("n", function(F.col("value"))).collect())
        ]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(function, cases, data_type="string"):
        assert dict(zip(cases, evaluate(function, list(cases), data_type))) == cases

    return assert_cases


def test_parse_report_date_accepts_unpadded_and_rejects_invalid_dates(check):
    valid = {"1.2.2024": date(2024, 2, 1), "29.02.2024": date(2024, 2, 29)}
    invalid = [
        "29.02.2023",
        "1.2.24",
        "2024-02-01",
        " 1.2.2024",
        "1.2.2024\n",
        "1.2.0000",
        "١.2.2024",
        "",
        None,
    ]
    check(dates.parse_report_date, valid | dict.fromkeys(invalid))


def test_format_start_date_handles_dst_gap(check):
    valid = {"5.3.2024 9:5": "2024-03-05 09:05", "10.03.2024 02:30": "2024-03-10 02:30"}
    invalid = [
        "5.3.2024 24:00",
        "5.3.2024 9:60",
        "5.3.2024  9:05",
        "5.3.2024 9:05:00",
        "5.3.2024",
        "",
        None,
    ]
    check(dates.format_start_date, valid | dict.fromkeys(invalid, ""))


def test_purchase_date_and_time_ignore_session_time_zone(check):
    check(
        dates.purchase_time,
        {datetime(2024, 3, 10, 2, 30, 5, 999): "02:30:05"},
        "timestamp_ntz",
    )
    check(
        dates.purchase_date,
        {datetime(2024, 3, 10, 23, 59, 59): date(2024, 3, 10)},
        "timestamp_ntz",
    )


def test_weeks_start_on_the_given_weekday(check):
    friday = date(2024, 9, 6)
    saturday = date(2024, 9, 7)
    check(dates.week_start, {friday: date(2024, 9, 2)}, "date")
    check(
        lambda day: dates.week_start(day, dates.SATURDAY),
        {friday: date(2024, 8, 31), saturday: saturday},
        "date",
    )


def test_counters_round_half_to_even(check):
    halves = {"2.5": 2, "3.5": 4, "-2.5": -2, "2.500": 2, "999999999999.5": 10**12}
    near_halves = {"2.5" + "0" * 50 + "1": 3, "3.4" + "9" * 50: 3, "007": 7}
    invalid = [
        "",
        None,
        "n/a",
        "1 204",
        "3,5",
        "1e3",
        "+1",
        "1.",
        ".5",
        "1\n",
        "1" * 13,
    ]
    check(numbers.round_counts, halves | near_halves | dict.fromkeys(invalid, 0))


def test_safe_divide_returns_null_unless_divisor_is_positive(check):
    check(
        lambda divisor: numbers.safe_divide(lit(3), divisor),
        {2: 1.5, 0: None, -1: None, None: None},
        "bigint",
    )


def test_strip_literal_does_not_interpret_regex(check):
    check(lambda text: strip_literal(text, r"\s*"), {r"a \s*b": "a b"})


def test_plain_form_normalizes_unicode_case_and_whitespace(check):
    check(plain_form, {" Cafe\u0301 \t\nДА ": "café да", "": "", None: None})


def test_split_purchase_key_pads_missing_parts_and_ignores_extras(check):
    cases = {
        "1&AB&DOE": ("1", "AB", "DOE"),
        "1": ("1", "", ""),
        "1&&DOE&x": ("1", "", "DOE"),
        "": ("", "", ""),
    }
    check(lambda key: struct(*bookings.split_purchase_key(key)), cases)


def test_trip_type_detects_round_trip_from_reverse_route(check):
    sold_routes = lit(["BBB-AAA", "CCC-CCC", "-DDD"])
    cases = {
        "AAA-BBB": "RT",
        "AAA-BBB-X": "RT",
        "BBB-AAA": "OW",
        "CCC-CCC": "RT",
        "DDD": "RT",
        "": "",
    }
    check(lambda route: bookings.trip_type(route, sold_routes), cases)


def test_out_of_bounds_index_returns_default(check):
    check(
        lambda n: arrays.element_or_default(lit(["a", "b"]), n, "-"),
        {1: "a", 2: "b", 3: "-"},
        "int",
    )


def test_backslash_escapes_next_character(check):
    cases = {
        "[]": [],
        "['']": [""],
        "['',',','']": ["", ",", ""],
        r"['O\'QEN','a, b','c\\d']": ["O'QEN", "a, b", "c\\d"],
        r"['\n\u0041','\',\'','\\','$1']": ["nu0041", "','", "\\", "$1"],
    }
    check(lambda text: array_text.is_array_text(text, TEXT), dict.fromkeys(cases, True))
    check(lambda text: array_text.parse_array(text, TEXT), cases)


@pytest.mark.parametrize(
    ("element", "sound", "broken"),
    [
        (
            TEXT,
            ["['a\u2028']"],
            ["", "[", "[a]", "['a', 'b']", "['a',]", r"['a\']", '["a"]', "['a']x"],
        ),
        (
            LONG,
            ["[-9223372036854775808,1]"],
            ["[1.0]", "[9223372036854775808]", "[1,,2]", "['1']", "[+1]"],
        ),
        (
            DOUBLE,
            ["[12,-20.5]"],
            ["[1e3]", "[.5]", "[NaN]", f"[{'9' * 400}]", f"[1,-{'9' * 400}]"],
        ),
        (
            TIME,
            ["['2024-03-10 02:30:00']"],
            ["['2024-02-30 10:00:00']", "['2024-10-07 23:59:60']", "['2024-10-07']"],
        ),
    ],
)
def test_array_syntax_is_strict(check, element, sound, broken):
    expected = dict.fromkeys(["[]", *sound], True) | dict.fromkeys(broken, False)
    check(lambda text: array_text.is_array_text(text, element), expected)


def test_numbers_and_timestamps_are_parsed_exactly(check):
    check(
        lambda text: array_text.parse_array(text, LONG),
        {"[007,-0,9223372036854775807]": [7, 0, 2**63 - 1]},
    )
    check(
        lambda text: array_text.parse_array(text, DOUBLE),
        {f"[12,-020.50,0.1,1{'0' * 30}]": [12, -20.5, 0.1, 1e30]},
    )
    timestamp_cases = {
        "['2024-03-10 02:30:00','1500-01-01 00:00:00']": [
            datetime(2024, 3, 10, 2, 30),
            datetime(1500, 1, 1),
        ]
    }
    check(lambda text: array_text.parse_array(text, TIME), timestamp_cases)


def test_parses_very_long_arrays(evaluate):
    text = "[" + ",".join([r"'a\'b'"] * 50_000) + "]"
    assert evaluate(lambda col: array_text.is_array_text(col, TEXT), [text]) == [True]
    assert evaluate(lambda col: array_text.parse_array(col, TEXT), [text]) == [
        ["a'b"] * 50_000
    ]


def test_doubles_round_trip_without_scientific_notation(evaluate):
    amounts = [
        0.0,
        12.5,
        1e7,
        -1.25e7,
        12345678.901,
        1e-5,
        -1.25e-4,
        1.7976931348623157e308,
        5e-324,
    ]
    (text,) = evaluate(
        lambda array: array_text.format_array(array, DOUBLE), [amounts], "array<double>"
    )
    assert (
        text.startswith(
            "[0.0,12.5,10000000.0,-12500000.0,12345678.901,0.000010,-0.000125,"
        )
        and "E" not in text
    )
    assert evaluate(lambda col: array_text.parse_array(col, DOUBLE), [text]) == [
        amounts
    ]
