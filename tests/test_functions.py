"""Edge-case tests for column expressions. The malformed dates and numbers are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr

from stayreel.functions import geography, text, times
from tests.support import assert_rows_equal


@pytest.fixture
def check(spark):
    def assert_expression_results(expression, cases: dict, value_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {value_type}"
        )
        assert_rows_equal(input_df.select("value", expression), cases.items())

    return assert_expression_results


def test_parse_time_accepts_only_valid_naive_timestamps(check):
    valid_cases = {
        "2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30),
        "2020-2-29 1:2:3": datetime(2020, 2, 29, 1, 2, 3),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
    }
    invalid_inputs = [
        "",
        "2019-03-10",
        "2019-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2019-03-10 02:30:00\n",
        None,
    ]
    check(times.parse_time("value"), valid_cases | dict.fromkeys(invalid_inputs))


def test_epoch_seconds_ignore_daylight_saving(check):
    cases = {
        "2010-03-14 00:00:00": 1_268_524_800,
        "2010-03-14 02:30:00": 1_268_533_800,
        "1969-12-31 23:59:59": -1,
    }
    check(times.epoch_seconds(times.parse_time("value")), cases)


def test_days_are_rounded_half_up(check):
    cases = {0: 0.0, 12_959: 0.1, 12_960: 0.2, 99_360: 1.2, 10**11: 1157407.4}
    check(times.rounded_days(col("value")), cases, "long")
    check(times.rounded_days(col("value"), 3), {38_879: 0.1, 38_880: 0.2}, "long")


def test_year_is_extracted_in_utc(check):
    check(
        times.utc_year("value"),
        {1: 1970, 1_546_300_799: 2018, 1_546_300_800: 2019},
        "long",
    )


def test_parse_decimal(check):
    valid_cases = {"4": 4.0, " -.5 ": -0.5, "+3.": 3.0, "1E2": 100.0}
    invalid_cases = dict.fromkeys(["4d", "NaN", "inf", "1e999", "0x1p3", ".", "\t1"])
    check(text.parse_decimal(col("value")), valid_cases | invalid_cases)


def test_parse_integer(check):
    valid_cases = {" +7 ": 7, "007": 7, "-2147483648": -(2**31)}
    check(
        text.parse_integer(col("value")),
        valid_cases | dict.fromkeys(["2147483648", "7.0", "", "٧"]),
    )


def test_words_are_split_at_spaces_only(check):
    check(
        text.distinct_words("value"),
        {" a  A a ": ["a", "A"], "a\u00a0b": ["a\u00a0b"], "": [], None: None},
    )


def test_country_from_name(check):
    check(
        geography.country_from_name("value"),
        {"Lima, Peru": "Peru", "Peru": "Peru", "Lima,": "", None: None},
    )
    check(
        geography.country_from_name("value", raw=True),
        {"Lima, Peru": " Peru", "Peru": "Peru"},
    )


def test_country_from_url(check):
    cases = {"/Big+Isle/X": "Big Isle", "/C%C3%B4te": "C%C3%B4te", "//X": "", "X": None}
    check(geography.country_from_url("value"), cases)
    check(geography.country_from_url("value", raw=True), {"/Big+Isle/X": "Big+Isle"})


def test_url_path_prefixes_stop_at_empty_segment(check):
    cases = {
        "/A/B/C": ["/", "/A", "/A/B"],
        "x/A//C": ["/", "/A"],
        "": ["/"],
        None: ["/"],
    }
    check(geography.url_path_prefixes("value", 2), cases)


def test_great_circle_distance_across_antimeridian(spark):
    east, west = (
        expr(f"named_struct('latitude', 0D, 'longitude', {degrees}D)")
        for degrees in (179.5, -179.5)
    )
    assert spark.range(1).select(geography.great_circle_km(east, west)).first()[
        0
    ] == pytest.approx(111.195, abs=1e-3)
