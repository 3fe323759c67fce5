"""Test column expressions against manually computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from shelfpulse.functions import dates, numbers, status, text
from tests.support import create_df


def assert_function_outputs(
    spark, function, cases: dict, input_type: str = "string"
) -> None:
    df = create_df(spark, f"given {input_type}", [(value,) for value in cases])
    assert dict(df.select("given", function("given")).collect()) == cases


def test_parse_price(spark):
    valid_prices = {
        "1,234.56": "1234.56",
        "1.234,56": "1234.56",
        "US$19.99": "19.99",
        "12,50\xa0€": "12.50",
        "1,234": "1234",
        "1,234,567": "1234567",
        "1.234": "1.23",
        "1.235": "1.24",
        "5.": "5",
        ".5": "0.5",
        "0": "0",
        "99999999.994": "99999999.99",
    }
    invalid_prices = [
        None,
        "",
        "N/A",
        ",",
        "1,234,56",
        "1.234.567",
        "$10.00 - $20.00",
        "99999999.995",
    ]
    cases = {raw: Decimal(expected) for raw, expected in valid_prices.items()}
    assert_function_outputs(
        spark, numbers.parse_price, cases | dict.fromkeys(invalid_prices)
    )


def test_parse_rating(spark):
    cases = {
        "4.4 out of 5": Decimal("4.4"),
        "4,4 de 5": 4,
        "12": None,
        "new": None,
        None: None,
    }
    assert_function_outputs(spark, numbers.parse_rating, cases)


def test_parse_count(spark):
    cases = {
        "35,231": 35231,
        "35.231": 35231,
        "1.2K": 12,
        "N/A": None,
        "2147483648": None,
    }
    assert_function_outputs(spark, numbers.parse_count, cases)


def test_parse_stars_rounds_half_to_even_and_clamps_to_valid_range(spark):
    cases = {"4.5": 4, "2.5": 2, "3.5": 4, "4.": 4, "0": 1, "9" * 400: 5}
    assert_function_outputs(
        spark,
        numbers.parse_stars,
        cases | dict.fromkeys(["4,0", "nan", "4\n", "", None]),
    )


def test_parse_star_shares(spark):
    valid_json = '{"5_star": "70%", "4_star": "9.5%", "3_star": "0%", "2_star": "1%", "1_star": "2%"}'
    invalid_inputs = [
        None,
        "{}",
        f"[{valid_json}]",
        f"{valid_json},{valid_json}",
        valid_json[:-1],
        valid_json.replace("70", "x"),
    ]
    assert_function_outputs(
        spark,
        numbers.parse_star_shares,
        {valid_json: [2, 1, 0, 9.5, 70]} | dict.fromkeys(invalid_inputs),
    )


def test_parse_review_dates(spark):
    valid_dates = [
        "4 de enero de 2026",
        "January 4, 2026",
        "on JANUARY  4 2026",
        "01/04/2026",
    ]
    invalid_dates = [
        None,
        "N/A",
        "4 January 2026",
        "Jan 4, 2026",
        "31 de febrero de 2026",
        "20/13/2026",
    ]
    cases = dict.fromkeys(valid_dates, date(2026, 1, 4)) | dict.fromkeys(invalid_dates)
    cases["4 de foo de 2026, march 5, 2026"] = date(2026, 3, 5)
    assert_function_outputs(
        spark, lambda column: dates.to_calendar_date(dates.stated_date(column)), cases
    )


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(spark):
    cases = {datetime(2026, 3, 8, 2, 59, 59): datetime(2026, 3, 8, 2)}
    assert_function_outputs(spark, dates.hour_start, cases, "timestamp_ntz")


def test_text_helpers(spark):
    assert_function_outputs(
        spark, text.short_name, {"a, b,c": "a", "abc": "abc", ",a": "", " a ,": " a "}
    )
    assert_function_outputs(
        spark, text.trim_white_space, {"\xa0 a  b\n\u3000": "a  b", " ": ""}
    )
    assert_function_outputs(
        spark, text.last_code_point, {"ab": 98, "é": 233, "a😀": 0x1F600, "": None}
    )


@pytest.mark.parametrize(
    ("fields", "expected"),
    [
        ({"price": "See cart"}, status.SUCCESS),
        ({"rating": "4.4", "price": "N/A"}, status.SUCCESS),
        ({"brand": "Acme"}, status.NO_DATA),
        ({"price": "", "brand": "N/A"}, status.SERVER_ERROR),
        (
            {"error_kind": "timeout", "error_message": "503", "price": "1"},
            status.NETWORK_ERROR,
        ),
        (
            {"error_kind": "other", "error_message": "could not GENERATE"},
            status.SERVER_ERROR,
        ),
        ({"error_kind": "other"}, status.UNKNOWN_ERROR),
    ],
)
def test_scrape_status(spark, fields, expected):
    columns = (
        "error_kind",
        "error_message",
        "price",
        "rating",
        "brand",
        "total_reviews",
    )
    df = spark.range(1).select(
        *(lit(fields.get(c)).cast("string").alias(c) for c in columns)
    )
    assert df.select(status.scrape_status()).first()[0] == expected
