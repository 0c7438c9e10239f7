"""Tests for number parsing, date parsing and exact rounding. Edge-case inputs are synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from pyspark.sql import functions as F
from almoner.functions.arithmetic import rounded_mean
from almoner.functions.dates import parse_spreadsheet_date
from almoner.functions.numbers import (
    parse_amount,
    parse_count,
    parse_percent,
    parse_year,
)
from almoner.plans.gifts.ledger import is_closed, parse_ledger
from almoner.session import session_settings
from tests.support import make_dataframe


def evaluate_column_function(spark, function, inputs, input_type="string") -> dict:
    df = make_dataframe(spark, f"x {input_type}", [(value,) for value in inputs])
    return dict(df.select("x", function(F.col("x"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_amounts(spark, ansi):
    valid_inputs = {
        "25": "25",
        "25.": "25",
        ".5": "0.5",
        "+3": "3",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "-0.004": "0",
        "\N{NO-BREAK SPACE}7.5\t": "7.5",
        "7\n": "7",
        "-1.5E+02": "-150",
        " 1e2 ": "100",
        "0e999": "0",
        "1e-999999999": "0",
        "Currency(11, 12)": "11.12",
        "Currency(-3, 5)": "-3.5",
        "1,234": "1.23",
        "(7)": "7",
        "USD 1e2": "12",
        "1 250,00": "1250",
        "9999999999999999.99": "9999999999999999.99",
        "0" * 50 + "1": "1",
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "-",
        "1,234.50",
        "$5",
        "NaN",
        "Infinity",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "1e999999999",
        "9999999999999999.995",
        "1_000",
        "5\x00",
    ]
    expected = {
        text: Decimal(value) for text, value in valid_inputs.items()
    } | dict.fromkeys(invalid_inputs)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column_function(spark, parse_amount, expected) == expected


def test_parses_close_dates(spark):
    valid_inputs = [
        "2024-03-09",
        " 2024-03-09 ",
        "2024-03-09T23:09:00.000Z",
        "2024-03-09 any\ntext",
    ]
    valid_inputs += ["3/9/2024", " 03/09/2024 "]
    invalid_inputs = [
        None,
        "",
        "2024",
        "2024-3-9",
        "2023-02-30",
        "13/1/2024",
        "0/1/2024",
        "3/9/24",
        "3/9/2024 10:00",
        "2024-03-09x",
        "2024-03-09\n",
        "\t2024-03-09",
        "1677-12-31",
        "1/1/2262",
    ]
    expected = dict.fromkeys(valid_inputs, date(2024, 3, 9)) | dict.fromkeys(
        invalid_inputs
    )
    expected |= {"1678-01-01": date(1678, 1, 1), "12/31/2261": date(2261, 12, 31)}
    ledger = parse_ledger(
        make_dataframe(
            spark, "text string, close_date string", [(text, text) for text in expected]
        )
    )
    assert dict(ledger.select("text", "close_date").collect()) == expected


def test_account_and_contact_dates_accept_additional_formats(spark):
    valid_inputs = [
        "2024-03-09",
        "3/9/2024",
        "3/9/2024 10:30 PM",
        "2024/03/09",
        "Mar 9, 2024",
        "MARCH 9 2024",
    ]
    invalid_inputs = [
        "TBD",
        "Feb 30, 2024",
        "Marc 9, 2024",
        "2024/13/01",
        "3/9/2024 soon",
        None,
    ]
    expected = (
        dict.fromkeys(valid_inputs, date(2024, 3, 9))
        | dict.fromkeys(invalid_inputs)
        | {"May 1, 0900": date(900, 5, 1)}
    )
    assert evaluate_column_function(spark, parse_spreadsheet_date, expected) == expected


def test_parses_numeric_years_and_truncates_fractions(spark):
    expected = {
        "2019.0": 2019,
        " 2019.7 ": 2019,
        "2019." + "9" * 25: 2019,
        "-0.5": 0,
        "9999.9": 9999,
        "2e3": 2000,
    }
    expected |= dict.fromkeys(
        ["unknown", "NaN", "FY19", "2,019", "10000", "-1", "1e50", "", None]
    )
    assert evaluate_column_function(spark, parse_year, expected) == expected


def test_counts_must_be_integers(spark):
    expected = {
        "120": 120,
        "120.0": 120,
        "-3": -3,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.5": None,
        "x": None,
    }
    assert evaluate_column_function(spark, parse_count, expected) == expected


def test_parses_percentages(spark):
    expected = {
        "50%": 50,
        "50 %": 50,
        " 7.5": Decimal("7.5"),
        "50%%": None,
        "50% ": None,
        "Won": None,
    }
    assert evaluate_column_function(spark, parse_percent, expected) == expected


def test_is_closed_requires_probability_of_exactly_100(spark):
    expected = dict.fromkeys(["100%", "100", "100.0", " 100", "1e2"], True)
    expected |= dict.fromkeys(
        ["100 %", "100.0%", "Won", "99." + "9" * 20, "", None], False
    )
    probabilities = make_dataframe(
        spark, "probability string", [(text,) for text in expected]
    )
    assert dict(probabilities.select("probability", is_closed()).collect()) == expected


@pytest.mark.parametrize("decimals", [0, 2])
def test_rounded_mean_uses_exact_half_even_rounding(spark, decimals):
    large_count = 10**12
    cases = [
        (Decimal(cents) / 100, count)
        for cents in range(-700, 701, 25)
        for count in (1, 2, 3, 4, 50, 200)
    ]
    cases += [
        (Decimal("2.5") * large_count + Decimal(cents) / 100, large_count)
        for cents in (-1, 0, 1)
    ]
    df = make_dataframe(
        spark, "total decimal(38,2), n bigint", [*cases, (Decimal(0), 0)]
    )
    for total, count, mean in df.select(
        "*", rounded_mean(F.col("total"), F.col("n"), decimals)
    ).collect():
        assert mean == (round(Fraction(total) / count, decimals) if count else None)
