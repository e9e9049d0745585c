"""Unit tests for column expressions."""

import random
import re
from datetime import date
from decimal import ROUND_DOWN, ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.functions.cells import (
    to_month_first,
    overflows_money_type,
    to_amount,
    to_day,
    to_id,
    to_quantity,
    trim_whitespace,
)
from starmart.functions.csv_text import parse_column_names, split_cells
from starmart.functions.labels import (
    calendar_columns,
    age_in_years,
    gender_label,
    place_label,
)
from starmart.functions.money import cast_or_fail, percentage, sum_money
from starmart.model import MONEY, TOTAL

NON_NUMERIC_VALUES = [
    None,
    "",
    " ",
    "abc",
    "1,5",
    "1.234,56",
    "1d",
    "3f",
    "0x1p3",
    "nan",
    "inf",
    "\x017",
]


def evaluate_expression(spark, expression, values, sql_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"cell {sql_type}")
    return dict(df.select("cell", expression).collect())


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, setting):
    setting("spark.sql.ansi.enabled", request.param)


def test_parses_ids(spark, any_ansi_mode):
    cases = {
        **dict.fromkeys(
            ["7", "7.0", " 007", "+7", "7.", "70e-1", " 7\n", "0" * 900 + "7"], 7
        ),
        **dict.fromkeys(
            [*NON_NUMERIC_VALUES, "7.5", "7.,0", "1e-50", "7." + "0" * 60 + "1"]
        ),
        "-9223372036854775808": -(2**63),
        "9223372036854775807.0": 2**63 - 1,
        "9223372036854775808": None,
        "1e999999999999": None,
        "-0e999999999999": 0,
    }
    assert evaluate_expression(spark, to_id("cell"), cases) == cases


def test_parses_ids_from_numeric_column(spark):
    cases = {1.0: 1, 1.5: None, 7e12: 7 * 10**12, None: None}
    assert evaluate_expression(spark, to_id("cell"), cases, "double") == cases


def test_parses_quantities(spark, any_ansi_mode):
    cases = {"2": 2, "2.9": 2, "-2.7": -2, "1e1": 10, ".5": 0}
    cases |= {
        "2." + "9" * 50: 2,
        "214748364.9999999999999991": 214748364,
        "1e-999999999": 0,
    }
    cases |= {
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "2147483648": None,
        "-": None,
    }
    cases |= dict.fromkeys(NON_NUMERIC_VALUES)
    assert evaluate_expression(spark, to_quantity("cell"), cases) == cases


def test_parses_amounts(spark, any_ansi_mode):
    valid_cases = {
        "2278.,8": "2278.8",
        "150.50": "150.5",
        " 7 ": "7",
        "1e3": "1000",
        ".,5": "0.5",
    }
    valid_cases |= {
        "-0.0000005": "-0.000001",
        "9999999999999.9999994": "9999999999999.999999",
    }
    cases = {text: Decimal(value) for text, value in valid_cases.items()}
    cases |= dict.fromkeys(
        [*NON_NUMERIC_VALUES, "invalido", "1e13", "9999999999999.9999995", "1.,,5"]
    )
    assert evaluate_expression(spark, to_amount("cell"), cases) == cases


def test_numeric_parsing_matches_exact_arithmetic(spark):
    rng = random.Random(0)
    decimal_context = Context(prec=2000)
    digits = ["0", "00", "1", "5", "49", "9" * 15, "0" * 14, "214748364"]
    tokens = [*digits, ".", ".", "e1", "e-2", "-"]
    inputs = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(4000)}
    parsed_col = F.struct(to_id("cell"), to_quantity("cell"), to_amount("cell"))
    for text, actual in evaluate_expression(spark, parsed_col, inputs).items():
        if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)(e-?\d{1,3})?", text):
            value = Decimal(text)
            truncated = int(value.to_integral_value(ROUND_DOWN))
            amount = value.quantize(Decimal("1e-6"), ROUND_HALF_UP, decimal_context)
            assert tuple(actual) == (
                (
                    truncated
                    if truncated == value and -(2**63) <= truncated < 2**63
                    else None
                ),
                truncated if -(2**31) <= truncated < 2**31 else None,
                amount if amount.copy_abs() < 10**13 else None,
            ), text


def test_detects_money_type_overflow(spark):
    cases = {
        "3e15": True,
        "-9999999999999.,995": True,
        "9999999999999.994": False,
        "1e-999": False,
    }
    cases |= dict.fromkeys(NON_NUMERIC_VALUES, False)
    assert evaluate_expression(spark, overflows_money_type("cell"), cases) == cases


def test_parses_dates(spark, any_ansi_mode):
    valid_dates = ["2022-01-02", "2022-01-02 23:59:59", "1/2/2022", "\t01/02/2022 "]
    out_of_range = ["2022-02-30", "13/02/2022", "0000-01-01", "2022-01-02 24:00:00"]
    malformed = [
        "2022-1-2",
        "2022-01",
        "2022-01-02T10:00:00",
        "1/2/22",
        "44927",
        "",
        None,
    ]
    cases = dict.fromkeys(valid_dates, date(2022, 1, 2)) | dict.fromkeys(
        out_of_range + malformed
    )
    assert evaluate_expression(spark, to_day("cell"), cases) == cases
    day_first_cases = {
        " 13/02/2022": "02/13/2022",
        "2022-01-02": "2022-01-02",
        "1/2/3": "1/2/3",
    }
    assert (
        evaluate_expression(spark, to_month_first("cell"), day_first_cases)
        == day_first_cases
    )


def test_trims_only_leading_and_trailing_unicode_whitespace(spark):
    inner_spaces = "a" + " " * 50_000 + "b"
    cases = {
        " \t a b\n\u3000": "a b",
        " \t": "",
        inner_spaces: inner_spaces,
        "\u200ba": "\u200ba",
    }
    assert evaluate_expression(spark, trim_whitespace("cell"), cases) == cases


def test_normalizes_gender_and_place_labels(spark):
    genders = {" m ": "Masculino", "feminino": "Feminino", "X": None, None: None}
    assert evaluate_expression(spark, gender_label("cell"), genders) == genders
    cities = {" Recife ": "Recife", " ": "", None: "?"}
    assert evaluate_expression(spark, place_label("cell", "?"), cities) == cities
    countries = {" ": "?", None: "?"}
    assert (
        evaluate_expression(
            spark, place_label("cell", "?", blank_is_missing=True), countries
        )
        == countries
    )


def test_calendar_columns(spark):
    days = [date(2022, 1, 10), date(2024, 7, 7), None]
    rows = evaluate_expression(
        spark, F.struct(*calendar_columns("cell").values()), days, "date"
    )
    assert [tuple(rows[day]) for day in days] == [
        (
            20220110,
            2022,
            1,
            10,
            1,
            "Segunda-feira",
            "Janeiro",
            "1º Semestre",
            "1º Trimestre",
        ),
        (20240707, 2024, 7, 7, 3, "Domingo", "Julho", "2º Semestre", "3º Trimestre"),
        (None,) * 9,
    ]


def test_age_in_years_handles_leap_day_birth_date(spark):
    ages = {date(2021, 2, 28): 20, date(2021, 3, 1): 21, date(2020, 2, 29): 20}
    ages[date(2000, 2, 1)] = None
    assert (
        evaluate_expression(
            spark, age_in_years("DATE '2000-02-29'", "cell"), ages, "date"
        )
        == ages
    )


def test_percentage_avoids_double_rounding(spark):
    cases = {("1", "800"): "0.13", ("1", "-800"): "-0.13", ("2", "3"): "66.67"}
    cases["49999999999999999.99", "1e21"] = "0"
    rows = [(Decimal(part), Decimal(whole)) for part, whole in [*cases, ("1", "0")]]
    df = spark.createDataFrame(
        [*rows, (None, Decimal(1))], f"part {TOTAL}, whole {TOTAL}"
    )
    actual = [row[0] for row in df.select(percentage("part", "whole")).collect()]
    assert actual == [*map(Decimal, cases.values()), None, None]


def test_sum_money_is_exact_beyond_long_range(spark):
    rng = random.Random(0)
    cents = [
        rng.randrange(-(10**digits) + 1, 10**digits) for digits in [*range(1, 16)] * 200
    ]
    rows = [*enumerate(cents), *[(-1, 10**15 - 1)] * 10_000]
    amounts = [(-2, None), *((group, Decimal(value) / 100) for group, value in rows)]
    grouped = spark.createDataFrame(amounts, f"group int, amount {MONEY}").groupBy(
        "group"
    )
    totals = grouped.agg(sum_money("amount"), F.sum("amount")).collect()
    assert all(actual == expected for _, actual, expected in totals)


def test_cast_overflow_raises_regardless_of_ansi_mode(spark, any_ansi_mode):
    assert evaluate_expression(
        spark, cast_or_fail("cell", MONEY), [1, None], "long"
    ) == {1: 1, None: None}
    with pytest.raises(PySparkException, match="cell does not fit"):
        evaluate_expression(spark, cast_or_fail("cell", MONEY), [10**13], "long")


def test_splits_csv_lines(spark):
    cases = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '12" screen, "x"': ['12" screen', ' "x"'],
        '"' + '""x' * 30_000 + '"': ['"x' * 30_000],
        **dict.fromkeys(['"open', '"a"b,c', 'a,"b" ', '"""']),
    }
    assert evaluate_expression(spark, split_cells("cell"), cases) == cases


def test_parses_column_names(spark):
    cases = {" Id ,,Unnamed: 2,Id,id": ["Id", None, None, None, "id"]}
    assert (
        evaluate_expression(spark, parse_column_names(split_cells("cell")), cases)
        == cases
    )
