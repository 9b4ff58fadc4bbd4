import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.awkward_tables import DATE_FORMATS
from tests.support import day
from wardlake.functions import clinical, dates, numbers, text
from wardlake.schema import LAB_VALUE
from wardlake.session import create_small_dataframe


@pytest.fixture
def check(spark):
    def assert_expression_results(expression, expected: dict):
        input_df = create_small_dataframe(
            spark, [(value,) for value in expected], "x string"
        )
        assert dict(input_df.select("x", expression).collect()) == expected

    return assert_expression_results


def test_strip_removes_exactly_unicode_whitespace(spark):
    characters = [(chr(code_point),) for code_point in range(0x3100)]
    result_df = create_small_dataframe(spark, characters, "x string").select(
        "x",
        (text.strip("x") == "").alias("stripped"),
        col("x").rlike(text.SPACE_PATTERN).alias("space"),
    )
    assert {row.x for row in result_df.collect() if row.stripped or row.space} == set(
        text.WHITE_SPACE
    )
    assert result_df.filter("stripped != space").isEmpty()


def test_parse_date_handles_all_supported_formats(check):
    april_15 = [
        "2023-04-15",
        "04/15/2023",
        "15-04-2023",
        "15/04/2023",
        "2023/04/15",
        "Apr 15, 2023",
        "15 April 2023",
    ]
    check(dates.parse_date("x"), dict.fromkeys(april_15, day("2023-04-15")))
    check(
        dates.date_format_number("x"),
        {
            date_str: format_number
            for format_number, date_str in enumerate(april_15, start=1)
        },
    )
    check(
        dates.parse_date("x"),
        {
            "2023-4-5": day("2023-04-05"),
            "\tAPR\xa0 5,\n2023 ": day("2023-04-05"),
            "05-04-2023": day("2023-04-05"),
            "05/04/2023": day("2023-05-04"),
            "29/02/2024": day("2024-02-29"),
            "1 may 0001": day("0001-05-01"),
            "1582-10-10": day("1582-10-10"),
            "Oct 10, 1582": day("1582-10-10"),
            "12/31/9999": day("9999-12-31"),
        },
    )


def test_parse_date_returns_null_for_invalid_input(check):
    invalid_inputs = [
        None,
        "",
        "N/A",
        "null",
        "00/00/0000",
        "02/30/2023",
        "29/02/2023",
        "4/5/23",
        "15 Apr 2023",
        "2023",
    ]
    invalid_inputs += [
        "April 15, 2023",
        "Sept 1, 2023",
        "2023-04-15 10:00:00",
        "0000-01-01",
        "+12023-01-01",
        "٢٠٢٣-٠٤-١٥",
    ]
    check(dates.parse_date("x"), dict.fromkeys(invalid_inputs))


def test_parse_date_matches_strptime(check):
    def parse_with_strptime(date_str):
        for date_format in DATE_FORMATS:
            try:
                return datetime.strptime(date_str, date_format).date()
            except ValueError:
                pass

    rng = random.Random(0)
    day_or_month_numbers = [str(number) for number in range(34)] + [
        "00",
        "01",
        "02",
        "09",
        "001",
    ]
    years = ["1900", "2000", "2023", "2024", "0000", "0099", "23"]
    months = [
        "Feb",
        "feb",
        "February",
        "MAY",
        "Sep",
        "September",
        "Jun",
        "June",
        "Juni",
    ]
    choices = {"n": day_or_month_numbers, "y": years, "m": months}
    templates = [
        "y-n-n",
        "n/n/y",
        "n-n-y",
        "y/n/n",
        "m n, y",
        "n m y",
        "n.n.y",
        "y-n/n",
    ]
    samples = [
        re.sub(
            "[nym]", lambda match: rng.choice(choices[match[0]]), rng.choice(templates)
        )
        for _ in range(4000)
    ]
    check(
        dates.parse_date("x"),
        {date_str: parse_with_strptime(date_str) for date_str in samples},
    )


def test_date_format_order_is_configurable(check):
    check(
        dates.parse_date("x", ["d/M/yyyy", "d.M.yyyy"]),
        {"05/04/2023": day("2023-04-05"), "5x4x2023": None},
    )
    with pytest.raises(ValueError, match="yyyy"):
        dates.parse_date("x", ["yy-M-d"])


def test_to_double_parses_only_valid_numbers(check):
    expected = {
        "12": 12.0,
        " .5\xa0": 0.5,
        "5.": 5.0,
        "-1.5E+2": -150.0,
        "+3": 3.0,
        "1e-999999999": 0.0,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        ">999",
        "PENDING",
        "nan",
        "inf",
        "Infinity",
        "5f",
        "1d",
        "1,250",
        "1_000",
        "0x10",
        "1e999",
    ]
    check(
        numbers.to_double(numbers.extract_numeric_string("x")),
        expected | dict.fromkeys(invalid_inputs),
    )


def test_to_count_truncates_without_precision_loss(check):
    expected = {
        "12.0": 12,
        "7.9": 7,
        "1e2": 100,
        "1.25e1": 12,
        "-0.5": 0,
        ".9": 0,
        "5.": 5,
        "1e-999999999": 0,
    }
    expected |= {
        "0." + "9" * 30: 0,
        "9223372036854775807.9": 2**63 - 1,
        "9007199254740993": 2**53 + 1,
    }
    invalid_inputs = [
        "-1",
        "1d",
        "nan",
        "",
        None,
        "9223372036854775808",
        "1e30",
        "1e999999999",
    ]
    check(
        numbers.to_count(numbers.extract_numeric_string("x")),
        expected | dict.fromkeys(invalid_inputs),
    )


def test_to_decimal_rounds_without_floating_point_error(check):
    expected = {
        "1.0005": "1.001",
        "-1.0005": "-1.001",
        "1.00049999999999999999": "1.000",
        "5e-4": "0.001",
    }
    expected |= {"9999999.9994": "9999999.999", "1e-999999999": "0"}
    overflow_cases = dict.fromkeys(["9999999.9995", "-1e7", "1e300"])
    rounded_col = numbers.to_decimal(numbers.extract_numeric_string("x"), LAB_VALUE)
    check(
        rounded_col,
        {raw_value: Decimal(value) for raw_value, value in expected.items()}
        | overflow_cases,
    )


def test_ratios_round_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-60, 61)
        for denominator in (1, 3, 4, 8, 20, 160, 800)
    ]
    input_df = create_small_dataframe(
        spark, [*pairs, (1, 0), (None, 5)], "a long, b long"
    )
    rounded_df = input_df.select(
        "*", numbers.ratio("a", "b", 1), numbers.percent("a", "b")
    )
    actual = {(a, b): rest for a, b, *rest in rounded_df.collect()}

    def divide_half_up(numerator, denominator, step):
        return float(
            (Decimal(numerator) / denominator).quantize(Decimal(step), ROUND_HALF_UP)
        )

    expected = {
        (a, b): [divide_half_up(a, b, "0.1"), divide_half_up(100 * a, b, "0.01")]
        for a, b in pairs
    }
    assert actual == expected | {(1, 0): [None, None], (None, 5): [None, None]}
    assert actual[23, 160][1] == 14.38 and actual[21, 4][0] == 5.3


@pytest.mark.parametrize(
    "on, age",
    [("2018-02-28", 17), ("2018-03-01", 18), ("2020-02-29", 20), ("1999-03-01", -1)],
)
def test_computes_age_for_leap_day_birth_date(spark, on, age):
    assert (
        spark.range(1).select(dates.age_on(lit(date(2000, 2, 29)), day(on))).first()[0]
        == age
    )


def test_normalizes_gender_codes_and_boolean_flags(check):
    check(
        clinical.gender_code("x"),
        {"\tMALE\t": "M", "woman": "F", "Non-Binary": "O", "Unknown": None, None: None},
    )
    check(
        clinical.parse_flag("x"),
        {"YES": True, " t": True, "1": True, "1.0": False, "": False, None: False},
    )


def test_validates_icd10_format(check):
    valid = ["I10", "i50.9", "S72.001", " Z99 "]
    invalid = ["I10.", "I509", "I10.12345", "ZZZ999", "I10\nX", "", None]
    check(
        clinical.is_icd10("x"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_enforces_allowed_values_and_converts_placeholders_to_null(check):
    check(text.in_domain("x", ["A+", "O-"]), {" A+": "A+", "a+": None, None: None})
    check(
        text.in_domain("x", ["Urgent"], "Elective"),
        {"Urgent ": "Urgent", "urgent": "Elective", None: "Elective"},
    )
    check(text.strip_to_null("x", ["nan"]), {" nan": None, "\xa0": None, "N/A ": "N/A"})
