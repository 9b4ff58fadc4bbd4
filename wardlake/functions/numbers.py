"""Strict number parsing and exactly rounded ratios."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    greatest,
    lit,
    nanvl,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.types import DecimalType

from wardlake.functions import ColumnOrName, as_column
from wardlake.functions.text import SPACE_PATTERN

# Spark's cast also accepts '5f', '1d', 'nan' and 'inf', which are typos or placeholders in source feeds.
_NUMBER = rf"^{SPACE_PATTERN}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){SPACE_PATTERN}*+\z"


def extract_numeric_string(text: ColumnOrName) -> Column:
    """Return the trimmed text if it is an ASCII decimal number (optional sign, fraction and exponent), else null."""
    return nullif(regexp_extract(text, _NUMBER, 1), lit(""))


def to_double(numeric_string: ColumnOrName) -> Column:
    """Cast an `extract_numeric_string` result to double. Returns null on overflow."""
    # Modulo infinity preserves finite values and turns infinity into NaN, so only one cast is needed.
    return nanvl(as_column(numeric_string).cast("double") % math.inf, lit(None))


def to_decimal(numeric_string: ColumnOrName, target_type: DecimalType) -> Column:
    """Cast an `extract_numeric_string` result directly to `target_type`, rounding half away from zero; null on overflow."""
    numeric_string = as_column(numeric_string)
    # Short-circuit tiny values to zero: rounding 1e-999999999 digit by digit would hang.
    is_negligible = F.abs(numeric_string.cast("double")) < 10.0 ** -(
        target_type.scale + 1
    )
    return when(is_negligible, "0").otherwise(numeric_string).try_cast(target_type)


def to_count(numeric_string: ColumnOrName) -> Column:
    """Truncate an `extract_numeric_string` result toward zero as a bigint; null if that is negative or overflows."""
    fraction_zeroed = regexp_replace(numeric_string, r"\.[0-9]*\z", ".0")
    truncated = to_decimal(fraction_zeroed, DecimalType(38, 19)).try_cast("long")
    return nullif(greatest(truncated, lit(-1)), lit(-1))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", numerator, denominator)


def scaled_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Return the ratio in integer units of 10^-places, rounded half away from zero; null unless `denominator` > 0.

    Floating-point division can round ties incorrectly: 23 / 160 would give 14.37% instead of 14.38%.
    """
    scaled_numerator = as_column(numerator) * (2 * 10**places)
    divisor = as_column(denominator)
    rounding_offset = when(scaled_numerator < 0, -divisor).otherwise(divisor)
    return when(
        divisor > 0, integer_divide(scaled_numerator + rounding_offset, divisor * 2)
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, places: int) -> Column:
    """Return `numerator / denominator` as a double, exactly rounded to `places` decimal places."""
    return scaled_ratio(numerator, denominator, places) / 10**places


def basis_points(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part / total` in basis points, so rounded rates can be compared and subtracted exactly."""
    return scaled_ratio(part, total, 4)


def percent(part: ColumnOrName, total: ColumnOrName, places: int = 2) -> Column:
    """Return `100 * part / total` as a double, exactly rounded to `places` decimal places."""
    return scaled_ratio(part, total, places + 2) / 10**places


def rejection_basis_points(rejected: ColumnOrName, extracted: ColumnOrName) -> Column:
    """Return the rejection rate in basis points, or 0 if the extracted row count is null or not positive."""
    rejected, extracted = (
        as_column(count).cast("decimal(20,0)") for count in (rejected, extracted)
    )
    return when(extracted > 0, basis_points(rejected, extracted)).otherwise(0)


def quality_score(rejection_bps: Column) -> Column:
    """Return 100 minus the rejection percentage, given the rejection rate in basis points."""
    return (10_000 - rejection_bps) / 100
