"""Date parsing and calendar arithmetic."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    datediff,
    dayofmonth,
    lit,
    regexp_replace,
    trunc,
    try_to_date,
    when,
    year,
)

from wardlake.functions import ColumnOrName, as_column
from wardlake.functions.text import SPACE_PATTERN

# Source feed date formats in order of precedence: '05/04/2023' is parsed as 4 May.
DATE_FORMATS = (
    "yyyy-M-d",
    "M/d/yyyy",
    "d-M-yyyy",
    "d/M/yyyy",
    "yyyy/M/d",
    "MMM d, yyyy",
    "d MMMM yyyy",
)

_MONTHS = "january february march april may june july august september october november december".split()
# Each token captures one part of the date; a month name captures its first three letters.
_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)([0-9]{4})",
    "MMMM": f"(?=([a-z]{{3}}))(?:{'|'.join(_MONTHS)})",
    "MMM": f"({'|'.join(month[:3] for month in _MONTHS)})",
    "M": "(0?[1-9]|1[0-2])",
    "d": "([0-9]{1,2})",
}


def _tokenize_format(date_format: str) -> list[str]:
    tokens = [match.group() for match in re.finditer(r"([A-Za-z])\1*|.", date_format)]
    parts = [token for token in tokens if token.isalpha()]
    if sorted(part[0] for part in parts) != ["M", "d", "y"] or not set(parts) <= set(
        _TOKEN_PATTERNS
    ):
        raise ValueError(
            f"Date format {date_format!r} must consist of yyyy, d, one of M, MMM and MMMM, and separators"
        )
    return tokens


def _build_date_regex(formats: Sequence[str]) -> str:
    """Build a regex matching any of the formats, with three capture groups each. Allows surrounding whitespace."""
    token_patterns = _TOKEN_PATTERNS | {" ": f"{SPACE_PATTERN}++"}
    patterns = [
        "".join(
            token_patterns.get(token, re.escape(token))
            for token in _tokenize_format(fmt)
        )
        for fmt in formats
    ]
    return rf"\A(?i){SPACE_PATTERN}*+(?:{'|'.join(patterns)}){SPACE_PATTERN}*+\z"


def _normalize_to_ymd(text: Column, formats: Sequence[str]) -> Column:
    """Rewrite a date string as year-month-day, or return null if no format matches."""
    groups = [
        token[0]
        for fmt in formats
        for token in _tokenize_format(fmt)
        if token.isalpha()
    ]
    # Only the matching format's capture groups are populated; the others expand to empty strings.
    backrefs = [
        "".join(
            f"${index}" for index, group in enumerate(groups, start=1) if group == part
        )
        for part in "yMd"
    ]
    return when(
        text.rlike(_build_date_regex(formats)),
        regexp_replace(text, _build_date_regex(formats), "-".join(backrefs)),
    )


def parse_date(text: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse trimmed text with the first format that fully matches. Returns null if none does or the date is invalid.

    A single regex selects the format, because trying each parser in turn would cost an exception per mismatch.
    """
    text = as_column(text)
    parsed_dates = []
    if numeric_formats := [fmt for fmt in formats if "MMM" not in fmt]:
        parsed_dates.append(_normalize_to_ymd(text, numeric_formats).try_cast("date"))
    if month_name_formats := [fmt for fmt in formats if "MMM" in fmt]:
        parsed_dates.append(
            try_to_date(_normalize_to_ymd(text, month_name_formats), "yyyy-MMM-d")
        )
    return coalesce(*parsed_dates)


def date_format_number(
    text: ColumnOrName, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Return the 1-based index of the first matching format, even for an invalid date, or null if none matches."""
    matches = [
        when(as_column(text).rlike(_build_date_regex([fmt])), index)
        for index, fmt in enumerate(formats, start=1)
    ]
    return coalesce(*matches).cast("long")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the days from `start` to `end` as a bigint, negative if `end` is earlier."""
    return datediff(end, start).cast("long")


def month_of(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def age_on(birth_date: ColumnOrName, as_of_date: date | Column) -> Column:
    """Return the age in whole years on `as_of_date`. In non-leap years, a 29 February birthday falls on 1 March."""

    def to_month_day(value: ColumnOrName) -> Column:
        return F.month(value) * 100 + dayofmonth(value)

    as_of_date = lit(as_of_date)
    is_before_birthday = to_month_day(birth_date) > to_month_day(as_of_date)
    return year(as_of_date) - year(birth_date) - is_before_birthday.cast("long")
