"""Column expressions for cleaning and normalizing raw text."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    element_at,
    lit,
    lower,
    map_from_arrays,
    nullif,
    try_element_at,
    when,
)

from wardlake.functions import ColumnOrName, as_column

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: ColumnOrName) -> Column:
    """Trim and lowercase text for comparisons that ignore case and surrounding whitespace."""
    return lower(strip(text))


def strip_to_null(text: ColumnOrName, placeholders: Sequence[str] = ()) -> Column:
    """Trim text, returning null if the result is empty or one of `placeholders`."""
    stripped = strip(text)
    return (
        when(~stripped.isin("", *placeholders), stripped)
        if placeholders
        else nullif(stripped, lit(""))
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def in_domain(
    text: ColumnOrName, allowed: Iterable[str], default: str | None = None
) -> Column:
    """Return the trimmed text if it exactly matches a value in `allowed`, otherwise `default`."""
    return coalesce(
        _map_lookup({value: value for value in allowed}, strip(text)), lit(default)
    )


def normalize_spelling(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up the trimmed, lowercased text in `mapping`, whose keys must be lowercase. Returns null if not found."""
    return _map_lookup(mapping, fold(text))


def label_at(labels: Sequence[str], index: ColumnOrName) -> Column:
    """Return the label at the given 1-based index."""
    return element_at(lit(list(labels)), as_column(index).cast("int"))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()]
    )


def full_name() -> Column:
    """Concatenate the unmodified `first_name` and `last_name` with a space. Returns null if either is null."""
    return concat("first_name", lit(" "), "last_name")
