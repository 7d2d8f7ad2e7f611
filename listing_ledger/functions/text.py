"""Column functions for cleaning and matching scraped text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    get,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    rtrim,
)

# Unicode whitespace in code point order, including non-breaking spaces and the four ASCII separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` leaves line feeds and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_right(text: Column) -> Column:
    """Remove trailing Unicode whitespace."""
    return rtrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def clean_text(text: Column) -> Column:
    """Strip the text, returning null if the result is empty."""
    return empty_to_null(strip(text))


def first_capture(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match. Unlike ``regexp_extract``, no match gives null rather than ``""``."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def parse_grouped_number(digits: Column) -> Column:
    """Parse an integer with thousands separators, such as ``1,204``, returning null if it is invalid."""
    return replace(digits, lit(",")).try_cast("bigint")
