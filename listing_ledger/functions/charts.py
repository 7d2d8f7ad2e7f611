"""Column functions that parse the JavaScript literal holding a page's rating chart data.

A payload is a list of series, such as ``[{key:'Rating',values:[['2024-01-05',4.3,{annotationText:'x'}]]}]``.
Only the first series is used. Each inner list of its ``values`` is a *point*, and each element of a point is an
*item*, represented as a token (see :mod:`~listing_ledger.functions.literals`). An item's type determines its
meaning: a string is a date, a number is a rating, and an object is an annotation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    forall,
    get,
    isnotnull,
    transform,
    when,
)

from listing_ledger.functions.arrays import let
from listing_ledger.functions.literals import (
    array_members,
    decode_literal,
    decode_normalized,
    object_entry,
    normalize_literal,
    string_value,
)
from listing_ledger.functions.text import first_capture

# The assignment that precedes the payload in a script, and the key of an object item's annotation text.
PAYLOAD_ASSIGNMENT = "var ratingHistoryData = "
ANNOTATION_KEY = "annotationText"

_SERIES_SCHEMA = (
    "array<struct<values: array<array<string>>, ` values`: array<array<string>>>>"
)


def extract_script_payloads(scripts: Column) -> Column:
    """Extract the payload, up to the first ``;``, from each script that assigns one on a single line."""
    pattern = rf"{PAYLOAD_ASSIGNMENT}([^;\n]*+);"
    return array_compact(
        transform(scripts, lambda script: first_capture(script, pattern))
    )


def parse_series_values(payload: Column) -> Column:
    """Parse the first series' ``values`` into arrays of items, or null on failure. Non-array elements become null.

    Strategies are tried cheapest first. Most payloads decode as is, and most others after normalization.
    If any series does not match the schema, the payload is parsed level by level, since only the first is needed.
    The same fallback applies when the key appears both quoted and unquoted; the last occurrence takes precedence.
    """

    def parse_with_schema(literal: Column) -> Column:
        first_series = get(decode_normalized(literal, _SERIES_SCHEMA), 0)
        return let(
            first_series, lambda series: coalesce(series["values"], series[" values"])
        )

    def parse_by_level(token: Column) -> Column:
        values = object_entry(get(array_members(token), 0), "values")["value"]
        return transform(array_members(values), array_members)

    may_have_quoted_key = (
        payload.contains("values'")
        | payload.contains('values"')
        | payload.contains("\\u")
    )
    has_consistent_quoting = ~(may_have_quoted_key & payload.rlike(r"values\s*:"))
    fast_path = when(
        has_consistent_quoting,
        coalesce(
            parse_with_schema(payload), parse_with_schema(normalize_literal(payload))
        ),
    )
    return coalesce(fast_path, let(decode_literal(payload), parse_by_level))


def parse_chart_points(payload: Column) -> Column:
    """Return the result of :func:`parse_series_values` if every element is a point, otherwise null."""
    return let(
        parse_series_values(payload),
        lambda values: when(forall(values, isnotnull), values),
    )


def has_annotation(item: Column) -> Column:
    """Return whether the item is an object containing the annotation key, regardless of its value."""
    return object_entry(item, ANNOTATION_KEY).isNotNull()


def annotation_text(item: Column) -> Column:
    """Return an object item's annotation if it is a string, otherwise null."""
    return let(object_entry(item, ANNOTATION_KEY)["value"], string_value)
