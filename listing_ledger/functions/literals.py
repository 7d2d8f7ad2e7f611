"""Decoding of JavaScript literals: JSON that allows unquoted keys, single quotes, trailing commas and ``undefined``.

Arrays can mix types, so their elements are decoded into *tokens*. A token is the element's JSON text, or null for
null, except that a string is encoded as its content prefixed with a space. This distinguishes ``4.5`` from
``'4.5'`` in a plain string column, which is several times faster to process than a variant.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    isnull,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    substr,
    try_element_at,
    when,
)

from listing_ledger.functions.arrays import let

_JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_SENTINEL_KEY = "read to the end"

# _TRAILING_COMMA and _UNDEFINED skip quoted text, so strings containing "undefined" or "[a,]" are left unchanged.
_QUOTED = r"""  "[^"\\]*+(?:\\.[^"\\]*+)*+"?  |  '[^'\\]*+(?:\\.[^'\\]*+)*+'?  """
_TRAILING_COMMA = rf"(?x) ( {_QUOTED} | [\[{{,]\s*+, ) | ,(?=\s*+[\]}}])"
_UNDEFINED = rf"""(?x) \G ( (?: {_QUOTED} | [^'"u]++ | u(?!ndefined) )*+ ) undefined"""
_ESCAPED_QUOTE = r"(?<!\\)(?:\\\\)*+\\u002[27]"


def normalize_literal(literal: Column) -> Column:
    """Remove trailing commas and replace ``undefined`` with null, since Spark's JSON parser rejects both."""
    return regexp_replace(
        regexp_replace(literal, _TRAILING_COMMA, "$1"), _UNDEFINED, "$1null"
    )


def decode_literal(literal: Column) -> Column:
    """Decode a literal to a single token, or null if it is malformed."""
    return decode_normalized(normalize_literal(literal), "string")


def decode_normalized(literal: Column, data_type: str) -> Column:
    """Decode the output of :func:`normalize_literal` into tokens nested according to ``data_type``.

    Return null if it is malformed or does not match the type. Quoted keys are strings, so they also get a
    leading space.
    """
    return _decode(literal, data_type, lambda result: result["value"])


def is_malformed(literal: Column) -> Column:
    """Return whether the literal fails to decode. The literal ``null`` is valid."""
    return _decode(normalize_literal(literal), "string", lambda result: result).isNull()


def is_string(token: Column) -> Column:
    """Return whether the token is a string."""
    return token.startswith(" ")


def is_object(token: Column) -> Column:
    """Return whether the token is an object."""
    return token.startswith("{")


def is_null_or_array(token: Column) -> Column:
    """Return whether the token is null or an array."""
    return token.isNull() | token.startswith("[")


def token_kind(token: Column) -> Column:
    """Classify a token as ``string``, ``object``, ``number`` (including booleans) or ``other`` (null and arrays)."""
    return (
        when(is_string(token), "string")
        .when(is_object(token), "object")
        .when(is_null_or_array(token), "other")
        .otherwise("number")
    )


def string_value(token: Column) -> Column:
    """Return the content of a string token, or null for any other token."""
    content = replace(
        replace(substr(token, lit(2)), lit("' "), lit("'")), lit('" '), lit('"')
    )
    return when(is_string(token), content)


def number_value(token: Column) -> Column:
    """Return the value of a number token, or null for any other token, including quoted numbers and booleans."""
    return when(F.ascii(token).between(ord("-"), ord("9")), token.try_cast("double"))


def number_or_flag(token: Column) -> Column:
    """Return the value of a number token, 1 for true, 0 for false, or null for any other token."""
    return (
        when(token == "true", 1.0)
        .when(token == "false", 0.0)
        .otherwise(number_value(token))
    )


def array_members(token: Column) -> Column:
    """Return the element tokens of an array token, or null for any other token."""
    return when(token.startswith("["), from_json(token, "array<string>", _JSON_OPTIONS))


def object_entry(token: Column, key: str) -> Column:
    """Return an object's last entry for ``key`` as a struct whose ``value`` is a token, or null if there is none."""
    entries = map_entries(
        when(is_object(token), from_json(token, "map<string, string>", _JSON_OPTIONS))
    )
    return try_element_at(
        F.filter(entries, lambda entry: entry["key"].isin(key, f" {key}")), lit(-1)
    )


def _decode(
    literal: Column, data_type: str, extract: Callable[[Column], Column]
) -> Column:
    # Spark ignores trailing content after a complete value, so wrap the literal as the first of exactly two entries.
    # The input cannot spoof the wrapper's quoted keys: its quoted keys start with a space and unquoted keys have none.
    prefix = '{"the whole":{value:'
    suffix = f',"{_SENTINEL_KEY}":null}}}}'
    wrapped = concat(lit(prefix), let(literal, _mark_strings), lit(suffix))

    def extract_if_valid(result: Column) -> Column:
        entries = result["the whole"]
        is_single_value = get(map_keys(entries), 1) == _SENTINEL_KEY
        return when(is_single_value & isnull(result["error"]), extract(entries))

    return let(
        from_json(
            wrapped,
            f"`the whole` map<string, {data_type}>, error string",
            _JSON_OPTIONS,
        ),
        extract_if_valid,
    )


def _mark_strings(literal: Column) -> Column:
    """Insert a space after every quote.

    After an opening quote the space marks the token as a string. After a closing quote it is insignificant
    whitespace, and inside a string it is later removed by :func:`string_value`.
    """
    literal = when(
        literal.contains("\\"), regexp_replace(literal, _ESCAPED_QUOTE, "$0 ")
    ).otherwise(literal)
    return replace(replace(literal, lit("'"), lit("' ")), lit('"'), lit('" '))
