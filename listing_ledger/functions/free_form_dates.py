"""Parsing of common English and numeric dates without a fixed list of formats.

The time of day is extracted first. The remainder is tokenized into words and numbers, and each token's date field
is inferred from its value: a month name, a four-digit year, or a number too large to be a month.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    array_size,
    coalesce,
    date_sub,
    get,
    length,
    lit,
    lower,
    make_dt_interval,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    str_to_map,
    struct,
    transform,
    try_make_timestamp_ntz,
    when,
    zeroifnull,
)

from listing_ledger.functions.arrays import let
from listing_ledger.functions.dates import parse_timestamp
from listing_ledger.functions.text import strip

_MONTHS = "january february march april may june july august september october november december".split()

# Weekdays, ordinal suffixes and stop words, none of which affect the date.
_FILLER = r"\b(?:(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?|at|of|on|the)\b|(?<=\d)(?:st|nd|rd|th)\b"
# UTC offsets in hours. Among the ambiguous abbreviations, CST resolves to North America and IST to India.
_ZONES = {
    "hst": -10,
    "akst": -9,
    "akdt": -8,
    "pst": -8,
    "pdt": -7,
    "mst": -7,
    "mdt": -6,
    "cst": -6,
    "cdt": -5,
    "est": -5,
    "edt": -4,
    "brt": -3,
    "z": 0,
    "ut": 0,
    "utc": 0,
    "gmt": 0,
    "wet": 0,
    "west": 1,
    "bst": 1,
    "cet": 1,
    "cest": 2,
    "eet": 2,
    "eest": 3,
    "msk": 3,
    "ist": 5.5,
    "hkt": 8,
    "sgt": 8,
    "jst": 9,
    "kst": 9,
    "aest": 10,
    "aedt": 11,
    "nzst": 12,
    "nzdt": 13,
}
_ZONE = "|".join(_ZONES)
# Capture groups: hour, minute, second, meridiem (a or p), time zone, and the offset's sign, hours and minutes.
_TIME = (
    r"(?:(?<=\d)t|\b)(\d\d?)(?=:\d\d|\s*[ap]\.?m\b)(?::(\d\d)(?::(\d\d(?:\.\d+)?))?)?(?:\s*([ap])\.?m\b\.?)?"
    rf"(?:\s*\(?({_ZONE})\b)?(?:\s*([+-])(\d\d?)(?::?(\d\d))?\b(?:\s*\(?(?:{_ZONE})\b)?)?"
)
# Capture groups: amount and unit.
_RELATIVE_DATE = r"\A(\d{1,3}|an?|one)\s+(day|week|month|year)s?\s+ago\z"


def parse_free_form(text: Column, day_first: bool = False) -> Column:
    """Parse dates such as ``4th of July 2020``, ``7/4/20 3pm`` or ``2020-07-04T10:30+02:00``; return null on failure.

    ``7/4/2020`` is July 4 unless ``day_first`` is set; a number above 12 is the day either way. A missing day or
    month defaults to 1, two-digit years map to 1969-2068, and times with a time zone or offset are converted to UTC.
    """

    def parse_normalized(normalized: Column) -> Column:
        date_text = regexp_replace(regexp_replace(normalized, _TIME, " "), _FILLER, " ")
        date_text = regexp_replace(date_text, r"\b(\d{4})(\d\d)(\d\d)\b", "$1 $2 $3")
        tokens = struct(
            regexp_extract_all(date_text, lit(r"\p{L}+"), 0).alias("words"),
            regexp_extract_all(date_text, lit(r"\d+"), 0).alias("numbers"),
        )
        midnight = let(
            tokens, lambda t: _parse_date_tokens(t["words"], t["numbers"], day_first)
        )
        return midnight + _parse_time_of_day(normalized)

    return coalesce(
        parse_timestamp(text), let(_expand_compact_time(text), parse_normalized)
    )


def parse_relative(text: Column, today: Column) -> Column:
    """Parse ``today``, ``yesterday`` or text like ``3 weeks ago`` to midnight on that day; return null otherwise."""
    normalized = _normalize_text(text)
    amount = coalesce(
        regexp_extract(normalized, _RELATIVE_DATE, 1).try_cast("int"), lit(1)
    )
    unit = regexp_extract(normalized, _RELATIVE_DATE, 2)
    day = (
        when(normalized == "today", today)
        .when(normalized == "yesterday", date_sub(today, 1))
        .when(unit == "day", date_sub(today, amount))
        .when(unit == "week", date_sub(today, 7 * amount))
        .when(unit == "month", add_months(today, -amount))
        .when(unit == "year", add_months(today, -12 * amount))
    )
    return day.cast("timestamp_ntz")


def _normalize_text(text: Column) -> Column:
    return regexp_replace(lower(strip(text)), r"(?U)\s+", " ")


def _expand_compact_time(text: Column) -> Column:
    """The text with colons in a compact time such as that of ``20200704T103000``."""
    with_seconds = regexp_replace(
        _normalize_text(text), r"\b(\d{8})[t ]?(\d\d)(\d\d)(\d\d)(?!\d)", "$1t$2:$3:$4"
    )
    return regexp_replace(with_seconds, r"\b(\d{8})t(\d\d)(\d\d)(?!\d)", "$1t$2:$3")


def _parse_date_tokens(words: Column, numbers: Column, day_first: bool) -> Column:
    first, second, third = (get(numbers, index) for index in range(3))
    starts_with_year = (length(first) == 4) | (first.try_cast("int") > 31)
    starts_with_day = (
        (second.try_cast("int") <= 12) if day_first else (first.try_cast("int") > 12)
    )
    count, one = array_size(numbers), lit("1")

    numeric_parts = (
        when((count == 3) & starts_with_year, array(first, second, third))
        .when((count == 3) & starts_with_day, array(third, second, first))
        .when(count == 3, array(third, first, second))
        .when(
            (count < 3) & (length(first) == 4), array(first, coalesce(second, one), one)
        )
        .when((count == 2) & (length(second) == 4), array(second, first, one))
    )
    month = _month_number(get(words, 0)).cast("string")
    named_month_parts = when(
        (count <= 2) & starts_with_year, array(first, month, coalesce(second, one))
    ).when(count == 2, array(second, month, first))
    return let(
        when(array_size(words) == 0, numeric_parts).when(
            array_size(words) == 1, named_month_parts
        ),
        _timestamp_from_parts,
    )


def _month_number(word: Column) -> Column:
    """Return the month number for a name prefix: 0 if no month matches, null if it has fewer than three letters."""
    prefix_matches = transform(
        split(lit(" ".join(_MONTHS)), " "), lambda name: name.startswith(word)
    )
    return when(length(word) >= 3, array_position(prefix_matches, True))


def _timestamp_from_parts(parts: Column) -> Column:
    year, month, day = (parts[index].try_cast("int") for index in range(3))
    year_length, zero = length(parts[0]), lit(0)
    year = when((year_length == 4) & (year >= 1000), year).when(
        year_length == 2, (year + 31) % 100 + 1969
    )
    return try_make_timestamp_ntz(year, month, day, zero, zero, zero)


def _parse_time_of_day(normalized: Column) -> Column:
    """Parse the time of day as an interval since midnight UTC: zero if absent, null if out of range."""

    def extract_number(group: int, data_type: str = "int") -> Column:
        return coalesce(
            regexp_extract(normalized, _TIME, group).try_cast(data_type), lit(0)
        )

    hour = extract_number(1)
    minute = extract_number(2)
    second = extract_number(3, "decimal(8,6)")
    meridiem, zone, sign = (
        regexp_extract(normalized, _TIME, group) for group in (4, 5, 6)
    )
    is_valid_time = (
        (hour <= when(meridiem == "", 23).otherwise(12)) & (minute < 60) & (second < 60)
    )
    is_valid = is_valid_time & (extract_number(7) <= 18) & (extract_number(8) < 60)
    hour = (
        when(meridiem == "a", hour % 12)
        .when(meridiem == "p", hour % 12 + 12)
        .otherwise(hour)
    )
    zone_offsets = str_to_map(
        lit(",".join(f"{name}:{round(60 * hours)}" for name, hours in _ZONES.items()))
    )
    explicit_offset = 60 * extract_number(7) + extract_number(8)
    offset = (
        when(sign == "+", explicit_offset)
        .when(sign == "-", -explicit_offset)
        .otherwise(zeroifnull(zone_offsets[zone].cast("int")))
    )
    return when(
        is_valid, make_dt_interval(hours=hour, mins=minute - offset, secs=second)
    )
