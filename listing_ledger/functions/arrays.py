"""Row-level array operations that require no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_remove,
    array_size,
    element_at,
    least,
    map_from_entries,
    reverse,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def zip_shortest(
    left: Column, right: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine two arrays element-wise, truncating to the shorter one instead of padding like ``zip_with``."""
    return F.slice(
        zip_with(left, right, combine), 1, least(array_size(left), array_size(right))
    )


def run_bounds(items: Column, is_run_start: Callable[[Column], Column]) -> Column:
    """Split an array before each item that satisfies ``is_run_start`` and return each run's ``start`` and ``end``.

    Indices are zero-based and ``end`` is exclusive. Items before the first start belong to no run.
    """

    def build_bounds(starts: Column) -> Column:
        ends = F.slice(array_append(starts, array_size(items)), 2, array_size(starts))
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    start_indices = transform(
        items, lambda item, index: when(is_run_start(item), index).otherwise(-1)
    )
    return let(array_remove(start_indices, -1), build_bounds)


def key_value(key: Column, value: Column) -> Column:
    """Build a ``(key, value)`` struct."""
    return struct(key.alias("key"), value.alias("value"))


def last_value_by_key(pairs: Column) -> Column:
    """Convert an array of ``(key, value)`` structs to a map, keeping the last value for duplicate keys."""

    def build_map(reversed_pairs: Column) -> Column:
        keys = reversed_pairs["key"]
        values = reversed_pairs["value"]

        def build_entry(key: Column) -> Column:
            return struct(
                key, element_at(values, array_position(keys, key).cast("int"))
            )

        return map_from_entries(transform(array_distinct(keys), build_entry))

    return let(reverse(pairs), build_map)
