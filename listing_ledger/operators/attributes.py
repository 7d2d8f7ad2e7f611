"""Pivot each visit's tiles and star votes into one column per attribute."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from listing_ledger.functions.arrays import let
from listing_ledger.functions.attributes import (
    attribute_column_name,
    star_pairs,
    tile_key,
    tile_value,
)

VISIT_KEYS = ("batch_id", "page_seq")


def clean_tile_attributes(tiles: DataFrame) -> DataFrame:
    """Add each raw tile's cleaned ``key`` and ``value``, and its ``precedence`` among the visit's attributes."""
    return tiles.withColumns(
        {
            "key": tile_key(col("tooltip")),
            "value": tile_value(col("tile_text")),
            "precedence": _precedence(0, lit(0)),
        }
    )


def clean_star_attributes(cells: DataFrame) -> DataFrame:
    """Explode vote and star cell pairs into rows with ``key``, ``value`` and ``precedence``.

    Stars override tiles with the same key. A block with no pairs yields one null-key row to preserve its visit.
    """
    pairs = cells.select(
        "*",
        posexplode_outer(star_pairs(col("votes"), col("srcs"))).alias("place", "pair"),
    )
    return pairs.select("*", "pair.*", _precedence(1, col("place")).alias("precedence"))


def build_attribute_rows(tiles: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per tile and per star pair for each visit."""
    columns = [*VISIT_KEYS, "key", "value", "precedence"]
    return (
        clean_tile_attributes(tiles)
        .select(columns)
        .unionByName(clean_star_attributes(cells).select(columns))
    )


def sanitise_attribute_keys(df: DataFrame, reserved: Collection[str]) -> DataFrame:
    """Rename keys that are invalid as column names or collide with the ``reserved`` names."""
    return df.withColumn("key", attribute_column_name(col("key"), reserved))


def aggregate_visit_attributes(
    df: DataFrame, visit_keys: Sequence[str] = VISIT_KEYS
) -> DataFrame:
    """Aggregate to one ``attributes`` map per visit in a single shuffle, dropping duplicates during aggregation."""

    def to_deduplicated_map(sorted_entries: Column) -> Column:
        last_per_key = F.filter(
            sorted_entries,
            lambda entry, i: ~entry["key"].eqNullSafe(
                get(sorted_entries, i + 1)["key"]
            ),
        )
        return let(
            last_per_key,
            lambda deduplicated: map_from_arrays(
                deduplicated["key"], deduplicated["value"]
            ),
        )

    entries = collect_set(when(isnotnull("key"), struct("key", "precedence", "value")))
    return df.groupBy(*visit_keys).agg(
        let(sort_array(entries), to_deduplicated_map).alias("attributes")
    )


def collect_attribute_keys(df: DataFrame) -> list[str]:
    """Return the sorted distinct non-null ``key`` values, collected to the driver because they define a schema."""
    return sorted(row.key for row in df.select("key").dropna().distinct().collect())


def expand_attribute_map(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the ``attributes`` map with one string column per key, null where the key is missing."""
    other_columns = [name for name in visits.columns if name != "attributes"]
    return visits.select(
        *other_columns, *(col("attributes")[key].alias(key) for key in keys)
    )


def _precedence(section: int, pair_index: Column) -> Column:
    return struct(lit(section).alias("section"), "pos", pair_index.alias("place"))
