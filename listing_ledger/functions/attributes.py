"""Column functions that extract key-value attributes from a listing's info tiles and star votes."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    transform,
    translate,
    when,
)

from listing_ledger.functions.arrays import key_value, zip_shortest
from listing_ledger.functions.text import WHITE_SPACE, strip

# Substring of an image source that identifies a filled star.
FILLED_STAR_MARKER = "yellow"


def tile_key(tooltip: Column) -> Column:
    """A tooltip as a column name: ``" No. of Ratings. "`` gives ``no_of_ratings``."""
    return lower(replace(replace(strip(tooltip), lit(".")), lit(" "), lit("_")))


def tile_value(text: Column) -> Column:
    """Strip a tile's text and replace the three line feeds between number and unit with a space."""
    return replace(strip(text), lit("\n\n\n"), lit(" "))


def tile_pairs(tiles: Column) -> Column:
    """Convert an array of raw ``(tooltip, tile_text)`` structs to normalized ``(key, value)`` structs."""
    return transform(
        tiles,
        lambda tile: key_value(
            tile_key(tile["tooltip"]), tile_value(tile["tile_text"])
        ),
    )


def count_stars(image_sources: Column) -> Column:
    """Count the filled stars in a cell's image sources."""
    return array_size(
        F.filter(image_sources, lambda src: src.contains(FILLED_STAR_MARKER))
    )


def star_pairs(votes: Column, star_cells: Column) -> Column:
    """Zip a block's vote cells and star cells into ``(star_<filled stars>, vote text)`` structs."""

    def build_pair(vote: Column, cell: Column) -> Column:
        return key_value(
            concat(lit("star_"), count_stars(cell).cast("string")), strip(vote)
        )

    return zip_shortest(votes, star_cells, build_pair)


def vote_count(vote: Column) -> Column:
    """Parse a vote count such as ``" 1,204 "``, returning 0 for unsupported values like ``n/a`` or ``1.2K``."""
    digits = translate(vote, WHITE_SPACE + ",", "")
    return when(digits.rlike(r"\A[0-9]{1,12}\z"), digits.try_cast("bigint")).otherwise(
        0
    )


def attribute_column_name(key: Column, reserved: Collection[str]) -> Column:
    """Return an attribute's column name: its key, prefixed with ``tile_`` if empty or in ``reserved``."""
    return when(key.isin("", *reserved), concat(lit("tile_"), key)).otherwise(key)


def unique_attribute_column_name(key: Column, reserved: Collection[str]) -> Column:
    """Like :func:`attribute_column_name`, but map ``tile_date`` to ``tile_tile_date`` so ``date`` cannot collide."""
    unprefixed_key = regexp_replace(key, r"\A(?:tile_)++", "")
    return when(
        unprefixed_key.isin("", *reserved), concat(lit("tile_"), key)
    ).otherwise(key)
