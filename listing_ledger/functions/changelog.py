"""Column functions that parse installs, versions, categories and prices from changelog descriptions.

Matching is case-sensitive, and the ``(?d)`` flag makes the line feed the only line terminator.
Patterns are anchored to the start of a line so that matching time is linear in the length of the text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from listing_ledger.functions.text import (
    clean_text,
    first_capture,
    parse_grouped_number,
)

# Keywords that identify install milestones and version updates.
INSTALLS = "installs"
VERSION = "Version"

# Set of characters (not a prefix) that has always been trimmed from both ends of the history's app_category column.
CATEGORY_TRIM_CHARACTERS = "app_category"

_INSTALL_COUNT = r"([1-9][0-9,]{0,14})\+"
_PRICE = r"(free|\$[0-9]{1,8}\.[0-9]{2})"
_PRICE_CHANGE = rf"\APrice changed from {_PRICE} to {_PRICE}\z"


def mentions_installs(description: Column) -> Column:
    """Return whether the entry is an install milestone. Supports Parquet predicate pushdown."""
    return description.contains(INSTALLS)


def mentions_version(description: Column) -> Column:
    """Return whether the entry is a version update. Supports Parquet predicate pushdown."""
    return description.contains(VERSION)


def tag_installs(description: Column) -> Column:
    """Extract the first line containing ``installs``, through its last ``installs``, or null if there is none."""
    return when(
        mentions_installs(description),
        regexp_extract(description, f"(?dm)^.*{INSTALLS}", 0),
    )


def tag_version(description: Column) -> Column:
    """Extract the text from the first ``Version`` to the end of its line, or null if there is none."""
    return when(
        mentions_version(description),
        regexp_extract(description, f"(?d){VERSION}.*", 0),
    )


def milestone_label(description: Column) -> Column:
    """The install tag without the word ``installs``. Padding stays: ``500+ installs`` gives ``"500+ "``."""
    return replace(tag_installs(description), lit(INSTALLS))


def install_level(description: Column) -> Column:
    """The number in ``1,000+ installs``; null for other wordings such as ``5K+ installs``."""
    digits = regexp_extract(description, f"{_INSTALL_COUNT} {INSTALLS}", 1)
    return when(mentions_installs(description), parse_grouped_number(digits))


def parse_download_level(tile_text: Column) -> Column:
    """The number in a downloads tile such as ``1,000+ downloads``; else null."""
    return parse_grouped_number(first_capture(tile_text, _INSTALL_COUNT))


def extract_category(description: Column) -> Column:
    """Extract the text between a line's first ``in`` and last ``for``, ignoring word boundaries."""
    return first_capture(description, r"(?dm)^(?>.*?in)(.*)for")


def trim_category(category: Column) -> Column:
    """Trim :data:`CATEGORY_TRIM_CHARACTERS` from both ends. Spaces are kept, so ``" Tools "`` is unchanged."""
    return btrim(category, lit(CATEGORY_TRIM_CHARACTERS))


def tidy_category(description: Column) -> Column:
    """Extract and strip the text between the whole words ``in`` and ``for``, or null if there is none."""
    return clean_text(first_capture(description, r"(?Udm)^(?>.*?\bin\b)(.*)\bfor\b"))


def listed_category(description: Column) -> Column:
    """The category in the site's standard wording, ``Version 1.0 in Tools for free``; else null."""
    return first_capture(description, r"(?dm)^(?>.*? in )(.+) for ")


def version_note(description: Column) -> Column:
    """Extract the release note from a version entry by removing boilerplate such as ``Updated to Version 2.1: ``."""
    return regexp_replace(
        description, rf"(?dm)^.*?{VERSION} \d[\w.]*+:?(?: in .+ for .*)?", ""
    )


def wording(description: Column) -> Column:
    """Reduce a description to a template by replacing every number with ``#``, e.g. ``Version #``."""
    return regexp_replace(description, "[0-9][0-9.,]*", "#")


def is_price_change(description: Column) -> Column:
    """Return whether the entire description matches ``Price changed from A to B``."""
    return description.startswith("Price changed from ") & description.rlike(
        _PRICE_CHANGE
    )


def parse_price_change(description: Column) -> tuple[Column, Column]:
    """Parse the old and new prices from a price change, treating ``free`` as zero."""

    def extract_price(group: int) -> Column:
        price = regexp_extract(description, _PRICE_CHANGE, group)
        return (
            when(price == "free", "0")
            .otherwise(ltrim(price, lit("$")))
            .try_cast("decimal(10,2)")
        )

    return extract_price(1), extract_price(2)
