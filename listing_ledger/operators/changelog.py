"""Tag changelog entries and summarise each app's release and install milestones within a batch.

Functions that sort entries require the ``date`` column added by :func:`with_date`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_repeat,
    col,
    count,
    desc,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from listing_ledger.functions.arrays import let
from listing_ledger.functions.changelog import (
    extract_category,
    mentions_installs,
    mentions_version,
    milestone_label,
    tag_installs,
    tag_version,
    tidy_category,
    trim_category,
)
from listing_ledger.functions.dates import DateParser, parse_timestamp
from listing_ledger.functions.text import strip
from listing_ledger.operators.ranking import first_per_group, last_n_per_group

# Each app is summarised once per batch. Its entries are sorted by date (nulls last), then by crawl order.
BATCH_APP_KEYS = ("batch_id", "app_name")
ENTRY_ORDER = ("date", "page_seq", "pos")


def with_date(
    entries: DataFrame, date_parser: DateParser = parse_timestamp
) -> DataFrame:
    """Parse ``date_text`` into a ``date`` timestamp column."""
    return entries.withColumn("date", date_parser(col("date_text")))


def tag_entries(
    entries: DataFrame, date_parser: DateParser = parse_timestamp
) -> DataFrame:
    """Add the parsed ``date`` and ``status``, and extract ``installs`` and ``update`` tags from the description."""
    status_text = col("status_text")
    description = col("description")
    # The crawler populates the status from the date, so it rarely needs to be parsed separately.
    status = when(status_text == col("date_text"), col("date")).otherwise(
        date_parser(status_text)
    )
    tags = {
        "status": status,
        "installs": tag_installs(description),
        "update": tag_version(description),
    }
    return with_date(entries, date_parser).withColumns(tags)


def filter_install_events(entries: DataFrame) -> DataFrame:
    """Filter to install milestone entries and add their ``label``."""
    description = col("description")
    return entries.filter(mentions_installs(description)).withColumn(
        "label", milestone_label(description)
    )


def filter_version_events(entries: DataFrame) -> DataFrame:
    """Filter to version update entries. These may also be install milestones."""
    return entries.filter(mentions_version(col("description")))


def last_two_milestones(entries: DataFrame) -> DataFrame:
    """Return the last two milestones per batch and app, ranked oldest first in ``milestone_rank``.

    A milestone with a null date sorts last, so it counts as one of the two, but its rank is null.
    """
    oldest_first = Window.partitionBy(*BATCH_APP_KEYS).orderBy(desc("from_end"))
    rank = when(isnotnull("date"), row_number().over(oldest_first))
    last_two = last_n_per_group(
        filter_install_events(entries), BATCH_APP_KEYS, ENTRY_ORDER, 2
    )
    return last_two.select(
        *BATCH_APP_KEYS,
        "page_seq",
        "pos",
        "date",
        "label",
        rank.alias("milestone_rank"),
    )


def pair_milestones(
    milestones: DataFrame, keys: tuple[str, ...], rank: Column
) -> DataFrame:
    """Pivot each group's lowest- and highest-ranked ``date`` and ``label`` into previous and latest columns.

    A single-row group uses that row for both.
    """
    return milestones.groupBy(*keys).agg(
        min_by("date", rank).alias("previous_date"),
        min_by("label", rank).alias("previous_installs"),
        max_by("date", rank).alias("latest_date"),
        max_by("label", rank).alias("latest_installs"),
    )


def app_summary(entries: DataFrame, tidy: bool = False) -> DataFrame:
    """Return the release, category and last two milestones in one row per batch and app with a version entry.

    Categories and labels keep their surrounding whitespace for consistency with historical data. With ``tidy``
    they are stripped, and ``in`` and ``for`` only match as whole words.
    """
    return _build_summary(entries, entries, tidy)


def aggregate_visit_highlights(entries: DataFrame) -> DataFrame:
    """Compute per-visit ``rows`` counts and the ``highlights`` needed for a summary in a single aggregation.

    Each visit produces one narrow row per distinct milestone, plus one for all its other entries.
    """
    date = col("date")
    pos = col("pos")
    description = col("description")
    first_version = F.min(
        when(mentions_version(description), _entry_sort_key(date, pos, description))
    )
    milestone = when(
        mentions_installs(description),
        _entry_sort_key(date, pos, tag_installs(description)),
    )
    # Keep up to two copies: a duplicated milestone can be both the previous and the latest in a summary.
    copies = array_repeat("milestone", least(count("milestone"), lit(2)).cast("int"))
    grouped = entries.withColumn("milestone", milestone).groupBy(
        *BATCH_APP_KEYS, "page_seq", "milestone"
    )
    return grouped.agg(
        count("*").alias("rows"), _highlights_struct(first_version, copies)
    ).drop("milestone")


def build_page_highlights(
    entries: Column, date_parser: DateParser = parse_timestamp
) -> Column:
    """Build the ``highlights`` struct (first version and last two milestones) from a page's array of entries."""

    def matching_sort_keys(predicate: Callable[[Column], Column]) -> Column:
        def to_sort_key(entry: Column, pos: Column) -> Column:
            text = entry["description"]
            return when(
                predicate(text),
                let(
                    date_parser(entry["date_text"]),
                    lambda date: _entry_sort_key(date, pos, text),
                ),
            )

        return array_compact(transform(entries, to_sort_key))

    return _highlights_struct(
        array_min(matching_sort_keys(mentions_version)),
        matching_sort_keys(mentions_installs),
    )


def summarise_highlights(visits: DataFrame, tidy: bool = False) -> DataFrame:
    """Build the same summary as :func:`app_summary` from the ``highlights`` of all visits."""
    visit_keys = [*BATCH_APP_KEYS, "page_seq"]
    versions = visits.select(*visit_keys, "highlights.first_version.*")
    return _build_summary(
        versions, visits.select(*visit_keys, inline("highlights.last_milestones")), tidy
    )


def first_releases(entries: DataFrame) -> DataFrame:
    """Return each app's first version entry across all batches, with its ``version`` text and cleaned ``category``."""
    description = col("release_description")
    releases = _get_releases(
        entries, ("app_name",), ("date", "batch_id", "page_seq", "pos")
    )
    return releases.withColumns(
        {"version": tag_version(description), "category": tidy_category(description)}
    )


def _entry_sort_key(date: Column, pos: Column, description: Column) -> Column:
    fields = {
        "undated": date.isNull(),
        "date": date,
        "pos": pos.cast("bigint"),
        "description": description,
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def _highlights_struct(first_version: Column, milestones: Column) -> Column:
    last_two = F.slice(sort_array(milestones, asc=False), 1, 2)
    return struct(
        first_version.alias("first_version"), last_two.alias("last_milestones")
    ).alias("highlights")


def _build_summary(versions: DataFrame, milestones: DataFrame, tidy: bool) -> DataFrame:
    releases = _get_releases(versions, BATCH_APP_KEYS, ENTRY_ORDER)
    description = col("release_description")
    category = (
        tidy_category(description)
        if tidy
        else trim_category(extract_category(description))
    )
    ranked = last_two_milestones(milestones)
    if tidy:
        ranked = ranked.withColumn("label", strip(col("label")))
    paired = pair_milestones(ranked, BATCH_APP_KEYS, col("milestone_rank"))
    return releases.withColumn("app_category", category).join(
        paired, list(BATCH_APP_KEYS), "left"
    )


def _get_releases(
    entries: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]
) -> DataFrame:
    return first_per_group(filter_version_events(entries), keys, order).select(
        *keys,
        col("date").alias("release_date"),
        col("description").alias("release_description"),
        year("date").alias("release_year"),
    )
