"""Build the rows of the two history tables.

``download_history`` has one row per changelog entry, with its tags, its page's attributes and its app's
summary. ``rating_history`` has one row per rating chart item. Neither is deduplicated: a page that is
linked twice produces its rows twice. Both start with the columns that identify the row's crawl position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    transform,
)

from listing_ledger.functions.arrays import last_value_by_key
from listing_ledger.functions.attributes import unique_attribute_column_name
from listing_ledger.functions.dates import timestamp_literal
from listing_ledger.history.options import LoadOptions
from listing_ledger.operators.attributes import (
    VISIT_KEYS,
    build_attribute_rows,
    collect_attribute_keys,
    aggregate_visit_attributes,
    expand_attribute_map,
)
from listing_ledger.operators.changelog import (
    BATCH_APP_KEYS,
    build_page_highlights,
    summarise_highlights,
    tag_entries,
    aggregate_visit_highlights,
    with_date,
)
from listing_ledger.operators.frames import quoted, stored
from listing_ledger.operators.joins import SaltedJoin, skew_join
from listing_ledger.operators.ratings import explode_items

POSITION_COLUMNS = ("batch_id", "page_seq", "pos", "app_name")
ENTRY_COLUMNS = (*POSITION_COLUMNS, "date", "status", "description")
DERIVED_COLUMNS = (
    "installs",
    "update",
    "release_date",
    "release_description",
    "latest_date",
    "latest_installs",
    "previous_date",
    "previous_installs",
    "inserted_at",
    "app_category",
    "release_year",
)
HEADLINE_ATTRIBUTES = (
    "downloads",
    "app_size",
    "price",
    "star_1",
    "star_2",
    "star_3",
    "star_4",
    "star_5",
)
RATING_COLUMNS = (
    *POSITION_COLUMNS,
    "rating_history_date",
    "rating_moving_avg",
    "rating_status",
    "inserted_at",
)

# Attribute columns must not collide with the history table's own columns or with its input columns.
_INPUT_COLUMNS = (
    "fetch_id",
    "changelog_entries",
    "date_text",
    "status_text",
    "change_type",
)
RESERVED_COLUMNS = (*ENTRY_COLUMNS, *DERIVED_COLUMNS, "entry_year", *_INPUT_COLUMNS)


def download_rows_from_fragments(
    entries: DataFrame, tiles: DataFrame, cells: DataFrame, options: LoadOptions
) -> DataFrame:
    """Build the download history from raw changelog entries, tiles and star cells, with one row per entry.

    Summaries and attributes are first aggregated per visit. The entries are then read a second time and shuffled by
    page, so a hot app or batch does not skew the partitions.
    """
    attributes = stored(
        aggregate_visit_attributes(
            build_attribute_rows(tiles, cells).withColumn(
                "key", _column_name_for_key(col("key"))
            )
        )
    )
    attribute_columns = collect_attribute_keys(attributes.select(explode("attributes")))
    join_keys = [*VISIT_KEYS, "app_name"]
    visits = stored(aggregate_visit_highlights(with_date(entries, options.read_date)))
    enriched_visits = _with_summaries(
        visits.select(join_keys).distinct(), visits, options
    )
    enriched_visits = skew_join(
        enriched_visits, expand_attribute_map(attributes, attribute_columns), VISIT_KEYS
    )
    rows = entries.select(
        *POSITION_COLUMNS, "date_text", "status_text", "description", "change_type"
    )
    return _select_download_columns(
        SaltedJoin(visits, join_keys, weight="rows").join(
            rows, enriched_visits, "left"
        ),
        attribute_columns,
        options,
    )


def download_rows_from_pages(
    visits: DataFrame, pages: DataFrame, page_join: SaltedJoin, options: LoadOptions
) -> DataFrame:
    """Build the download history by joining visits to pages that passed validation, using ``page_join``.

    Summaries are computed from three entries per page. The other entries stay nested in one row until the page's
    attributes and summary have been joined, so the wide output rows are never shuffled.
    """
    attribute_pairs = transform(
        concat("tiles", "stars"),
        lambda pair: pair.withField("key", _column_name_for_key(pair["key"])),
    )
    attribute_columns = collect_attribute_keys(pages.select(inline(attribute_pairs)))
    page_content = pages.select(
        "fetch_id",
        col("entries").alias("changelog_entries"),
        last_value_by_key(attribute_pairs).alias("attributes"),
    )

    highlights = pages.select(
        "fetch_id", build_page_highlights(col("entries"), options.read_date)
    )
    rows = _with_summaries(visits, stored(page_join.join(visits, highlights)), options)
    rows = page_join.join(rows, expand_attribute_map(page_content, attribute_columns))
    return _select_download_columns(_explode_entries(rows), attribute_columns, options)


def rating_rows(valid_visits: DataFrame, options: LoadOptions) -> DataFrame:
    """Build the rating history from visits whose payloads passed validation."""
    rows = explode_items(valid_visits, [*VISIT_KEYS, "app_name"], options.read_date)
    return _with_inserted_at(rows, options).select(*RATING_COLUMNS)


def select_headline_columns(downloads: DataFrame) -> DataFrame:
    """Project a download history to a fixed schema with only the :data:`HEADLINE_ATTRIBUTES`, null where missing."""
    missing_columns = {
        key: lit(None).cast("string")
        for key in HEADLINE_ATTRIBUTES
        if key not in downloads.columns
    }
    optional_columns = ["change_type"] if "change_type" in downloads.columns else []
    return downloads.withColumns(missing_columns).select(
        *ENTRY_COLUMNS, *HEADLINE_ATTRIBUTES, *DERIVED_COLUMNS, *optional_columns
    )


def _column_name_for_key(key: Column) -> Column:
    return unique_attribute_column_name(key, RESERVED_COLUMNS)


def _with_summaries(
    visits: DataFrame, highlights: DataFrame, options: LoadOptions
) -> DataFrame:
    """Left-join app summaries, which include the load time. An app without a version entry gets neither."""
    summaries = _with_inserted_at(
        summarise_highlights(highlights, options.tidy), options
    )
    return SaltedJoin(highlights, BATCH_APP_KEYS).join(visits, summaries, "left")


def _with_inserted_at(df: DataFrame, options: LoadOptions) -> DataFrame:
    return df.withColumn(
        "inserted_at", timestamp_literal(options.started_now().load_time)
    )


def _explode_entries(visits: DataFrame) -> DataFrame:
    exploded = visits.select(
        "*", posexplode("changelog_entries").alias("pos", "one entry")
    )
    exploded = exploded.select("*", "`one entry`.*").drop(
        "changelog_entries", "one entry"
    )
    return exploded.withColumns(
        {"pos": col("pos").cast("bigint"), "status_text": col("date_text")}
    )


def _select_download_columns(
    df: DataFrame, attribute_columns: Sequence[str], options: LoadOptions
) -> DataFrame:
    optional_columns = ["change_type"] if options.with_change_type else []
    tagged = tag_entries(df, options.read_date)
    return tagged.select(
        *ENTRY_COLUMNS,
        *map(quoted, attribute_columns),
        *DERIVED_COLUMNS,
        *optional_columns
    )
