"""Tables with one current row per key: the merged changelog, the daily ratings and the app catalog.

Each is a :class:`~listing_ledger.sources.tables.KeyedTable` paired with a function that converts a load into
rows to upsert. Late and duplicate loads are supported::

    table = open_changelog_table(folder)
    table.upsert(build_changelog_updates(todays_entries))
    table.current().show()
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from listing_ledger.operators.changelog import BATCH_APP_KEYS, app_summary, with_date
from listing_ledger.operators.crawl import get_enabled_batches
from listing_ledger.operators.joins import skew_join
from listing_ledger.operators.ratings import latest_ratings
from listing_ledger.sources.folders import Folder
from listing_ledger.sources.tables import KeyedTable

_ENTRY_KEYS = ("app_name", "date", "description")
_CHANGELOG_SCHEMA = "app_name string, date timestamp_ntz, description string, first_seen timestamp_ntz, last_seen timestamp_ntz"
_RATINGS_SCHEMA = (
    "app_name string, day date, rating double, "
    "fetched_at timestamp_ntz, batch_id bigint, page_seq bigint, point_pos int"
)
_CATALOG_SCHEMA = (
    "app_name string, batch_id bigint, developer string, first_seen_at timestamp_ntz, seen_at timestamp_ntz, "
    "release_date timestamp_ntz, app_category string, latest_date timestamp_ntz, latest_installs string"
)
_CATALOG_SUMMARY_COLUMNS = (
    "release_date",
    "app_category",
    "latest_date",
    "latest_installs",
)


def open_changelog_table(folder: Folder) -> KeyedTable:
    """Open the table of distinct app entries with first and last seen times. Upsert rows from :func:`build_changelog_updates`."""

    def merge_rows(df: DataFrame) -> DataFrame:
        by_entry = df.groupBy(*_ENTRY_KEYS)
        return by_entry.agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    return KeyedTable(folder, _CHANGELOG_SCHEMA, _ENTRY_KEYS, merge_rows)


def build_changelog_updates(entries: DataFrame) -> DataFrame:
    """Convert raw entries to rows for :func:`open_changelog_table`. Different formats of a date map to one entry."""
    seen_columns = (
        col("fetched_at").alias(name) for name in ("first_seen", "last_seen")
    )
    return with_date(entries).select("app_name", "date", "description", *seen_columns)


def open_ratings_table(folder: Folder) -> KeyedTable:
    """Open the table with one rating per app and day. Upsert rows from :func:`~listing_ledger.operators.ratings.extract_rated_points`.

    Each row records its source crawl, so a late-arriving older load cannot overwrite newer data.
    """
    return KeyedTable(folder, _RATINGS_SCHEMA, ["app_name", "day"], latest_ratings)


def open_catalog_table(folder: Folder) -> KeyedTable:
    """Open the table with one row per app, from the batch that last fetched it. Upsert rows from :func:`build_catalog_updates`."""

    def merge_rows(df: DataFrame) -> DataFrame:
        apps = df.groupBy("app_name").agg(
            F.max(
                struct("seen_at", "batch_id", "developer", *_CATALOG_SUMMARY_COLUMNS)
            ).alias("newest"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
        return apps.select("app_name", "first_seen_at", "newest.*").select(df.columns)

    return KeyedTable(folder, _CATALOG_SCHEMA, ["app_name"], merge_rows)


def build_catalog_updates(entries: DataFrame, sheet: DataFrame) -> DataFrame:
    """Build one summary row per batch and app for :func:`open_catalog_table`."""
    last_seen = entries.groupBy(*BATCH_APP_KEYS).agg(
        F.max("fetched_at").alias("seen_at")
    )
    summaries = app_summary(with_date(entries)).join(last_seen, list(BATCH_APP_KEYS))
    return skew_join(
        summaries,
        get_enabled_batches(sheet).select("batch_id", "developer"),
        ["batch_id"],
    ).select(
        "app_name",
        "batch_id",
        "developer",
        col("seen_at").alias("first_seen_at"),
        "seen_at",
        *_CATALOG_SUMMARY_COLUMNS
    )
