"""Per-app aggregates across all crawls, shared by the other analytics modules.

Every visit captures an app's full changelog, so the entries can be heavily skewed towards popular apps.
These functions pre-aggregate before the shuffle, to one row per app or per app and install level. Entries
without a parseable date are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from listing_ledger.functions.changelog import (
    install_level,
    listed_category,
    mentions_installs,
    mentions_version,
)
from listing_ledger.functions.dates import parse_day
from listing_ledger.operators.crawl import get_enabled_batches
from listing_ledger.operators.frames import with_columns_computed_once
from listing_ledger.operators.joins import skew_join


def version_day() -> Column:
    """Return the date of a version entry, or null for any other entry."""
    return when(mentions_version(col("description")), parse_day(col("date_text")))


def latest_visit_agg() -> Column:
    """Return an aggregate expression for the ``fetched_at`` and ``batch_id`` of a group's latest visit."""
    return F.max(struct("fetched_at", "batch_id")).alias("last_visit")


def extract_milestones(entries: DataFrame) -> DataFrame:
    """Extract ``app_name``, ``day`` and install ``level`` from milestone entries, keeping duplicates."""
    description = col("description")
    day = parse_day(col("date_text"))
    level = install_level(description)
    milestones = with_columns_computed_once(
        entries.filter(mentions_installs(description)), day=day, level=level
    )
    return milestones.select("app_name", "day", "level").dropna()


def extract_versions(entries: DataFrame) -> DataFrame:
    """Extract ``app_name``, ``day`` and ``description`` from version entries, keeping duplicates."""
    versions = with_columns_computed_once(
        entries.filter(mentions_version(col("description"))),
        day=parse_day(col("date_text")),
    )
    return versions.select("app_name", "day", "description").dropna()


def get_first_reached_levels(entries: DataFrame) -> DataFrame:
    """Return the date each app first reached each install ``level``, as ``reached_on``."""
    return (
        extract_milestones(entries)
        .groupBy("app_name", "level")
        .agg(F.min("day").alias("reached_on"))
    )


def app_releases(entries: DataFrame) -> DataFrame:
    """Return ``released_on`` and ``category`` from the earliest version entry of each app that has one."""
    releases = (
        extract_versions(entries)
        .groupBy("app_name")
        .agg(F.min(struct("day", "description")).alias("release"))
    )
    return _unpack_release(releases)


def app_profiles(entries: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each app's ``released_on``, ``category``, highest level as ``installs``, and ``last_visit``.

    ``extra_aggs`` adds aggregates over the entries, which may reference the parsed ``day`` and ``level`` columns.
    """
    description = col("description")
    has_date = isnotnull("day")
    parsed = entries.withColumns(
        {"day": parse_day(col("date_text")), "level": install_level(description)}
    )
    profiles = parsed.groupBy("app_name").agg(
        F.min(
            when(has_date & mentions_version(description), struct("day", description))
        ).alias("release"),
        F.max(when(has_date, col("level"))).alias("installs"),
        latest_visit_agg(),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return _unpack_release(profiles)


def with_developer(apps: DataFrame, sheet: DataFrame) -> DataFrame:
    """Add the ``developer`` from the batch of each app's ``last_visit``, dropping unmatched apps."""
    developers = get_enabled_batches(sheet).select("batch_id", "developer").dropna()
    return skew_join(
        apps.withColumn("batch_id", col("last_visit.batch_id")),
        developers,
        ["batch_id"],
        "inner",
    )


def _unpack_release(apps: DataFrame) -> DataFrame:
    category = listed_category(col("release.description"))
    return with_columns_computed_once(
        apps, released_on=col("release.day"), category=category
    ).drop("release")
