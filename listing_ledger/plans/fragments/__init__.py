"""Jobs that run individual load stages on the archived fragments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, flatten, isnotnull, isnull, when

from listing_ledger.operators import attributes, changelog, ratings
from listing_ledger.operators.attributes import VISIT_KEYS
from listing_ledger.operators.frames import checkpoint_frame
from listing_ledger.sources.crawl import read_table
from listing_ledger.sources.folders import resolve_output_folder
from listing_ledger.sources.tables import Table

DEFAULT_ATTRIBUTES = (
    "downloads",
    "avg_rating",
    "no_of_ratings",
    "app_size",
    "price",
    "min_os_version",
    "libraries",
    "privacy_score",
    *(f"star_{stars}" for stars in range(6)),
)


def tag_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all changelog entries with parsed dates, tagging install milestones and version updates."""
    tagged = changelog.tag_entries(read_table(spark, data_dir, "changelog_entries"))
    return tagged.select(
        *VISIT_KEYS, "pos", "app_name", "date", "status", "installs", "update"
    )


def app_summary(spark: SparkSession, data_dir: str, tidy: bool = False) -> DataFrame:
    """Return the release date, category and last two install milestones per batch and app."""
    return changelog.app_summary(_read_dated_entries(spark, data_dir), tidy)


def last_two_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last two install milestones per batch and app, including apps with no release entry."""
    return changelog.last_two_milestones(_read_dated_entries(spark, data_dir))


def first_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's first release across all crawls, with a cleaned category."""
    return changelog.first_releases(_read_dated_entries(spark, data_dir))


def widen_attributes(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = DEFAULT_ATTRIBUTES
) -> DataFrame:
    """Pivot attributes to one row per visit, with a string column for each of the given attribute keys."""
    tiles = read_table(spark, data_dir, "info_tiles")
    star_cells = read_table(spark, data_dir, "star_cells")
    attribute_rows = attributes.build_attribute_rows(tiles, star_cells)
    return attributes.expand_attribute_map(
        attributes.aggregate_visit_attributes(attribute_rows), keys
    )


def decode_rating_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each visit's rating payload to one row per item, with its kind and raw value."""
    return ratings.decode_items(_read_visit_payloads(spark, data_dir).drop("app_name"))


def rating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating history with one row per chart point instead of one per item."""
    valid_payloads = ratings.validate_payloads(
        _read_visit_payloads(spark, data_dir)
    ).filter(isnull("reason"))
    return ratings.explode_points(valid_payloads, [*VISIT_KEYS, "app_name"]).select(
        *VISIT_KEYS,
        "point_pos",
        "app_name",
        "rating_history_date",
        "rating_moving_avg",
        "rating_status",
    )


def quarantine_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation result for each visit's payload and quarantine rejected payloads for inspection."""
    is_rejected = isnotnull("reason")
    validation_results = checkpoint_frame(
        ratings.validate_payloads(_read_visit_payloads(spark, data_dir)).select(
            *VISIT_KEYS,
            "app_name",
            "reason",
            array_size(flatten("points")).cast("bigint").alias("item_count"),
            when(is_rejected, col("payload")).alias("payload"),
        )
    )
    Table(
        resolve_output_folder(spark, output_dir, "quarantine") / "payload_quarantine"
    ).replace(validation_results.filter(is_rejected))
    return validation_results.drop("payload")


def _read_dated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.with_date(read_table(spark, data_dir, "changelog_entries"))


def _read_visit_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one payload per visit, deduplicating repeated deliveries."""
    return (
        read_table(spark, data_dir, "rating_payloads")
        .select(*VISIT_KEYS, "app_name", "payload")
        .distinct()
    )
