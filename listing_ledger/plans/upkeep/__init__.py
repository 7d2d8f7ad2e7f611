"""Jobs that backfill the maintained tables from the archive, one crawl month at a time.

If the table already exists in ``output_dir``, the job updates it.
"""

from pyspark.sql import DataFrame, SparkSession

from listing_ledger.operators.frames import ensure_parallelism
from listing_ledger.operators.ratings import extract_rated_points
from listing_ledger.sources.crawl import read_table
from listing_ledger.sources.folders import resolve_output_folder
from listing_ledger.sources.tables import KeyedTable, Table
from listing_ledger.upkeep import attributes, cleaning, current
from listing_ledger.upkeep.backfill import split_at_time_midpoint, split_by_month


def merge_changelog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all recrawls into a deduplicated changelog with first-seen and last-seen timestamps."""
    table = current.open_changelog_table(
        resolve_output_folder(spark, output_dir, "changelog") / "merged_changelog"
    )
    return _backfill(
        table,
        current.build_changelog_updates(
            read_table(spark, data_dir, "changelog_entries")
        ),
        "last_seen",
    )


def upsert_daily_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ratings from overlapping and revised charts, keeping the latest per app and day."""
    table = current.open_ratings_table(
        resolve_output_folder(spark, output_dir, "ratings") / "daily_ratings"
    )
    points = extract_rated_points(
        ensure_parallelism(read_table(spark, data_dir, "rating_payloads"))
    )
    return _backfill(table, points, "fetched_at").select(
        "app_name", "day", "rating", "fetched_at"
    )


def upsert_app_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all batch summaries into the catalog, keeping one current row per app."""
    table = current.open_catalog_table(
        resolve_output_folder(spark, output_dir, "catalog") / "app_catalog"
    )
    entries = read_table(spark, data_dir, "changelog_entries")
    watchlist = read_table(spark, data_dir, "watchlist")
    return _backfill(
        table, current.build_catalog_updates(entries, watchlist), "seen_at"
    )


def attribute_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain attribute validity periods (SCD Type 2), loading the archive's time range in two successive halves."""
    versions = attributes.AttributeVersions(
        resolve_output_folder(spark, output_dir, "attributes")
    )
    for batch in split_at_time_midpoint(read_table(spark, data_dir, "info_tiles")):
        versions.apply(batch)
    return versions.read()


def append_evolving_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each month's tiles with schema evolution, and profile the combined table."""
    table = Table(
        resolve_output_folder(spark, output_dir, "attributes") / "visit_attributes"
    )
    tiles = read_table(spark, data_dir, "info_tiles")
    attributes.append_new_visits(table, split_by_month(tiles) or {"none": tiles})
    return attributes.profile_columns(table.read())


def drop_repeated_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the changelog with repeated deliveries and links deduplicated, and report what was dropped per batch."""
    entries = read_table(spark, data_dir, "changelog_entries")
    table = Table(
        resolve_output_folder(spark, output_dir, "changelog") / "cleaned_changelog",
        entries.schema,
    )
    table.replace(cleaning.keep_first_visits(entries))
    return cleaning.build_cleaning_report(entries, table.read())


def _backfill(table: KeyedTable, rows: DataFrame, time_col: str) -> DataFrame:
    """Upsert the latest month first so the table is current before older months are backfilled."""
    for batch in reversed(split_by_month(rows, time_col).values()):
        table.upsert(batch)
    return table.current()
