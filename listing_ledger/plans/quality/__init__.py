"""Reports on crawl health and data consistency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from listing_ledger.analytics import estimates
from listing_ledger.operators.frames import ensure_parallelism
from listing_ledger.operators.pages import validate_pages
from listing_ledger.operators.unions import union_by_name
from listing_ledger.quality import changes, coverage, dates, entries, layouts, recovery
from listing_ledger.sources.crawl import read_table
from listing_ledger.sources.folders import resolve_output_folder
from listing_ledger.sources.tables import Table


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each run's requested pages are in the page store."""
    return coverage.crawl_coverage(
        *_read_tables(
            spark, data_dir, "crawl_runs", "watchlist", "developer_pages", "app_pages"
        )
    )


def incomplete_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits missing from at least one of the four fragment tables."""
    tables = _read_tables(
        spark,
        data_dir,
        "changelog_entries",
        "info_tiles",
        "star_cells",
        "rating_payloads",
    )
    return coverage.incomplete_visits(*tables)


def recrawl_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score developers by expected changes, to prioritise which to enable in the watchlist."""
    return coverage.recrawl_priority(
        *_read_tables(spark, data_dir, "changelog_entries", "watchlist")
    )


def approx_crawl_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of entries shared by each pair of crawl months."""
    return estimates.estimate_crawl_overlap(
        read_table(spark, data_dir, "changelog_entries")
    )


def changelog_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changelog entries added, backdated or removed between crawls."""
    return changes.changelog_revisions(read_table(spark, data_dir, "changelog_entries"))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect apps added to or removed from each developer's page between runs."""
    return changes.detect_listing_changes(
        ensure_parallelism(read_table(spark, data_dir, "developer_pages"))
    )


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: attributes, and therefore history columns, that appear or disappear between runs."""
    return changes.attribute_drift(
        *_read_tables(spark, data_dir, "info_tiles", "watchlist", "crawl_runs")
    )


def changelog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw changelog's date formats by crawl month."""
    return entries.changelog_profile(read_table(spark, data_dir, "changelog_entries"))


def tag_type_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the version and install tags with the site-provided change types."""
    return entries.tag_type_agreement(read_table(spark, data_dir, "changelog_entries"))


def frequent_wordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent changelog wordings and flag whether each matches a tag."""
    return entries.frequent_wordings(read_table(spark, data_dir, "changelog_entries"))


def milestone_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find milestones where an app's install count is below its earlier peak."""
    return entries.milestone_regressions(
        read_table(spark, data_dir, "changelog_entries")
    )


def install_tile_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits where the install count differs between the downloads tile and the changelog."""
    return entries.install_tile_check(
        *_read_tables(spark, data_dir, "changelog_entries", "info_tiles")
    )


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all date strings in the changelog and rating charts without a predefined format list."""
    payloads = ensure_parallelism(read_table(spark, data_dir, "rating_payloads"))
    return dates.parse_date_texts(
        dates.extract_history_date_texts(
            read_table(spark, data_dir, "changelog_entries"), payloads
        )
    )


def type_page_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse page dates outside the changelog to UTC, returning both interpretations of ambiguous dates."""
    return dates.parse_page_dates(read_table(spark, data_dir, "page_dates"))


def page_layout_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each page's layout fingerprint, and summarise the layouts and their selector coverage."""
    pages = [
        ensure_parallelism(read_table(spark, data_dir, name)).select(
            lit(name).alias("source"), "fetch_id", "fetched_at", "html"
        )
        for name in ("app_pages", "developer_pages")
    ]
    table = Table(resolve_output_folder(spark, output_dir, "layouts") / "page_layouts")
    return layouts.summarise_layouts(
        table.replace(layouts.fingerprint_page_layouts(union_by_name(pages)))
    )


def recover_broken_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover changelog entries, tiles and votes from pages that fail validation."""
    pages = read_table(spark, data_dir, "app_pages").select("fetch_id", "html")
    invalid_pages = validate_pages(ensure_parallelism(pages), keep_refused=True).filter(
        isnotnull("reason")
    )
    return recovery.recover_values(invalid_pages.select("fetch_id", "reason", "html"))


def audit_damaged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each page from a faulty relay is recoverable, and how much of that matches the page store."""
    return recovery.audit_recovery(
        *_read_tables(spark, data_dir, "damaged_pages", "app_pages")
    )


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
