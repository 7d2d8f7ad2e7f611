"""Jobs that each extract one type of content from the stored pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, length

from listing_ledger.operators import crawl, pages
from listing_ledger.operators.frames import checkpoint_frame, ensure_parallelism
from listing_ledger.sources.crawl import read_table
from listing_ledger.sources.folders import resolve_output_folder
from listing_ledger.sources.tables import Table


def latest_page_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the latest fetch of each app page per run, and return its metadata, HTML length and fetch count."""
    table = Table(
        resolve_output_folder(spark, output_dir, "snapshots") / "page_snapshots"
    )
    snapshots = table.replace(
        crawl.page_snapshots(read_table(spark, data_dir, "app_pages"))
    )
    html_chars = length("html").cast("bigint").alias("html_chars")
    return snapshots.select(
        "run_id",
        "url",
        "fetch_id",
        "fetched_at",
        "final_url",
        "app_name",
        html_chars,
        "fetches",
    )


def quarantine_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid app pages for inspection, and return each page's rejection reason (null if valid)."""
    fetches = read_table(spark, data_dir, "app_pages")
    validated_pages = checkpoint_frame(
        pages.validate_pages(ensure_parallelism(fetches), keep_refused=True).select(
            *fetches.columns, "reason"
        )
    )
    quarantine_table = Table(
        resolve_output_folder(spark, output_dir, "quarantine") / "page_quarantine"
    )
    quarantine_table.replace(validated_pages.filter(isnotnull("reason")))
    return validated_pages.select("fetch_id", "reason")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract app links from each developer page as absolute URLs, in page order."""
    developer_pages = read_table(spark, data_dir, "developer_pages").select(
        "fetch_id", "url", "html"
    )
    return pages.parse_page_links(ensure_parallelism(developer_pages)).select(
        "fetch_id", "pos", "link"
    )


def extract_site_links(
    spark: SparkSession, data_dir: str, selector: str = "nav a"
) -> DataFrame:
    """Extract links matching a CSS selector from any site's pages, as both raw and resolved URLs."""
    return pages.parse_page_links(
        ensure_parallelism(read_table(spark, data_dir, "pages")), selector
    ).drop("url")


def extract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract changelog entries from each app page, with the site-provided change type."""
    return pages.parse_page_entries(_read_app_html(spark, data_dir))


def extract_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract attribute tiles from each app page as cleaned key-value pairs."""
    return pages.parse_page_tiles(_read_app_html(spark, data_dir))


def extract_star_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the star histogram from each app page as vote text per star rating."""
    return pages.parse_page_star_votes(_read_app_html(spark, data_dir))


def extract_rating_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw rating chart payload from each app page."""
    return pages.parse_page_payloads(_read_app_html(spark, data_dir))


def _read_app_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "app_pages").select("fetch_id", "html")
    )
