"""Reports on the link graph between stored pages."""

from pyspark.sql import DataFrame, SparkSession

from listing_ledger.analytics import links
from listing_ledger.operators.frames import ensure_parallelism
from listing_ledger.sources.crawl import read_table


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each app URL to its current redirect target, linking renamed listings."""
    return links.resolve_redirects(read_table(spark, data_dir, "app_pages"))


def developer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group developer accounts connected by shared or transferred apps."""
    return links.developer_networks(
        ensure_parallelism(read_table(spark, data_dir, "developer_pages"))
    )


def related_app_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each app by its prominence in the related-app link graph."""
    return links.related_app_rank(
        ensure_parallelism(read_table(spark, data_dir, "app_pages"))
    )


def discovery_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps reachable by also following related-app links, with their crawl depth."""
    return links.discovery_depth(
        ensure_parallelism(read_table(spark, data_dir, "app_pages"))
    )
