"""Jobs that backfill each streaming job by replaying the stored tables, with stops and restarts during the replay.

``output_dir`` must be new. After the backfill, the same streaming job can resume from it and process files that
arrive under ``<output_dir>/inbox/<table>``.
"""

from pyspark.sql import DataFrame, SparkSession

from listing_ledger.history.options import LoadOptions
from listing_ledger.sources.folders import resolve_output_folder
from listing_ledger.streaming.ingest import BatchIngest, PageExtraction
from listing_ledger.streaming.job import replay
from listing_ledger.streaming.milestones import LatestMilestones, MilestoneAlerts
from listing_ledger.streaming.monitoring import CrawlSessions, FetchHealth, LinkFetchLag


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Incrementally load both history tables as watchlist rows arrive, and return counts per batch and app."""
    return replay(
        BatchIngest(
            resolve_output_folder(spark, output_dir, "ingest"), data_dir, options
        ),
        data_dir,
    )


def stream_page_extraction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming app pages into fragment tables or quarantine them, and report each page's outcome."""
    return replay(
        PageExtraction(resolve_output_folder(spark, output_dir, "extraction")), data_dir
    )


def stream_milestone_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per app and install level when it first appears in a crawl."""
    return replay(
        MilestoneAlerts(resolve_output_folder(spark, output_dir, "alerts")), data_dir
    )


def stream_latest_milestones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each app's two latest install milestones as entries arrive."""
    return replay(
        LatestMilestones(resolve_output_folder(spark, output_dir, "milestones")),
        data_dir,
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count fetch failures of each type per hour."""
    return replay(
        FetchHealth(resolve_output_folder(spark, output_dir, "health")), data_dir
    )


def stream_link_fetch_lag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the lag from link discovery to fetch, and report links not fetched within six hours."""
    return replay(
        LinkFetchLag(resolve_output_folder(spark, output_dir, "lag")), data_dir
    )


def stream_crawl_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each batch's visits into sessions at gaps over five minutes, and measure each session's crawl rate."""
    return replay(
        CrawlSessions(resolve_output_folder(spark, output_dir, "sessions")), data_dir
    )
