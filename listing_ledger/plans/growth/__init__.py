"""Reports on installs, releases and prices, built from the archived changelog."""

from pyspark.sql import DataFrame, SparkSession

from listing_ledger.analytics import estimates, growth, market, releases
from listing_ledger.sources.crawl import read_table
from listing_ledger.sources.folders import resolve_output_folder
from listing_ledger.sources.tables import Table


def install_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed days and daily growth rate between each app's consecutive install milestones."""
    return growth.install_growth(_read_entries(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten apps per category with the fastest growth to their latest install milestone."""
    return growth.top_movers(_read_entries(spark, data_dir))


def days_to_milestone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical time from release to each install milestone, per category."""
    return growth.days_to_milestone(_read_entries(spark, data_dir))


def monthly_install_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the known installs per category at the end of each month."""
    return growth.monthly_install_base(_read_entries(spark, data_dir))


def milestone_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an app has not yet reached 10,000 installs, by category and app age."""
    return growth.milestone_survival(_read_entries(spark, data_dir))


def release_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate apps and installs by release year and category, with subtotals and a grand total."""
    return market.release_cohorts(_read_entries(spark, data_dir))


def developer_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the published apps and installs of each developer on the watchlist."""
    return market.developer_portfolio(
        _read_entries(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each category's installs are among its top developers."""
    return market.category_concentration(
        _read_entries(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def update_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's update cadence and the time since its last update."""
    return releases.update_cadence(_read_entries(spark, data_dir))


def update_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of activity in which a developer updated several of its apps."""
    return releases.update_waves(
        _read_entries(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's prices with their effective date ranges and the number of install milestones in each range."""
    return releases.price_periods(_read_entries(spark, data_dir))


def approx_updated_apps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches of updated apps and estimate distinct app counts per month, per year and overall."""
    table = Table(
        resolve_output_folder(spark, output_dir, "sketches") / "update_sketches",
        "month date, sketch binary",
    )
    table.append(estimates.monthly_update_sketches(_read_entries(spark, data_dir)))
    return estimates.estimate_updated_apps(table.read())


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "changelog_entries")
