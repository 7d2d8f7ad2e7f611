"""Reports on rating time series and star votes."""

from pyspark.sql import DataFrame, SparkSession

from listing_ledger.analytics import estimates, ratings, votes
from listing_ledger.operators.frames import ensure_parallelism
from listing_ledger.operators.ratings import get_current_ratings, get_daily_ratings
from listing_ledger.sources.crawl import read_table


def rating_at_milestone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's rating as of each install milestone."""
    return ratings.rating_at_milestone(
        read_table(spark, data_dir, "changelog_entries"),
        _read_daily_ratings(spark, data_dir),
    )


def update_rating_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app's mean rating in the 30 days before and after each release."""
    return ratings.update_rating_impact(
        read_table(spark, data_dir, "changelog_entries"),
        _read_daily_ratings(spark, data_dir),
    )


def monthly_rating_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each app's ratings to a regular monthly time series."""
    return ratings.monthly_rating_panel(_read_daily_ratings(spark, data_dir))


def rating_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an app's rating was at least half a star below its trailing 60-day peak."""
    return ratings.rating_drop_alerts(_read_daily_ratings(spark, data_dir))


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each app's rating trend as rising, falling or flat."""
    return ratings.rating_trend(_read_daily_ratings(spark, data_dir))


def category_rating_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank apps within each category by their latest rating."""
    latest_ratings = get_current_ratings(
        ensure_parallelism(read_table(spark, data_dir, "rating_payloads"))
    )
    return ratings.category_rating_rank(
        read_table(spark, data_dir, "changelog_entries"), latest_ratings
    )


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper rating quantiles for each month."""
    return estimates.rating_quantiles(_read_daily_ratings(spark, data_dir))


def chart_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each rating chart annotation to the preceding version in the app's changelog."""
    payloads = ensure_parallelism(read_table(spark, data_dir, "rating_payloads"))
    return ratings.chart_annotations(
        read_table(spark, data_dir, "changelog_entries"), payloads
    )


def star_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's current vote count, mean star rating and a score adjusted for low vote counts."""
    return votes.star_scores(read_table(spark, data_dir, "star_cells"))


def vote_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which each app gains votes between crawls."""
    return votes.vote_velocity(read_table(spark, data_dir, "star_cells"))


def _read_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_daily_ratings(
        ensure_parallelism(read_table(spark, data_dir, "rating_payloads"))
    )
