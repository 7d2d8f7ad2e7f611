"""Analytics on rating time series, including joins with the changelog.

``ratings`` is always the output of :func:`~listing_ledger.operators.ratings.get_daily_ratings`, or a stored copy
of it. With one row per app and day, each app's window partition holds at most a few thousand rows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    isnull,
    lead,
    max_by,
    regr_slope,
    sequence,
    struct,
    unix_date,
    when,
)

from listing_ledger.analytics.apps import (
    app_releases,
    extract_versions,
    get_first_reached_levels,
)
from listing_ledger.functions.changelog import tag_version
from listing_ledger.functions.dates import month_of
from listing_ledger.operators.frames import checkpoint_frame
from listing_ledger.operators.ratings import validate_payloads, explode_items
from listing_ledger.operators.sequences import as_of_join, with_rank_counts

# Round differences before comparing them with a threshold, so that 4.3 - 3.8 counts as 0.5.
_DECIMALS = 6


def rating_at_milestone(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each level an app reached to its latest rating as of that date."""
    series = ratings.select("app_name", col("day").alias("rating_day"), "rating")
    return as_of_join(
        get_first_reached_levels(entries),
        series,
        ["app_name"],
        "reached_on",
        "rating_day",
    )


def update_rating_impact(
    entries: DataFrame, ratings: DataFrame, days: int = 30
) -> DataFrame:
    """Compare an app's mean rating over the ``days`` before each update date and the ``days`` starting on it."""
    updates = extract_versions(entries).select("app_name", "day").distinct()
    before_window = _day_range_window(-days, -1)
    after_window = _day_range_window(0, days - 1)
    timeline = updates.unionByName(ratings, allowMissingColumns=True).select(
        "app_name",
        "day",
        "rating",
        count("rating").over(before_window).alias("points_before"),
        count("rating").over(after_window).alias("points_after"),
        avg("rating").over(before_window).alias("mean_before"),
        avg("rating").over(after_window).alias("mean_after"),
    )
    change = F.round(col("mean_after") - col("mean_before"), _DECIMALS)
    return (
        timeline.filter(isnull("rating"))
        .drop("rating")
        .dropna()
        .withColumn("change", change)
    )


def monthly_rating_panel(ratings: DataFrame) -> DataFrame:
    """Return one row per app and month from its first to its last rating, forward-filling the closing rating."""
    month = col("rated_month")
    month_window = Window.partitionBy("app_name").orderBy("rated_month")
    monthly_ratings = ratings.groupBy(
        "app_name", month_of(col("day")).alias("rated_month")
    ).agg(
        count("*").alias("points"),
        avg("rating").alias("mean_rating"),
        max_by("rating", "day").alias("closing_rating"),
    )
    spans = monthly_ratings.withColumn(
        "until", coalesce(add_months(lead(month).over(month_window), -1), month)
    )
    filled = spans.withColumn(
        "month", explode(sequence(month, "until", expr("INTERVAL 1 MONTH")))
    )
    is_rated = col("month") == month
    return filled.select(
        "app_name",
        "month",
        when(is_rated, col("points")).otherwise(0).alias("points"),
        when(is_rated, col("mean_rating")).alias("mean_rating"),
        "closing_rating",
    )


def rating_drop_alerts(
    ratings: DataFrame, days: int = 60, min_drop: float = 0.5
) -> DataFrame:
    """Return the dates on which a rating is at least ``min_drop`` below its peak over the preceding ``days``."""
    peak = F.max(
        struct(col("rating").alias("peak"), col("day").alias("peak_day"))
    ).over(_day_range_window(-days, -1))
    peaks = ratings.withColumn("top", peak).select("app_name", "day", "rating", "top.*")
    rating_drop = F.round(col("peak") - col("rating"), _DECIMALS)
    return peaks.withColumn("fall", rating_drop).filter(rating_drop >= min_drop)


def rating_trend(ratings: DataFrame, flat_tolerance: float = 0.1) -> DataFrame:
    """Fit a least-squares line to each app's ratings and return its values on the first and last rated day."""
    day = unix_date("day")

    def predict_rating(target_day: Column) -> Column:
        return avg("rating") + regr_slope("rating", day) * (target_day - avg(day))

    trends = ratings.groupBy("app_name").agg(
        count("*").alias("points"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        predict_rating(F.min(day)).alias("fitted_first"),
        predict_rating(F.max(day)).alias("fitted_last"),
    )
    change = F.round(col("fitted_last") - col("fitted_first"), _DECIMALS)
    direction = (
        when(change > flat_tolerance, "up")
        .when(change < -flat_tolerance, "down")
        .otherwise("flat")
    )
    return trends.filter(col("points") >= 3).withColumn("direction", direction)


def category_rating_rank(entries: DataFrame, current_ratings: DataFrame) -> DataFrame:
    """Rank apps within each category, given one current ``rating`` per app. Tied apps share the same ``place``."""
    apps = (
        app_releases(entries)
        .join(current_ratings, "app_name")
        .select("app_name", "category", "rating")
        .dropna()
    )
    return with_rank_counts(
        checkpoint_frame(apps), ["category"], "rating", band_width=0.001
    ).select(
        "app_name",
        "category",
        "rating",
        (col("above") + 1).alias("place"),
        (col("below") / col("size")).alias("share_below"),
    )


def chart_annotations(entries: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join each distinct ``note`` in an app's valid chart payloads to its latest ``version`` as of that ``day``.

    Charts only label a release as "Update", so the version comes from the changelog. A large ``days_since``
    indicates that the matched version is too old to be the one the note refers to.
    """
    valid_payloads = validate_payloads(payloads.select("app_name", "payload")).filter(
        isnull("reason")
    )
    notes = explode_items(valid_payloads, ["app_name"]).select(
        "app_name",
        col("rating_history_date").cast("date").alias("day"),
        col("rating_status").alias("note"),
    )
    by_app_day = extract_versions(entries).groupBy(
        "app_name", col("day").alias("version_day")
    )
    versions = by_app_day.agg(F.max(tag_version(col("description"))).alias("version"))
    annotated = as_of_join(
        notes.dropna().distinct(), versions, ["app_name"], "day", "version_day"
    )
    return annotated.withColumn("days_since", datediff("day", "version_day"))


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    return (
        Window.partitionBy("app_name")
        .orderBy(unix_date("day"))
        .rangeBetween(start_offset, end_offset)
    )
