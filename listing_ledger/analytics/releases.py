"""Analytics on release cadence and price changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    median,
)

from listing_ledger.analytics.apps import (
    latest_visit_agg,
    get_first_reached_levels,
    version_day,
    with_developer,
)
from listing_ledger.functions.changelog import parse_price_change, is_price_change
from listing_ledger.functions.dates import parse_day
from listing_ledger.operators.frames import checkpoint_frame, with_columns_computed_once
from listing_ledger.operators.joins import skew_join
from listing_ledger.operators.ranking import top_per_group
from listing_ledger.operators.sequences import sessionise


def update_cadence(entries: DataFrame) -> DataFrame:
    """Summarise the gaps between each app's update dates, and the days from its last update to its last visit."""
    days = entries.groupBy("app_name", version_day().alias("day")).agg(
        F.max("fetched_at").alias("seen_at")
    )
    gaps = days.withColumn(
        "gap",
        datediff("day", lag("day").over(Window.partitionBy("app_name").orderBy("day"))),
    )
    cadence = gaps.groupBy("app_name").agg(
        count("day").alias("version_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        avg("gap").alias("mean_gap"),
        median("gap").alias("median_gap"),
        F.max("gap").alias("max_gap"),
        datediff(F.max("seen_at").cast("date"), F.max("day")).alias("idle_days"),
    )
    return cadence.filter(col("version_days") > 0)


def update_waves(
    entries: DataFrame, sheet: DataFrame, max_gap_days: int = 7
) -> DataFrame:
    """Find sessions in which a developer updated multiple apps with at most ``max_gap_days`` between updates.

    To avoid skew, sessions are computed on each developer's distinct dates and then joined back, so a high-volume
    publisher's updates are never all shuffled to a single task.
    """
    apps = entries.groupBy("app_name").agg(
        collect_set(version_day()).alias("days"), latest_visit_agg()
    )
    apps = checkpoint_frame(
        with_developer(apps, sheet).select("developer", "app_name", "days")
    )
    updates = apps.select("developer", "app_name", explode("days").alias("day"))
    update_days = updates.select("developer", "day").distinct()
    session_days = sessionise(
        update_days, ["developer"], "day", "day", lit(max_gap_days)
    )
    sessions = (
        skew_join(updates, session_days, ["developer", "day"])
        .groupBy("developer", "stretch")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("updates"),
            count_distinct("app_name").alias("apps"),
        )
    )
    return sessions.filter(col("apps") >= 2).drop("stretch")


def price_periods(entries: DataFrame) -> DataFrame:
    """Build the validity periods of each app's prices, with the number of install levels first reached in each.

    Multiple changes on the same day are deduplicated to the topmost entry on the most recently crawled page.
    """
    description = col("description")
    price_entries = with_columns_computed_once(
        entries.filter(is_price_change(description)), day=parse_day(col("date_text"))
    )
    recency_order = [desc("fetched_at"), desc("batch_id"), desc("page_seq"), "pos"]
    old_price, price = parse_price_change(description)
    changes = top_per_group(
        price_entries.filter(isnotnull("day")), ["app_name", "day"], recency_order, 1
    ).select(
        "app_name",
        "day",
        col("day").alias("changed_on"),
        old_price.alias("old_price"),
        price.alias("price"),
    )
    levels = get_first_reached_levels(entries).withColumnRenamed("reached_on", "day")

    app_window = Window.partitionBy("app_name")
    periods = (
        changes.unionByName(levels, allowMissingColumns=True)
        .withColumn("valid_from", F.max("changed_on").over(app_window.orderBy("day")))
        .filter(isnotnull("valid_from"))
        .groupBy("app_name", "valid_from")
    )
    return periods.agg(
        lead("valid_from").over(app_window.orderBy("valid_from")).alias("valid_to"),
        F.max("old_price").alias("old_price"),
        F.max("price").alias("price"),
        count("level").alias("levels_reached"),
    )
