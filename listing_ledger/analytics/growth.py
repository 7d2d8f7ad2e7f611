"""App growth metrics based on the store's install levels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    percentile,
    product,
    sequence,
    when,
    zeroifnull,
)

from listing_ledger.analytics.apps import (
    app_profiles,
    app_releases,
    extract_milestones,
    get_first_reached_levels,
)
from listing_ledger.functions.dates import month_of
from listing_ledger.operators.frames import checkpoint_with_metrics
from listing_ledger.operators.ranking import last_per_group, top_per_group


def install_growth(entries: DataFrame) -> DataFrame:
    """Return each level an app reached, with the ``days`` and ``installs_per_day`` since its next lower level.

    Install counts on the site can decrease, so ``days`` can be zero or negative, in which case the rate is null.
    """
    level_window = Window.partitionBy("app_name").orderBy("level")
    transitions = get_first_reached_levels(entries).withColumns(
        {
            "previous_level": lag("level").over(level_window),
            "days": datediff("reached_on", lag("reached_on").over(level_window)),
        }
    )
    days = col("days")
    return transitions.withColumn(
        "installs_per_day",
        when(days > 0, (col("level") - col("previous_level")) / days),
    )


def top_movers(entries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` apps per category by growth rate between their two highest levels."""
    last_transitions = last_per_group(install_growth(entries), ["app_name"], ["level"])
    movers = last_transitions.join(app_releases(entries), "app_name").dropna(
        subset=["category", "installs_per_day"]
    )
    top_apps = top_per_group(
        movers, ["category"], [desc("installs_per_day"), "app_name"], top_n
    )
    return top_apps.select("category", "place", "app_name", "level", "installs_per_day")


def days_to_milestone(entries: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of days from release to each level, per category.

    ``percentile`` keeps one counter per distinct duration, so memory use does not scale with category size.
    """
    milestones = get_first_reached_levels(entries).join(
        app_releases(entries), "app_name"
    )
    days = datediff("reached_on", "released_on")
    grouped = milestones.filter(days >= 0).groupBy("category", "level")
    quantiles = percentile(days, [0.5, 0.9])
    return grouped.agg(
        count("*").alias("apps"),
        quantiles[0].alias("median_days"),
        quantiles[1].alias("p90_days"),
    )


def monthly_install_base(entries: DataFrame) -> DataFrame:
    """Compute cumulative apps with a milestone, the sum of their peak levels, and its gain per category and month.

    Missing months are forward-filled up to the last month with any milestone. Each app contributes only its
    increases, which are aggregated per category before the gaps are filled.
    """
    by_app_month = extract_milestones(entries).groupBy(
        "app_name", month_of(col("day")).alias("month")
    )
    prior_window = (
        Window.partitionBy("app_name")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    peaks = by_app_month.agg(F.max("level").alias("level")).withColumn(
        "before", F.max("level").over(prior_window)
    )
    deltas = (
        peaks.join(app_releases(entries), "app_name", "left")
        .groupBy("category", col("month").alias("changed_in"))
        .agg(
            count_if(isnull("before")).alias("new_apps"),
            F.sum(greatest("level", "before") - zeroifnull("before")).alias("gained"),
        )
    )
    deltas, metrics = checkpoint_with_metrics(deltas, last_month=F.max("changed_in"))

    month_window = Window.partitionBy("category").orderBy("changed_in")
    end_month = coalesce(
        add_months(lead("changed_in").over(month_window), -1),
        lit(metrics["last_month"]),
    )
    running_totals = deltas.withColumns(
        {
            "apps": F.sum("new_apps").over(month_window),
            "installs": F.sum("gained").over(month_window),
            "until": end_month,
        }
    )
    filled = running_totals.withColumn(
        "month", explode(sequence("changed_in", "until", expr("INTERVAL 1 MONTH")))
    )
    gained = when(col("month") == col("changed_in"), col("gained")).otherwise(0)
    return filled.select(
        "category", "month", "apps", "installs", gained.alias("gained")
    )


def milestone_survival(entries: DataFrame, level: int = 10_000) -> DataFrame:
    """Estimate the Kaplan-Meier probability of remaining below ``level``, by category and ``days`` since release.

    Apps that never reached the level are right-censored at their last visit.
    """
    apps = app_profiles(
        entries, reached_on=F.min(when(col("level") >= level, col("day")))
    )
    days = datediff(
        coalesce("reached_on", col("last_visit.fetched_at").cast("date")), "released_on"
    )
    durations = (
        apps.filter(isnotnull("category") & (days >= 0))
        .groupBy("category", days.alias("days"))
        .agg(count("*").alias("apps"), count("reached_on").alias("reached"))
    )
    category_window = Window.partitionBy("category")
    at_risk = durations.withColumn(
        "at_risk", F.sum("apps").over(category_window.orderBy(desc("days")))
    )
    survival = product(1 - col("reached") / col("at_risk")).over(
        category_window.orderBy("days")
    )
    events = at_risk.filter(col("reached") > 0)
    return events.select(
        "category", "days", "at_risk", "reached", survival.alias("survival")
    )
