"""Data profiling and consistency checks for the raw changelog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    length,
    max_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from listing_ledger.analytics.apps import extract_milestones
from listing_ledger.functions.attributes import tile_key
from listing_ledger.functions.changelog import (
    parse_download_level,
    install_level,
    mentions_installs,
    mentions_version,
    wording,
)
from listing_ledger.functions.dates import date_form, month_of
from listing_ledger.operators.attributes import VISIT_KEYS
from listing_ledger.operators.counting import count_positions
from listing_ledger.operators.ranking import last_per_group


def changelog_profile(entries: DataFrame) -> DataFrame:
    """Profile entries by crawl month and date format to catch new formats before they break a load."""
    month = month_of(col("fetched_at")).alias("month")
    date_format = date_form(col("date_text")).alias("date_form")
    profile = entries.groupBy(month, date_format).agg(
        count("*").alias("entries"),
        count_distinct("app_name").alias("apps"),
        count_if(isnull("description")).alias("null_descriptions"),
        F.max(length("description")).cast("bigint").alias("longest_description"),
    )
    share = _share_within("month").alias("share")
    return profile.select(
        "month",
        "date_form",
        "entries",
        share,
        "apps",
        "null_descriptions",
        "longest_description",
    )


def tag_type_agreement(entries: DataFrame) -> DataFrame:
    """Cross-tabulate site-provided change types against text-derived tags, counting duplicate deliveries once."""
    has_version = mentions_version(col("description"))
    has_installs = mentions_installs(col("description"))
    tag = (
        when(has_version & has_installs, "both")
        .when(has_version, "update")
        .when(has_installs, "installs")
        .otherwise("none")
    )
    visit_tag_counts = count_positions(
        entries.withColumn("tag", tag), [*VISIT_KEYS, "change_type", "tag"]
    )
    pair_counts = visit_tag_counts.groupBy("change_type", "tag").agg(
        F.sum("positions").alias("entries")
    )
    return pair_counts.withColumns(
        {
            "share_of_type": _share_within("change_type"),
            "share_of_tag": _share_within("tag"),
        }
    )


def frequent_wordings(entries: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return wordings used by at least ``min_share`` of non-null descriptions, flagging those that match a tag.

    Counts are exact: partial aggregation reduces a frequent wording to one row per partition before the shuffle.
    """
    non_null_entries = entries.filter(isnotnull("description"))
    counts = non_null_entries.groupBy(wording(col("description")).alias("wording")).agg(
        count("*").alias("entries")
    )
    frequent_wordings = counts.filter(
        try_divide("entries", counts.select(F.sum("entries")).scalar()) >= min_share
    )
    return frequent_wordings.withColumn(
        "tagged", mentions_version(col("wording")) | mentions_installs(col("wording"))
    )


def milestone_regressions(entries: DataFrame) -> DataFrame:
    """Return milestones below an install level the app reached on an earlier day."""
    epoch_day = unix_date("day")
    prior_days_window = (
        Window.partitionBy("app_name")
        .orderBy(epoch_day)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    milestones = extract_milestones(entries).distinct()
    milestones_with_peaks = milestones.withColumns(
        {
            "peak_level": F.max("level").over(prior_days_window),
            "peak_day": max_by("day", struct("level", -epoch_day)).over(
                prior_days_window
            ),
        }
    )
    return milestones_with_peaks.filter(col("level") < col("peak_level"))


def install_tile_check(entries: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return visits whose downloads tile does not match the highest milestone in the same page's changelog."""
    description = col("description")
    milestones = entries.filter(mentions_installs(description))
    changelog_levels = milestones.groupBy(*VISIT_KEYS).agg(
        F.max(install_level(description)).alias("changelog_level")
    )
    download_tiles = last_per_group(
        tiles.filter(tile_key(col("tooltip")) == "downloads"), VISIT_KEYS, ["pos"]
    )
    tile_levels = download_tiles.select(
        *VISIT_KEYS,
        "app_name",
        parse_download_level(col("tile_text")).alias("tile_level")
    ).dropna()

    tile_level = col("tile_level")
    changelog_level = col("changelog_level")
    mismatch_type = (
        when(changelog_level.isNull(), "no_milestone")
        .when(tile_level > changelog_level, "tile_higher")
        .when(tile_level < changelog_level, "tile_lower")
    )
    return (
        tile_levels.join(changelog_levels, list(VISIT_KEYS), "left")
        .withColumn("finding", mismatch_type)
        .filter(isnotnull("finding"))
    )


def _share_within(partition_col: str) -> Column:
    return col("entries") / F.sum("entries").over(Window.partitionBy(partition_col))
