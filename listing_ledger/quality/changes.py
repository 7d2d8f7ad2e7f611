"""Change detection between consecutive crawls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from listing_ledger.functions.attributes import tile_key
from listing_ledger.operators.attributes import VISIT_KEYS
from listing_ledger.operators.changelog import with_date
from listing_ledger.operators.crawl import FETCH_ORDER, PAGE_KEYS
from listing_ledger.operators.frames import checkpoint_frame
from listing_ledger.operators.joins import SaltedJoin, skew_join
from listing_ledger.operators.pages import LAYOUT, Layout, parse_page_apps
from listing_ledger.operators.ranking import last_per_group
from listing_ledger.operators.sequences import diff_snapshots, with_adjacent_snapshots


def changelog_revisions(entries: DataFrame) -> DataFrame:
    """Return entries added or removed between an app's consecutive crawl days, using each day's last visit.

    An added entry is ``backdated`` if it predates the previous crawl, which should have included it.
    """
    visit_cols = ["fetched_at", *VISIT_KEYS]
    visits = (
        entries.select("app_name", *visit_cols)
        .distinct()
        .withColumn("day", col("fetched_at").cast("date"))
    )
    snapshots = with_adjacent_snapshots(
        last_per_group(visits, ["app_name", "day"], visit_cols),
        ["app_name"],
        ["day"],
        "day",
    )
    visit_entries = entries.select("app_name", *visit_cols, "date_text", "description")
    snapshot_entries = with_date(
        SaltedJoin(visit_entries, ["app_name", *visit_cols]).join(
            visit_entries, snapshots
        )
    )
    is_backdated = (col("change") == "added") & (
        col("date").cast("date") < col("older")
    )
    return diff_snapshots(snapshot_entries, ["app_name", "date", "description"]).select(
        "app_name",
        col("newer").alias("seen_day"),
        "date",
        "description",
        col("older").alias("previous_day"),
        "change",
        coalesce(is_backdated, lit(False)).alias("backdated"),
    )


def detect_listing_changes(
    developer_pages: DataFrame, layout: Layout = LAYOUT
) -> DataFrame:
    """Return apps added or removed per developer page between runs. Pages without apps are skipped as failed fetches."""
    pages = parse_page_apps(
        developer_pages.select(*PAGE_KEYS, *FETCH_ORDER, "html"), layout.app_link
    )
    listings = last_per_group(
        pages.filter(array_size("apps") > 0), PAGE_KEYS, FETCH_ORDER
    )
    snapshot_apps = with_adjacent_snapshots(
        listings, ["url"], FETCH_ORDER, "run_id"
    ).withColumn("app_name", explode("apps"))
    return diff_snapshots(snapshot_apps, ["url", "app_name"]).select(
        "url",
        col("newer").alias("run_id"),
        "app_name",
        col("older").alias("previous_run_id"),
        "change",
    )


def attribute_drift(
    tiles: DataFrame, watchlist: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute the share of visits with each attribute per run, flagging attributes that are ``new`` or ``gone``."""
    # Also count every visit under a null key to get the run total in the same pass.
    tile_keys = explode(array(tile_key(col("tooltip")), lit(None))).alias("tile_key")
    batch_counts = (
        tiles.select(*VISIT_KEYS, tile_keys)
        .distinct()
        .groupBy("batch_id", "tile_key")
        .count()
    )
    run_counts = checkpoint_frame(
        skew_join(
            batch_counts, watchlist.select("batch_id", "run_id"), ["batch_id"], "inner"
        )
        .groupBy("run_id", "tile_key")
        .agg(F.sum("count").alias("visits"))
        .join(runs, "run_id")
    )

    # Both collect_list results are bounded to one element per run.
    run_struct = struct("started_at", "run_id", col("visits").alias("all_visits"))
    all_runs = (
        run_counts.filter(isnull("tile_key")).select(collect_list(run_struct)).scalar()
    )
    visits_by_run = map_from_entries(collect_list(struct("run_id", "visits"))).alias(
        "visits_by_run"
    )
    attributes = (
        run_counts.filter(isnotnull("tile_key")).groupBy("tile_key").agg(visits_by_run)
    )

    visit_count = zeroifnull(try_element_at("visits_by_run", "run_id"))
    share = col("share")
    previous_share = col("previous_share")
    change = when((previous_share == 0) & (share > 0), "new").when(
        (previous_share > 0) & (share == 0), "gone"
    )
    return (
        attributes.withColumn("runs", all_runs)
        .select("tile_key", "visits_by_run", inline("runs"))
        .withColumns({"visits": visit_count, "share": visit_count / col("all_visits")})
        .withColumn(
            "previous_share",
            lag(share).over(
                Window.partitionBy("tile_key").orderBy("started_at", "run_id")
            ),
        )
        .select(
            "run_id",
            "tile_key",
            "visits",
            share,
            previous_share,
            change.alias("change"),
        )
    )
