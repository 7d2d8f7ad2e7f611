"""Crawl coverage checks and recrawl prioritisation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from listing_ledger.analytics.apps import latest_visit_agg, with_developer
from listing_ledger.functions.dates import parse_day
from listing_ledger.operators.attributes import VISIT_KEYS
from listing_ledger.operators.counting import count_positions
from listing_ledger.operators.crawl import (
    extract_batch_links,
    get_enabled_batches,
    is_enabled,
)
from listing_ledger.operators.unions import union_by_name


def crawl_coverage(
    runs: DataFrame,
    watchlist: DataFrame,
    developer_pages: DataFrame,
    app_pages: DataFrame,
) -> DataFrame:
    """Compare the developers and links requested by the watchlist with those in the page store, per run."""
    watchlist_counts = watchlist.groupBy("run_id").agg(
        count("*").alias("sheet_rows"), count_if(is_enabled()).alias("enabled")
    )

    developers = (
        get_enabled_batches(watchlist)
        .filter(isnull("reason"))
        .select("run_id", "developer_url", "reason")
        .distinct()
    )
    # Count each developer exactly once: on its first link, or on its only row if it has no links.
    is_first_row = zeroifnull("page_seq") == 0
    has_page = ~col("reason").eqNullSafe("no_developer_page")
    links = extract_batch_links(developers, developer_pages).select(
        "run_id",
        col("link").alias("url"),
        isnotnull("link").alias("linked"),
        is_first_row.alias("developer"),
        (is_first_row & has_page).alias("developer_fetched"),
    )
    url_counts = (
        union_by_name(
            [links, app_pages.select("run_id", "url", lit(True).alias("fetched"))]
        )
        .groupBy("run_id", "url")
        .agg(
            *(
                count_if(name).alias(name)
                for name in ("developer", "developer_fetched", "linked", "fetched")
            )
        )
    )
    is_linked = col("linked") > 0
    is_fetched = col("fetched") > 0
    coverage_counts = url_counts.groupBy("run_id").agg(
        F.sum("developer").alias("developers"),
        F.sum("developer_fetched").alias("developers_fetched"),
        count_if(is_linked).alias("links"),
        count_if(is_linked & is_fetched).alias("links_fetched"),
        count_if(~is_linked & is_fetched).alias("unlinked"),
    )
    return (
        runs.join(watchlist_counts, "run_id", "left")
        .join(coverage_counts, "run_id", "left")
        .fillna(0)
    )


def incomplete_visits(
    entries: DataFrame, tiles: DataFrame, star_cells: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return visits missing from at least one of the four fragment tables, with fragment counts and a payload flag."""
    counted_tables = {"entries": entries, "tiles": tiles, "star_blocks": star_cells}
    tables = {
        **counted_tables,
        "payloads": payloads.withColumn("pos", when(isnotnull("payload"), 0)),
    }
    fragments = union_by_name(
        [
            df.select(*VISIT_KEYS, "app_name", "pos", lit(name).alias("source"))
            for name, df in tables.items()
        ]
    )
    visits = (
        count_positions(fragments, [*VISIT_KEYS, "app_name", "source"])
        .groupBy(*VISIT_KEYS)
        .agg(
            F.min("app_name").alias("app_name"),
            *(
                F.sum(when(col("source") == name, col("positions")).otherwise(0)).alias(
                    name
                )
                for name in tables
            ),
        )
    )
    has_payload = (col("payloads") > 0).alias("has_payload")
    return visits.filter(least(*tables) == 0).select(
        *VISIT_KEYS, "app_name", *counted_tables, has_payload
    )


def recrawl_priority(
    entries: DataFrame, watchlist: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Estimate the number of changes since each app's last visit, summed per developer.

    Assumes each app keeps changing at the rate observed in the ``lookback_days`` up to its last visit. Its age
    is the number of days from that visit to the latest visit of any app.
    """
    apps = entries.groupBy("app_name").agg(
        collect_set(parse_day(col("date_text"))).alias("days"), latest_visit_agg()
    )
    last_visit_date = col("last_visit.fetched_at").cast("date")
    recent_days = array_size(
        F.filter(
            "days",
            lambda day: datediff(last_visit_date, day).between(0, lookback_days - 1),
        )
    )
    as_of_date = entries.select(F.max("fetched_at").cast("date")).scalar()
    app_activity = apps.select(
        "last_visit",
        recent_days.alias("recent_days"),
        datediff(as_of_date, last_visit_date).alias("age"),
    )
    return (
        with_developer(app_activity, watchlist)
        .groupBy("developer")
        .agg(
            count("*").alias("apps"),
            F.max("age").alias("oldest_age"),
            (
                F.sum(col("recent_days").cast("bigint") * col("age")) / lookback_days
            ).alias("expected_changes"),
        )
    )
