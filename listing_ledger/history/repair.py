"""Reload batches in which a page's latest fetch was rejected although an earlier fetch was valid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from listing_ledger.concurrency import run_concurrently
from listing_ledger.history.load import VisitLoad, Warehouse
from listing_ledger.history.options import LoadOptions
from listing_ledger.operators.attributes import VISIT_KEYS
from listing_ledger.operators.changelog import BATCH_APP_KEYS
from listing_ledger.operators.crawl import (
    FETCH_ORDER,
    get_fetches_by_link,
    get_visited_pages,
)
from listing_ledger.operators.frames import checkpoint_frame, stored
from listing_ledger.operators.joins import IdSet, SaltedJoin, skew_join
from listing_ledger.operators.pages import validate_pages
from listing_ledger.operators.ranking import last_per_group
from listing_ledger.operators.unions import union_by_name
from listing_ledger.sources.tables import Table
from listing_ledger.upkeep.cleaning import SOURCE_PART_COLUMN, replace_rows

_LINK = ("run_id", "link")


def repair_batches(
    load: VisitLoad, app_pages: DataFrame, warehouse: Warehouse, options: LoadOptions
) -> None:
    """Reload every batch in the load that links to a rejected page with a valid fetch in the same run.

    The latest valid fetch replaces the rejected one. Batches are replaced in full because their summaries may
    change, and each table is updated atomically. Repairs are recorded last, so a rerun retries an interrupted
    attempt and skips a completed one.
    """
    valid_fetches = _get_latest_valid_fetches(load, app_pages, options)
    visits = checkpoint_frame(
        SaltedJoin(load.visits, _LINK).join(load.visits, valid_fetches, "left")
    )
    repairs = visits.filter(isnotnull("sound")).select(*VISIT_KEYS, "sound.*")
    repairs = stored(
        repairs.join(warehouse.repairs.read(), [*VISIT_KEYS, "fetch_id"], "left_anti")
    )
    if not (batches := IdSet(repairs, "batch_id")).count:
        return

    repaired_visits = visits.withColumns(
        {name: coalesce(f"sound.{name}", name) for name in ("fetch_id", "app_name")}
    )
    repair_load = VisitLoad(
        batches.pick(repaired_visits.drop("sound")), app_pages, options
    )
    replacements = dict(
        zip(
            (warehouse.downloads, warehouse.ratings, warehouse.rejects),
            repair_load.outputs(),
        )
    )

    def replace_batches(table: Table) -> None:
        affected_parts = (
            batches.pick(table.read("batch_id bigint", origin=SOURCE_PART_COLUMN))
            .select(SOURCE_PART_COLUMN)
            .distinct()
        )
        replace_rows(
            table,
            [row[SOURCE_PART_COLUMN] for row in affected_parts.collect()],
            batches.ids,
            replacements[table],
        )

    run_concurrently(app_pages.sparkSession, replace_batches, replacements)
    warehouse.repairs.append(repairs)


def repair_report(warehouse: Warehouse) -> DataFrame:
    """Report the row counts, repaired link count, summary and load time of each batch and app in either history."""
    common_schema = "batch_id bigint, app_name string, inserted_at timestamp_ntz"
    summary_columns = ("release_date", "latest_installs")
    sources = {
        "download_rows": warehouse.downloads.read(
            f"{common_schema}, release_date timestamp_ntz, latest_installs string"
        ),
        "rating_rows": warehouse.ratings.read(common_schema),
        "repaired_links": warehouse.repairs.read()
        .select(*VISIT_KEYS, "app_name")
        .distinct(),
    }
    combined = union_by_name(
        [df.withColumn(name, lit(True)) for name, df in sources.items()]
    )
    # Pre-aggregate by latest_installs: max() on a string column would make each task sort all history rows it reads.
    partial_counts = combined.groupBy(*BATCH_APP_KEYS, "latest_installs").agg(
        *(count(name).alias(name) for name in sources),
        *(F.max(name).alias(name) for name in ("release_date", "inserted_at")),
    )
    report = partial_counts.groupBy(*BATCH_APP_KEYS).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in sources),
        *(F.max(name).alias(name) for name in summary_columns),
        F.max("inserted_at").alias("loaded_at"),
    )
    return report.filter(col("download_rows") + col("rating_rows") > 0)


def _get_latest_valid_fetches(
    load: VisitLoad, app_pages: DataFrame, options: LoadOptions
) -> DataFrame:
    """Return each rejected page's latest valid fetch, if any, as ``sound``. Parses only those pages' other fetches."""
    fetches = get_fetches_by_link(app_pages)
    rejected = fetches.join(load.refused(), "fetch_id").select(
        *_LINK, col("fetch_id").alias("refused_id")
    )
    candidates = stored(
        skew_join(fetches, rejected, _LINK, "inner").filter(
            col("fetch_id") != col("refused_id")
        )
    )
    validated = validate_pages(
        get_visited_pages(candidates, app_pages), options.layout, options.read_date
    )
    accepted = candidates.join(
        validated.filter(isnull("reason")), "fetch_id", "left_semi"
    )
    return last_per_group(accepted, _LINK, FETCH_ORDER).select(
        *_LINK, struct("fetch_id", "app_name").alias("sound")
    )
