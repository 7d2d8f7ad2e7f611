"""Loads that append to the download and rating history tables and route invalid records to the rejects table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from listing_ledger.history.options import LoadOptions
from listing_ledger.history.rows import (
    download_rows_from_fragments,
    download_rows_from_pages,
    rating_rows,
)
from listing_ledger.operators.attributes import VISIT_KEYS
from listing_ledger.operators.crawl import (
    extract_batch_links,
    get_enabled_batches,
    follow_links,
    get_visited_pages,
)
from listing_ledger.operators.frames import checkpoint_frame, ensure_parallelism, stored
from listing_ledger.operators.joins import IdSet, SaltedJoin
from listing_ledger.operators.pages import validate_pages
from listing_ledger.operators.ratings import validate_payloads
from listing_ledger.operators.unions import count_rows_by_key
from listing_ledger.sources.folders import Folder
from listing_ledger.sources.tables import Table, append_to_tables

REJECTS_SCHEMA = "batch_id bigint, page_seq bigint, reason string, url string, fetch_id bigint, payload string"
_BATCH_IDS_SCHEMA = "batch_id bigint"

# Each visit explodes into about 100 rows.
_VISITS_PER_TASK = 20_000


class Warehouse:
    """The target tables for loads, plus a log of links repaired after loading."""

    def __init__(self, folder: Folder):
        self.downloads = Table(folder / "download_history")
        self.ratings = Table(folder / "rating_history")
        self.rejects = Table(folder / "rejects", REJECTS_SCHEMA)
        self.repairs = Table(
            folder / "repairs",
            "batch_id bigint, page_seq bigint, fetch_id bigint, app_name string",
        )

    def append(
        self,
        downloads: DataFrame,
        ratings: DataFrame,
        rejects: DataFrame,
        load_id: str | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Append one load and return its download and rating rows as stored.

        Retrying with the ``load_id`` of an interrupted attempt writes only the remaining tables.
        """
        writes = {
            self.downloads: downloads,
            self.ratings: ratings,
            self.rejects: rejects,
        }
        downloads, ratings, _ = append_to_tables(writes, load_id)
        return downloads, ratings

    def fill(self, build_outputs: Callable[[], Sequence[DataFrame]]) -> None:
        """Initialize any history or rejects table that does not exist yet from a load's outputs."""
        tables = (self.downloads, self.ratings, self.rejects)
        if missing := [table for table in tables if not table.exists()]:
            append_to_tables(
                {
                    table: df
                    for table, df in zip(tables, build_outputs())
                    if table in missing
                }
            )


class VisitLoad:
    """A load of the stored pages referenced by a set of crawled links.

    The constructor does the expensive work: each linked page is parsed and validated once, however many batches
    link to it. Links and pages are materialized in the shared folder, and all outputs and reports are derived
    from them.
    """

    def __init__(self, visits: DataFrame, app_pages: DataFrame, options: LoadOptions):
        self.options = options.started_now()
        self.visits = checkpoint_frame(visits)
        validated = validate_pages(
            get_visited_pages(self.visits, app_pages), options.layout, options.read_date
        )
        self.pages = stored(validated.drop("payload", "matching_scripts"))
        self.found = self.visits.filter(isnotnull("fetch_id")).select(
            *VISIT_KEYS, "app_name", "fetch_id"
        )
        self.by_page = SaltedJoin(self.visits, ["fetch_id"], _VISITS_PER_TASK)

    def download_rows(self) -> DataFrame:
        """Build this load's download history rows."""
        return download_rows_from_pages(
            self.found, self._accepted(), self.by_page, self.options
        )

    def rating_rows(self) -> DataFrame:
        """Build this load's rating history rows."""
        charts = self.by_page.join(
            self.found, self._accepted().select("fetch_id", "points")
        )
        return rating_rows(charts, self.options)

    def rejects(self) -> DataFrame:
        """Return reject rows for batches with no links, links with no stored page, and invalid pages."""
        return get_rejected_visits(self._judged_visits())

    def outputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the download, rating and reject rows in the order a warehouse's ``append`` expects."""
        return self.download_rows(), self.rating_rows(), self.rejects()

    def refused(self) -> DataFrame:
        """Return the ``fetch_id`` and ``page_reason`` of linked pages that failed validation."""
        return self.pages.filter(isnotnull("reason")).select(
            "fetch_id", col("reason").alias("page_reason")
        )

    def report(self, downloads: DataFrame, ratings: DataFrame) -> DataFrame:
        """Return one row per batch with its ``outcome``, link counts by status, and row counts per history table."""
        reason = col("reason")
        is_link = isnotnull("page_seq")
        batch_stats = (
            self._judged_visits()
            .groupBy("batch_id")
            .agg(
                F.max("run_id").alias("run_id"),
                F.max(when(~is_link, reason)).alias("dead_end"),
                count_if(is_link).alias("links"),
                count_if(reason == "missing_page").alias("missing"),
                count_if(isnotnull("fetch_id") & reason.isNotNull()).alias("rejected"),
                count_if(reason.isNull()).alias("accepted"),
            )
        )
        outcome = coalesce(
            "dead_end", when(col("accepted") == 0, "no_accepted_pages"), lit("loaded")
        )
        report = batch_stats.select(
            "batch_id",
            "run_id",
            outcome.alias("outcome"),
            "links",
            "missing",
            "rejected",
            "accepted",
        )
        row_counts = _count_rows_per_batch(download_rows=downloads, rating_rows=ratings)
        return report.join(row_counts, "batch_id", "left").fillna(0)

    def _accepted(self) -> DataFrame:
        return self.pages.filter(isnull("reason"))

    def _judged_visits(self) -> DataFrame:
        joined = self.by_page.join(self.visits, self.refused(), "left")
        return joined.withColumn("reason", coalesce("reason", "page_reason"))


class PageLoad(VisitLoad):
    """A load that crawls stored pages for the enabled rows of a control sheet."""

    def __init__(
        self,
        sheet: DataFrame,
        developer_pages: DataFrame,
        app_pages: DataFrame,
        options: LoadOptions,
    ):
        links = extract_batch_links(
            get_enabled_batches(sheet, options.base_url),
            developer_pages,
            options.layout,
        )
        super().__init__(follow_links(links, app_pages), app_pages, options)


class PayloadLoad:
    """A load of archived rating payloads, each decoded and validated once."""

    def __init__(self, payloads: DataFrame, options: LoadOptions):
        self.options = options.started_now()
        rejected_payload = when(isnotnull("reason"), col("payload")).alias("payload")
        validated = validate_payloads(payloads, options.read_date)
        self.checked = checkpoint_frame(
            validated.select(
                *VISIT_KEYS, "app_name", "points", "reason", rejected_payload
            )
        )

    def rating_rows(self) -> DataFrame:
        """Build this load's rating history rows."""
        return rating_rows(self.checked.filter(isnull("reason")), self.options)

    def rejects(self) -> DataFrame:
        """Return reject rows for payloads that failed validation."""
        return _select_rejects(self.checked)


def get_rejected_visits(visits: DataFrame) -> DataFrame:
    """Return the visits that have a reject ``reason``, each with the last URL the crawl reached."""
    last_url = when(isnotnull("page_seq"), col("link")).otherwise(
        coalesce("developer_url", "url")
    )
    return _select_rejects(visits.withColumn("url", last_url))


def resume_load(
    entries: DataFrame,
    tiles: DataFrame,
    cells: DataFrame,
    payloads: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions,
) -> DataFrame:
    """Load fragments idempotently, skipping batches that are already loaded, and return a per-batch report.

    Appends are atomic, so a table containing any row of a batch contains the whole batch. Each table receives
    only its missing batches, and a table with none missing is left untouched.
    """
    options = options.started_now()
    tables = {
        "downloads": warehouse.downloads,
        "rejects": warehouse.rejects,
        "ratings": warehouse.ratings,
    }
    existing_batch_ids = {
        name: table.read(_BATCH_IDS_SCHEMA) for name, table in tables.items()
    }
    counts_before = checkpoint_frame(
        _count_rows_per_batch(entries=entries, payloads=payloads, **existing_batch_ids)
    )

    def find_missing_batches(table: str, source: str) -> IdSet:
        return IdSet(
            counts_before.filter((col(source) > 0) & (col(table) == 0)), "batch_id"
        )

    writes = {}
    if (batches := find_missing_batches("downloads", "entries")).count:
        writes[warehouse.downloads] = download_rows_from_fragments(
            *map(batches.pick, (entries, tiles, cells)), options
        )
    payload_load = PayloadLoad(
        find_missing_batches("ratings", "payloads").pick(ensure_parallelism(payloads)),
        options,
    )
    # Commit rejects first: once a batch's ratings are written, its payloads are never reprocessed.
    payload_writes = {
        warehouse.rejects: find_missing_batches("rejects", "payloads").pick(
            payload_load.rejects()
        ),
        warehouse.ratings: payload_load.rating_rows(),
    }
    writes |= {table: df for table, df in payload_writes.items() if not df.isEmpty()}
    if writes:
        append_to_tables(writes)

    counts_after = _count_rows_per_batch(
        download_rows=warehouse.downloads.read(_BATCH_IDS_SCHEMA),
        rating_rows=warehouse.ratings.read(_BATCH_IDS_SCHEMA),
    )
    report = (
        counts_before.filter(col("entries") + col("payloads") > 0)
        .join(counts_after, "batch_id", "left")
        .fillna(0)
    )
    return report.select(
        *counts_after.columns,
        (col("download_rows") - col("downloads")).alias("download_added"),
        (col("rating_rows") - col("ratings")).alias("rating_added"),
    )


def _count_rows_per_batch(**frames: DataFrame) -> DataFrame:
    return count_rows_by_key(["batch_id"], frames)


def _select_rejects(df: DataFrame) -> DataFrame:
    return df.filter(isnotnull("reason")).to(StructType.fromDDL(REJECTS_SCHEMA))
