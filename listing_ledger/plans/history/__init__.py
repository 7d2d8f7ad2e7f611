"""Jobs that build the download and rating history tables."""

import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from listing_ledger.concurrency import run_concurrently
from listing_ledger.history.load import (
    PageLoad,
    PayloadLoad,
    Warehouse,
    resume_load,
    get_rejected_visits,
)
from listing_ledger.history.named import NamedWarehouse
from listing_ledger.history.options import LoadOptions
from listing_ledger.history.repair import repair_batches, repair_report
from listing_ledger.history.rows import (
    download_rows_from_fragments,
    select_headline_columns,
)
from listing_ledger.operators import crawl
from listing_ledger.operators.frames import checkpoint_frame, ensure_parallelism, stored
from listing_ledger.operators.unions import union_by_name
from listing_ledger.sources.catalog import NamedTable
from listing_ledger.sources.crawl import read_table
from listing_ledger.sources.folders import resolve_output_folder
from listing_ledger.sources.sheet import (
    SheetError,
    read_sheet,
    read_stored_sheet,
    write_sheet,
)
from listing_ledger.sources.tables import Table, append_to_tables
from listing_ledger.upkeep.retention import (
    RETENTION,
    expire_snapshots,
    build_retention_report,
    get_snapshot_times,
)


def scrape_to_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
    sheet: DataFrame | None = None,
    load_id: str | None = None,
    table_names: tuple[str, str] | None = None,
) -> DataFrame:
    """Load stored pages for the sheet's enabled developers into both history tables and return a per-batch report.

    ``sheet`` defaults to the ``watchlist`` table. If it has no enabled rows, this raises :class:`SheetError`
    and writes nothing. Reruns with the same ``load_id`` are idempotent. If ``table_names`` is given, the
    download and rating history are written to those tables in the session catalog.
    """
    sheet = read_stored_sheet(spark, data_dir) if sheet is None else sheet
    if sheet.filter(crawl.is_enabled()).isEmpty():
        raise SheetError("no row of the control sheet is enabled")
    warehouse = _open_warehouse(spark, output_dir)
    if table_names:
        warehouse = NamedWarehouse(
            *(NamedTable(spark, name) for name in table_names), warehouse.rejects
        )
    load = _build_page_load(spark, data_dir, sheet, options)
    return load.report(*warehouse.append(*load.outputs(), load_id))


def load_rejects(
    spark: SparkSession, data_dir: str, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Dry-run the load and return every batch, link and page it would reject, with the URL and reason."""
    return (
        _build_page_load(spark, data_dir, read_stored_sheet(spark, data_dir), options)
        .rejects()
        .drop("payload")
    )


def developer_urls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Export the control sheet as CSV and return each enabled row of the export with its developer page URL."""
    export_path = (
        resolve_output_folder(spark, output_dir, "sheet") / "watchlist.csv"
    ).path
    write_sheet(read_stored_sheet(spark, data_dir), export_path)
    return crawl.get_enabled_batches(
        read_sheet(spark, export_path), options.base_url
    ).drop("url")


def follow_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Join each batch's app links to stored pages and append unmatched links to the rejects table."""
    batches = crawl.get_enabled_batches(
        read_table(spark, data_dir, "watchlist"), options.base_url
    )
    links = crawl.extract_batch_links(
        batches, read_table(spark, data_dir, "developer_pages"), options.layout
    )
    links = links.filter(isnotnull("page_seq"))
    visits = checkpoint_frame(
        crawl.follow_links(links, read_table(spark, data_dir, "app_pages"))
    )
    _open_warehouse(spark, output_dir).rejects.append(get_rejected_visits(visits))
    return visits.select("batch_id", "page_seq", "link", "fetch_id", "app_name")


def download_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Append download history from the archived fragments and return the new rows."""
    fragments = (
        read_table(spark, data_dir, name)
        for name in ("changelog_entries", "info_tiles", "star_cells")
    )
    download_rows = download_rows_from_fragments(*fragments, options)
    return select_headline_columns(
        _open_warehouse(spark, output_dir).downloads.append(download_rows)
    )


def tidy_download_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Run :func:`download_history` with cleaned categories and install labels, including each entry's change type."""
    return download_history(
        spark, data_dir, output_dir, replace(options, tidy=True, with_change_type=True)
    )


def rating_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Append rating history from the archived payloads and return the new rows."""
    warehouse = _open_warehouse(spark, output_dir)
    load = PayloadLoad(
        ensure_parallelism(read_table(spark, data_dir, "rating_payloads")), options
    )
    ratings, _ = append_to_tables(
        {warehouse.ratings: load.rating_rows(), warehouse.rejects: load.rejects()}
    )
    return ratings


def download_history_from_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Append download history from the stored pages selected by the control sheet and return the new rows."""
    load = _build_page_load(
        spark, data_dir, read_table(spark, data_dir, "watchlist"), options
    )
    return select_headline_columns(
        _open_warehouse(spark, output_dir).downloads.append(load.download_rows())
    )


def rating_history_from_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Append rating history from the stored pages selected by the control sheet and return the new rows."""
    load = _build_page_load(
        spark, data_dir, read_table(spark, data_dir, "watchlist"), options
    )
    return _open_warehouse(spark, output_dir).ratings.append(load.rating_rows())


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Append the archived batches missing from each history table and report what was added per batch."""
    source_tables = ("changelog_entries", "info_tiles", "star_cells", "rating_payloads")
    fragments = (read_table(spark, data_dir, name) for name in source_tables)
    return resume_load(*fragments, _open_warehouse(spark, output_dir), options)


def load_named_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
    table_names: tuple[str, str] | None = None,
) -> DataFrame:
    """Load all runs from fragments and pages into two session catalog tables and return a per-run report.

    ``table_names`` identifies the download and rating history tables; unique names are generated if it is
    omitted. Tables that do not exist yet are created under ``output_dir``.
    """
    folder, options, suffix = (
        resolve_output_folder(spark, output_dir, "history"),
        options.started_now(),
        uuid.uuid4().hex,
    )
    names = table_names or (f"download_history_{suffix}", f"rating_history_{suffix}")
    tables = (
        NamedTable(spark, name, location=(folder / "named" / name).path)
        for name in names
    )
    warehouse = NamedWarehouse(*tables, Warehouse(folder).rejects)
    sheet = read_table(spark, data_dir, "watchlist")
    loaders = (
        lambda: _build_fragment_outputs(spark, data_dir, options),
        lambda: _build_page_load(spark, data_dir, sheet, options).outputs(),
    )
    warehouse.append_by_run(
        *map(
            union_by_name,
            zip(*run_concurrently(spark, lambda loader: loader(), loaders)),
        ),
        sheet,
    )
    return warehouse.report_by_run(sheet)


def repair_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
    repair_time: datetime | None = None,
) -> DataFrame:
    """Reload batches where a failed latest fetch superseded a valid one, and return a report per batch and app.

    Replaced rows are timestamped with ``repair_time``, which defaults to now. A new ``output_dir`` gets an
    initial load first.
    """
    warehouse = _open_warehouse(spark, output_dir)
    load = _build_page_load(
        spark, data_dir, read_table(spark, data_dir, "watchlist"), options
    )
    warehouse.fill(load.outputs)
    repair_batches(
        load,
        read_table(spark, data_dir, "app_pages"),
        warehouse,
        replace(options, load_time=repair_time),
    )
    return repair_report(warehouse)


def expire_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
    cutoff: datetime | None = None,
) -> DataFrame:
    """Downsample snapshots before ``cutoff`` to one per app and quarter, and archive the rest.

    Returns a report per history table and app. ``cutoff`` defaults to half a year before the load time. A new
    ``output_dir`` gets an initial load from the archived fragments first.
    """
    folder, options = (
        resolve_output_folder(spark, output_dir, "history"),
        options.started_now(),
    )
    warehouse = Warehouse(folder)
    warehouse.fill(lambda: _build_fragment_outputs(spark, data_dir, options))
    histories = {
        "download": (warehouse.downloads, "changelog_entries"),
        "rating": (warehouse.ratings, "rating_payloads"),
    }

    def apply_retention(name: str) -> DataFrame:
        (table, source_table), archive = histories[name], Table(
            folder / f"{name}_archive"
        )
        snapshot_times = stored(
            get_snapshot_times(read_table(spark, data_dir, source_table))
        )
        expire_snapshots(
            table, archive, snapshot_times, cutoff or options.load_time - RETENTION
        )
        return build_retention_report(table, archive, snapshot_times).select(
            lit(name).alias("history"), "*"
        )

    return union_by_name(run_concurrently(spark, apply_retention, histories))


def _build_fragment_outputs(
    spark: SparkSession, data_dir: str, options: LoadOptions
) -> tuple[DataFrame, ...]:
    fragments = (
        read_table(spark, data_dir, name)
        for name in ("changelog_entries", "info_tiles", "star_cells")
    )
    loaders = (
        lambda: download_rows_from_fragments(*fragments, options),
        lambda: PayloadLoad(
            ensure_parallelism(read_table(spark, data_dir, "rating_payloads")), options
        ),
    )
    download_rows, payload_load = run_concurrently(
        spark, lambda loader: loader(), loaders
    )
    return download_rows, payload_load.rating_rows(), payload_load.rejects()


def _open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(resolve_output_folder(spark, output_dir, "history"))


def _build_page_load(
    spark: SparkSession, data_dir: str, sheet: DataFrame, options: LoadOptions
) -> PageLoad:
    pages = (
        read_table(spark, data_dir, name) for name in ("developer_pages", "app_pages")
    )
    return PageLoad(sheet, *pages, options)
