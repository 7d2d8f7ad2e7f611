"""Streaming ingestion of completed batches into the history tables and of individual pages into fragment tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
)
from pyspark.sql.streaming import DataStreamWriter

from listing_ledger.functions.arrays import last_value_by_key
from listing_ledger.functions.urls import app_name_from_url
from listing_ledger.history.load import PageLoad, Warehouse
from listing_ledger.history.options import LoadOptions
from listing_ledger.operators.changelog import BATCH_APP_KEYS
from listing_ledger.operators.crawl import get_final_url, is_enabled
from listing_ledger.operators.frames import ensure_parallelism, stored
from listing_ledger.operators.joins import IdSet
from listing_ledger.operators.pages import LAYOUT, Layout, validate_pages
from listing_ledger.operators.unions import count_rows_by_key, union_by_name
from listing_ledger.sources.crawl import read_table
from listing_ledger.sources.folders import Folder
from listing_ledger.sources.tables import Table, append_to_tables
from listing_ledger.streaming.job import StreamJob, micro_batch_load_id


class BatchIngest(StreamJob):
    """Appends to both history tables from a stream of sheet rows, each signalling that a batch's pages are stored.

    Batches are independent, so the job is stateless. Each micro-batch re-reads the page tables under
    ``pages_dir``, filtered to the runs in that micro-batch.
    """

    INPUTS = ("watchlist",)

    def __init__(self, folder: Folder, pages_dir: str, options: LoadOptions):
        super().__init__(folder)
        self.warehouse = Warehouse(folder)
        self.pages_dir = pages_dir
        self.options = options

    def writer(self, sheet: DataFrame) -> DataStreamWriter:
        return sheet.filter(is_enabled()).writeStream.foreachBatch(self.take_in)

    def take_in(self, sheet: DataFrame, micro_batch_id: int) -> None:
        """Load one micro-batch. Idempotent for a given ``micro_batch_id``."""
        run_filter = IdSet(sheet, "run_id").in_range
        page_tables = (
            read_table(sheet.sparkSession, self.pages_dir, name)
            for name in ("developer_pages", "app_pages")
        )
        pages = (df.filter(run_filter) for df in page_tables)
        self.warehouse.append(
            *PageLoad(sheet, *pages, self.options).outputs(),
            micro_batch_load_id(micro_batch_id),
        )

    def read(self) -> DataFrame:
        """Return, per batch and app, each history's row count and the summary values shared by the download rows."""
        key_schema = "batch_id bigint, app_name string"
        summary_schema = (
            "release_date timestamp_ntz, app_category string, latest_installs string"
        )
        downloads = self.warehouse.downloads.read(
            f"{key_schema}, {summary_schema}"
        ).withColumn("is_download", lit(True))
        ratings = self.warehouse.ratings.read(key_schema).withColumn(
            "is_download", lit(False)
        )
        return (
            union_by_name([downloads, ratings])
            .groupBy(*BATCH_APP_KEYS)
            .agg(
                count_if("is_download").alias("download_rows"),
                count_if(~col("is_download")).alias("rating_rows"),
                *(
                    F.max(name).alias(name)
                    for name in ("release_date", "app_category", "latest_installs")
                ),
            )
        )


class PageExtraction(StreamJob):
    """Parses a stream of app pages into four fragment tables and quarantines invalid pages."""

    INPUTS = ("app_pages",)

    def __init__(self, folder: Folder, layout: Layout = LAYOUT):
        super().__init__(folder)
        self.layout = layout
        self.entries = Table(folder / "page_entries")
        self.tiles = Table(folder / "page_tiles")
        self.stars = Table(folder / "page_star_votes")
        self.payloads = Table(folder / "page_payloads")
        self.quarantine = Table(folder / "page_quarantine")

    def writer(self, app_pages: DataFrame) -> DataStreamWriter:
        pages = app_pages.select(
            "fetch_id", app_name_from_url(get_final_url()).alias("app_name"), "html"
        )
        return pages.writeStream.foreachBatch(self.take_in)

    def take_in(self, pages: DataFrame, micro_batch_id: int) -> None:
        """Parse a micro-batch once and append to all five tables. Idempotent for a given ``micro_batch_id``."""
        parsed_df = stored(
            validate_pages(
                ensure_parallelism(pages), self.layout, keep_refused=True
            ).drop("points")
        )
        valid_df = parsed_df.filter(isnull("reason"))
        entries = valid_df.select(
            "fetch_id", posexplode("entries").alias("pos", "entry")
        )

        def explode_pairs(column: str, *aliases: str) -> DataFrame:
            return valid_df.select(
                "fetch_id", explode(last_value_by_key(col(column))).alias(*aliases)
            )

        outputs = {
            self.entries: entries.select(
                "fetch_id", col("pos").cast("bigint"), "entry.*"
            ),
            self.tiles: explode_pairs("tiles", "tile_key", "tile_value"),
            self.stars: explode_pairs("stars", "star_key", "votes"),
            self.payloads: valid_df.select(
                "fetch_id", "app_name", "payload", "matching_scripts"
            ),
            self.quarantine: parsed_df.filter(isnotnull("reason")).select(
                *pages.columns, "reason"
            ),
        }
        append_to_tables(outputs, micro_batch_load_id(micro_batch_id))

    def read(self) -> DataFrame:
        """Return each page's quarantine reason, if any, and its entry, tile and star vote counts."""
        tables = {"entries": self.entries, "tiles": self.tiles, "stars": self.stars}
        fragments = {
            name: table.read("fetch_id bigint") for name, table in tables.items()
        }
        counts = count_rows_by_key(["fetch_id"], fragments)
        status_schema = "fetch_id bigint, app_name string, reason string"
        pages = self.payloads.read(status_schema).unionByName(
            self.quarantine.read(status_schema)
        )
        return pages.join(counts, "fetch_id", "left").fillna(0)
