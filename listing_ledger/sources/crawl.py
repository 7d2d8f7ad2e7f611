"""Schemas and readers for the tables produced by a crawl.

A *run* reads the control sheet once. Each enabled sheet row is a *batch*: one developer's page and the app
pages it links to. Each opened link is a *visit*, numbered within its batch by ``page_seq``. A run stores
either full pages or the raw *fragments* of each visit, where ``pos`` is the position within the page.
Timestamps are timezone-naive and represent UTC.
"""

from pyspark.sql import DataFrame, SparkSession

_FETCH_SCHEMA = "fetch_id bigint, run_id bigint, url string, final_url string, fetched_at timestamp_ntz, html string"
_FRAGMENT_SCHEMA = "batch_id bigint, page_seq bigint, pos bigint, app_name string, fetched_at timestamp_ntz"

SCHEMAS = {
    "crawl_runs": "run_id bigint, started_at timestamp_ntz",
    "watchlist": "batch_id bigint, run_id bigint, url string, scrape string, remark string",
    "developer_pages": _FETCH_SCHEMA,
    "app_pages": _FETCH_SCHEMA,
    "damaged_pages": _FETCH_SCHEMA,
    "changelog_entries": (
        f"{_FRAGMENT_SCHEMA}, date_text string, status_text string, description string, change_type string"
    ),
    "info_tiles": f"{_FRAGMENT_SCHEMA}, tooltip string, tile_text string",
    "star_cells": f"{_FRAGMENT_SCHEMA}, votes array<string>, srcs array<array<string>>",
    "rating_payloads": (
        "batch_id bigint, page_seq bigint, app_name string, fetched_at timestamp_ntz, payload string"
    ),
    "page_dates": f"{_FRAGMENT_SCHEMA}, date_text string",
    "pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, either a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a crawl table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, inbox: str, name: str, files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream the Parquet files arriving anywhere under ``inbox``, using the schema of table ``name``."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_trigger}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(inbox)
