"""Reconstruct the crawl from the control sheet through developer pages to app pages by joining stored fetches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    isnull,
    posexplode_outer,
    struct,
    transform,
    when,
)

from listing_ledger.functions.urls import (
    DEVELOPER_BASE_URL,
    app_name_from_url,
    developer_slug,
    developer_url,
    resolve_url,
)
from listing_ledger.operators.frames import checkpoint_frame, ensure_parallelism, stored
from listing_ledger.operators.joins import IdSet, SaltedJoin
from listing_ledger.operators.pages import LAYOUT, Layout, extract_fields, hrefs
from listing_ledger.operators.ranking import last_per_group

# Value of the control sheet's scrape flag that enables crawling.
ENABLED = "enable"

# A page is identified by run and URL. Its latest fetch is used, even if that fetch failed.
PAGE_KEYS = ("run_id", "url")
FETCH_ORDER = ("fetched_at", "fetch_id")

_BATCHES_PER_TASK = 50_000


def is_enabled() -> Column:
    """Check whether a sheet row is enabled for crawling. The match is case- and whitespace-sensitive."""
    return col("scrape") == ENABLED


def get_final_url() -> Column:
    """Return the URL of a fetch after redirects."""
    return coalesce("final_url", "url")


def get_enabled_batches(
    sheet: DataFrame, base_url: str = DEVELOPER_BASE_URL
) -> DataFrame:
    """Return enabled sheet rows with their ``developer_url`` and ``developer``, or a failure ``reason``."""
    url_col = col("developer_url")
    batches = sheet.filter(is_enabled()).withColumn(
        "developer_url", developer_url(col("url"), base_url)
    )
    return batches.select(
        "batch_id",
        "run_id",
        "url",
        url_col,
        developer_slug(url_col).alias("developer"),
        when(url_col.isNull(), "bad_url").alias("reason"),
    )


def page_snapshots(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each page, with its ``app_name`` and the page's number of ``fetches``.

    The latest fetch is identified without reading the HTML.
    """
    latest_fetch_id = F.max(struct(*FETCH_ORDER))["fetch_id"].alias("fetch_id")
    latest_fetches = (
        fetches.groupBy(*PAGE_KEYS)
        .agg(latest_fetch_id, count("*").alias("fetches"))
        .drop(*PAGE_KEYS)
    )
    final_url = get_final_url()
    return fetches.join(stored(latest_fetches), "fetch_id").select(
        *PAGE_KEYS,
        *FETCH_ORDER,
        final_url.alias("final_url"),
        "html",
        app_name_from_url(final_url).alias("app_name"),
        "fetches",
    )


def extract_batch_links(
    batches: DataFrame, developer_pages: DataFrame, layout: Layout = LAYOUT
) -> DataFrame:
    """Return one row per batch and app link on its developer page, with ``page_seq`` and ``link``.

    A batch without links keeps one row with a null ``page_seq`` and a ``reason`` of ``bad_url``,
    ``no_developer_page`` or ``no_links``. Only pages referenced by a batch are parsed, once each.
    """
    requested_pages = batches.select(
        "run_id", col("developer_url").alias("url")
    ).distinct()
    latest_fetches = last_per_group(
        developer_pages.select(*PAGE_KEYS, *FETCH_ORDER), PAGE_KEYS, FETCH_ORDER
    )
    fetch_ids = checkpoint_frame(
        latest_fetches.join(requested_pages, list(PAGE_KEYS), "left_semi").select(
            "fetch_id"
        )
    )
    listings = extract_fields(
        get_visited_pages(fetch_ids, developer_pages, *PAGE_KEYS),
        hrefs=hrefs(layout.app_link),
    ).select(
        "run_id",
        col("url").alias("developer_url"),
        transform("hrefs", lambda href: resolve_url(col("url"), href)).alias("links"),
    )
    failure_reason = when(isnull("links"), "no_developer_page").when(
        array_size("links") == 0, "no_links"
    )
    salted_join = SaltedJoin(batches, ["run_id", "developer_url"], _BATCHES_PER_TASK)
    links = salted_join.join(batches, listings, "left").withColumn(
        "reason", coalesce("reason", failure_reason)
    )
    links = links.select("*", posexplode_outer("links").alias("page_seq", "link")).drop(
        "links"
    )
    return links.withColumn("page_seq", col("page_seq").cast("bigint"))


def follow_links(links: DataFrame, app_pages: DataFrame) -> DataFrame:
    """Add the target page's ``fetch_id`` and ``app_name`` to each row from :func:`extract_batch_links`.

    A link without a stored page gets the ``reason`` ``missing_page``. No HTML is read. The join is salted to
    handle skew from apps that are promoted on every developer page.
    """
    links = checkpoint_frame(links)
    join_keys = ["run_id", "link"]
    pages = last_per_group(get_fetches_by_link(app_pages), join_keys, FETCH_ORDER).drop(
        "fetched_at"
    )
    reason = coalesce("reason", when(isnull("fetch_id"), "missing_page"))
    return (
        SaltedJoin(links, join_keys)
        .join(links, pages, "left")
        .withColumn("reason", reason)
    )


def get_fetches_by_link(app_pages: DataFrame) -> DataFrame:
    """Return every fetch without its HTML, renaming ``url`` to ``link`` and adding ``app_name``."""
    app_name = app_name_from_url(get_final_url()).alias("app_name")
    return app_pages.select("run_id", col("url").alias("link"), *FETCH_ORDER, app_name)


def get_visited_pages(
    visits: DataFrame, fetches: DataFrame, *columns: str
) -> DataFrame:
    """Return ``fetch_id``, ``html`` and the given columns once for each fetch referenced by ``visits``.

    The HTML is shuffled at most once: for the semi join if there are too many IDs to broadcast, or otherwise to
    increase parallelism.
    """
    fetch_ids = IdSet(visits, "fetch_id")
    pages = fetches.select("fetch_id", *columns, "html")
    return fetch_ids.pick(
        ensure_parallelism(pages, "fetch_id") if fetch_ids.is_small else pages
    )
