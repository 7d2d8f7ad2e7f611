"""Graph analytics on the stored pages: redirects, shared apps and related-app links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    zeroifnull,
)

from listing_ledger.functions.urls import linked_app
from listing_ledger.operators import graphs
from listing_ledger.operators.crawl import FETCH_ORDER
from listing_ledger.operators.frames import checkpoint_frame, checkpoint_with_metrics
from listing_ledger.operators.joins import skew_join
from listing_ledger.operators.pages import LAYOUT, Layout, parse_page_apps
from listing_ledger.operators.ranking import last_per_group, top_per_group


def resolve_redirects(app_pages: DataFrame) -> DataFrame:
    """Resolve each fetched URL through its latest redirects, counting ``hops`` or flagging a cycle as ``looped``."""
    latest_fetches = last_per_group(
        app_pages.select("url", "final_url", *FETCH_ORDER), ["url"], FETCH_ORDER
    )
    edges = latest_fetches.select(
        col("url").alias("node"), col("final_url").alias("target")
    )
    resolved = graphs.resolve_pointer_chains(edges.filter(col("node") != col("target")))
    chains = resolved.select(
        col("node").alias("url"), struct("end", "hops").alias("chain")
    )
    no_redirect = struct(col("url").alias("end"), lit(0).cast("bigint").alias("hops"))
    chain = coalesce("chain", no_redirect)
    urls = app_pages.select("url").distinct().join(chains, "url", "left")
    return urls.select(
        "url",
        chain["end"].alias("current_url"),
        chain["hops"].alias("hops"),
        chain["end"].isNull().alias("looped"),
    )


def developer_networks(
    developer_pages: DataFrame, max_accounts: int = 5, layout: Layout = LAYOUT
) -> DataFrame:
    """Find connected components of developer accounts that share apps, labelling each with its smallest URL.

    Apps listed by more than ``max_accounts`` accounts are treated as promotions and add no edges. For other apps,
    each account is linked to the first one, which connects them without generating all pairs.
    """
    pages = checkpoint_frame(
        parse_page_apps(developer_pages.select("url", "html"), layout.app_link)
    )
    listings = pages.select("url", explode("apps").alias("app")).distinct()
    # One account over the limit is enough to detect a promotion.
    capped_listings = top_per_group(listings, ["app"], ["url"], max_accounts + 1)
    window = Window.partitionBy("app")
    edges = capped_listings.select(
        col("url").alias("node"),
        F.min("url").over(window).alias("target"),
        count("*").over(window).alias("accounts"),
    )
    components = graphs.connected_components(
        edges.filter(col("accounts") <= max_accounts)
    )

    accounts = (
        pages.select("url")
        .distinct()
        .join(components.withColumnRenamed("node", "url"), "url", "left")
    )
    members = accounts.select("url", coalesce("root", "url").alias("network"))
    sizes = components.groupBy(col("root").alias("network")).agg(
        count("*").alias("others")
    )
    return skew_join(members, sizes, ["network"]).select(
        "url", "network", (zeroifnull("others") + 1).alias("accounts")
    )


def related_app_rank(
    app_pages: DataFrame, iterations: int = 20, layout: Layout = LAYOUT
) -> DataFrame:
    """Compute the PageRank ``score`` and in-degree (``in_links``) of each app in the related-app graph."""
    pages = checkpoint_frame(
        _extract_related_apps(app_pages.select("url", "html"), layout)
    )
    ranks = graphs.page_rank(
        pages.select("node").dropna(), _build_edges(pages), iterations
    )
    return ranks.withColumnRenamed("node", "app_name")


def discovery_depth(app_pages: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Find apps reachable via related-app links from the latest run's apps, with their distance and source app."""
    related = _extract_related_apps(
        app_pages.select("url", "run_id", *FETCH_ORDER, "html"), layout
    )
    pages, metrics = checkpoint_with_metrics(
        related, newest_run=max_by("run_id", struct(*FETCH_ORDER))
    )
    source_nodes = (
        pages.filter(col("run_id") == metrics["newest_run"]).select("node").dropna()
    )
    return graphs.shortest_paths(_build_edges(pages), source_nodes).toDF(
        "app_name", "depth", "start_app"
    )


def _extract_related_apps(app_pages: DataFrame, layout: Layout) -> DataFrame:
    return (
        parse_page_apps(app_pages, layout.related_link)
        .withColumn("node", linked_app(col("url")))
        .drop("url")
    )


def _build_edges(pages: DataFrame) -> DataFrame:
    edges = pages.select("node", explode("apps").alias("target"))
    return checkpoint_frame(edges.filter(col("node") != col("target")).distinct())
