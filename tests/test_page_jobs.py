"""Compare the HTML-parsing jobs against a plain-Python reference implementation."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from listing_ledger.history.load import Warehouse
from listing_ledger.history.rows import select_headline_columns
from listing_ledger.plans import history, links, pages, quality, streams
from listing_ledger.plans.sql import SqlLibrary
from listing_ledger.sources.tables import Table
from tests.support.by_hand import (
    Document,
    app_of,
    crawl_of,
    build_fragment_tables,
    resolve_url,
)
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    query,
    write_tables,
)

SQL = SqlLibrary()


@pytest.fixture(scope="module")
def crawl(data_dir):
    return crawl_of(data_dir)


@pytest.fixture(scope="module")
def accepted_fragments(crawl, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("accepted"), **build_fragment_tables(crawl.accepted)
    )


def test_extract_links(spark, data_dir, crawl):
    expected = [
        (page.fetch_id, *link)
        for page in crawl.developer_pages
        for link in enumerate(page.links())
    ]
    assert_same_rows(pages.extract_links(spark, data_dir), expected)


def test_extract_site_links(spark, data_dir):
    expected = []
    for page_id, url, html in query(data_dir, "FROM pages"):
        anchors = dict.fromkeys(
            a for nav in Document(html).root.find("nav") for a in nav.find("a")
        )
        hrefs = [a.attributes["href"] for a in anchors if "href" in a.attributes]
        expected += [
            (page_id, pos, href, resolve_url(url, href))
            for pos, href in enumerate(hrefs)
        ]
    assert_same_rows(pages.extract_site_links(spark, data_dir), expected)


def test_extract_changelog(spark, data_dir, crawl):
    expected = [
        (page.fetch_id, pos, *entry)
        for page in crawl.app_pages
        for pos, entry in enumerate(page.entries)
    ]
    assert_same_rows(pages.extract_changelog(spark, data_dir), expected)


def test_extract_tiles(spark, data_dir, crawl):
    expected = [
        (page.fetch_id, *tile)
        for page in crawl.app_pages
        for tile in page.tile_values().items()
    ]
    assert_same_rows(pages.extract_tiles(spark, data_dir), expected)


def test_extract_star_votes(spark, data_dir, crawl):
    expected = [
        (page.fetch_id, *votes)
        for page in crawl.app_pages
        for votes in page.star_votes().items()
    ]
    assert_same_rows(pages.extract_star_votes(spark, data_dir), expected)


def test_extract_rating_payload(spark, data_dir, crawl):
    expected = [
        (page.fetch_id, [None, *page.payloads][-1], len(page.payloads))
        for page in crawl.app_pages
    ]
    assert_same_rows(pages.extract_rating_payload(spark, data_dir), expected)


def test_quarantine_pages(spark, data_dir, crawl, folder):
    validation_df = pages.quarantine_pages(spark, data_dir, folder.path)
    assert_same_rows(
        validation_df, [(page.fetch_id, page.reason) for page in crawl.app_pages]
    )
    quarantined_df = (
        Table(folder / "page_quarantine").read().select("fetch_id", "reason", "html")
    )
    assert_same_rows(
        quarantined_df,
        [
            (page.fetch_id, page.reason, page.html)
            for page in crawl.app_pages
            if page.reason
        ],
    )


def test_snapshots_are_stored_with_their_html(spark, data_dir, crawl, folder):
    pages.latest_page_snapshots(spark, data_dir, folder.path)
    snapshots_df = Table(folder / "page_snapshots").read().select("fetch_id", "html")
    assert_same_rows(
        snapshots_df,
        [(page.fetch_id, page.html) for page in crawl.latest_app_page.values()],
    )


def test_follow_links(spark, data_dir, crawl, folder):
    expected = [
        (batch_id, page_seq, link, page and page.fetch_id, page and page.app_name)
        for batch_id, _, page_seq, link, page in crawl.visits
    ]
    assert_same_rows(history.follow_links(spark, data_dir, folder.path), expected)
    rejects_df = (
        Warehouse(folder).rejects.read().select("batch_id", "page_seq", "url", "reason")
    )
    assert_same_rows(
        rejects_df, [(*row[:3], "missing_page") for row in expected if row[3] is None]
    )


def test_download_history_from_pages(spark, data_dir, accepted_fragments):
    history_df = history.download_history_from_pages(spark, data_dir)
    assert_matches_sql(
        history_df, accepted_fragments, SQL.statement("download_history")
    )


def test_rating_history_from_pages(spark, data_dir, accepted_fragments):
    history_df = history.rating_history_from_pages(spark, data_dir)
    assert_matches_sql(history_df, accepted_fragments, SQL.statement("rating_history"))


def assert_matches_single_clean_load(warehouse, crawl, accepted_fragments):
    downloads_df = select_headline_columns(warehouse.downloads.read())
    assert_matches_sql(
        downloads_df, accepted_fragments, SQL.statement("download_history")
    )
    assert_matches_sql(
        warehouse.ratings.read(), accepted_fragments, SQL.statement("rating_history")
    )
    assert_same_rows(
        warehouse.rejects.read().drop("payload"), get_expected_rejects(crawl)
    )


def get_expected_rejects(crawl):
    rows = [
        (
            batch_id,
            page_seq,
            page.reason if page else "missing_page",
            link,
            page and page.fetch_id,
        )
        for batch_id, _, page_seq, link, page in crawl.visits
    ]
    for batch_id, run_id, url in crawl.batches:
        rows.append(
            (
                batch_id,
                None,
                get_crawl_failure_reason(crawl, run_id, url),
                url or crawl.store_urls[batch_id],
                None,
            )
        )
    return [row for row in rows if row[2]]


def get_crawl_failure_reason(crawl, run_id, url):
    page = crawl.latest_developer_page.get((run_id, url))
    return (
        "bad_url"
        if url is None
        else (
            "no_developer_page"
            if page is None
            else None if page.links() else "no_links"
        )
    )


def test_load_rejects(spark, data_dir, crawl):
    assert_same_rows(history.load_rejects(spark, data_dir), get_expected_rejects(crawl))


def test_scrape_to_history(spark, data_dir, crawl, accepted_fragments, folder):
    expected = []
    for batch_id, run_id, url in crawl.batches:
        linked = [visit.page for visit in crawl.visits if visit.batch_id == batch_id]
        accepted = [page for page in linked if page and not page.reason]
        outcome = get_crawl_failure_reason(crawl, run_id, url) or (
            "loaded" if accepted else "no_accepted_pages"
        )
        missing = linked.count(None)
        row_counts = sum(len(page.entries) for page in accepted), sum(
            len(page.items) for page in accepted
        )
        expected.append(
            (
                batch_id,
                run_id,
                outcome,
                len(linked),
                missing,
                len(linked) - missing - len(accepted),
                len(accepted),
                *row_counts,
            )
        )
    assert_same_rows(history.scrape_to_history(spark, data_dir, folder.path), expected)
    assert_matches_single_clean_load(Warehouse(folder), crawl, accepted_fragments)


def test_incremental_ingest(spark, data_dir, crawl, accepted_fragments, folder):
    sql = SQL.statement("history_contents")
    assert_matches_sql(
        streams.incremental_ingest(spark, data_dir, folder.path),
        accepted_fragments,
        sql,
    )
    assert_matches_single_clean_load(Warehouse(folder), crawl, accepted_fragments)


def test_stream_page_extraction(spark, data_dir, crawl):
    expected = []
    for page in crawl.app_pages:
        counts = len(page.entries), len(page.tile_values()), len(page.star_votes())
        expected.append(
            (
                page.fetch_id,
                page.app_name,
                page.reason,
                *((0, 0, 0) if page.reason else counts),
            )
        )
    assert_same_rows(streams.stream_page_extraction(spark, data_dir), expected)


def test_stream_link_fetch_lag(spark, data_dir, crawl):
    expected = []
    for page in crawl.developer_pages:
        for pos, link in enumerate(page.links()):
            fetches = (
                fetch
                for fetch in crawl.app_pages
                if (fetch.run_id, fetch.url) == (page.run_id, link)
            )
            lags = (
                (fetch.fetch_id, (fetch.fetched_at - page.fetched_at).total_seconds())
                for fetch in fetches
            )
            match = next(
                (lag for lag in lags if 0 <= lag[1] <= 6 * 3_600), (None, None)
            )
            expected.append((page.fetch_id, pos, link, *match))
    assert_same_rows(streams.stream_link_fetch_lag(spark, data_dir), expected)


def test_crawl_coverage(spark, data_dir, crawl):
    watchlist_counts = dict(
        query(data_dir, "SELECT run_id, count(*) FROM watchlist GROUP BY 1")
    )
    expected = []
    for run_id, started_at in query(data_dir, "FROM crawl_runs"):
        enabled_urls = [
            url for _, batch_run_id, url in crawl.batches if batch_run_id == run_id
        ]
        developers = set(enabled_urls) - {None}
        stored_count = sum(
            (run_id, url) in crawl.latest_developer_page for url in developers
        )
        linked_urls = {
            visit.link for visit in crawl.visits if visit.run_id == run_id
        } - {None}
        fetched_urls = {page.url for page in crawl.app_pages if page.run_id == run_id}
        link_counts = (
            len(linked_urls),
            len(linked_urls & fetched_urls),
            len(fetched_urls - linked_urls),
        )
        expected.append(
            (
                run_id,
                started_at,
                watchlist_counts.get(run_id, 0),
                len(enabled_urls),
                len(developers),
                stored_count,
                *link_counts,
            )
        )
    assert_same_rows(quality.crawl_coverage(spark, data_dir), expected)


def test_listing_changes(spark, data_dir, crawl):
    listings = {
        (page.url, page.run_id): page for page in crawl.developer_pages if page.apps()
    }
    sorted_listings = sorted(
        listings.values(), key=lambda page: (page.url, page.fetched_at, page.fetch_id)
    )
    expected = [
        (
            new.url,
            new.run_id,
            app,
            old.run_id,
            "added" if app in new.apps() else "removed",
        )
        for old, new in pairwise(sorted_listings)
        if old.url == new.url
        for app in old.apps() ^ new.apps()
    ]
    assert_same_rows(quality.listing_changes(spark, data_dir), expected)


def test_developer_networks(spark, data_dir, crawl):
    developers_by_app = defaultdict(set)
    for page in crawl.developer_pages:
        for app in page.apps():
            developers_by_app[app].add(page.url)
    components = {page.url: {page.url} for page in crawl.developer_pages}
    for developer_urls in developers_by_app.values():
        if len(developer_urls) <= 5:
            merged = set().union(*(components[url] for url in developer_urls))
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (url, min(component), len(component)) for url, component in components.items()
    ]
    assert_same_rows(links.developer_networks(spark, data_dir), expected)


def get_related_edges(crawl):
    edges = {
        (app_of(page.url), target)
        for page in crawl.app_pages
        for target in page.apps("related-app-link")
    }
    return {(source, target) for source, target in edges if source not in ("", target)}


def test_related_app_rank(spark, data_dir, crawl):
    edges = get_related_edges(crawl)
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    nodes = {app_of(page.url) for page in crawl.app_pages} - {""} | set(in_degree)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_degree)) / len(nodes)
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    assert_same_rows(
        links.related_app_rank(spark, data_dir),
        [(node, scores[node], in_degree[node]) for node in nodes],
    )


def test_discovery_depth(spark, data_dir, crawl):
    edges, shortest = get_related_edges(crawl), {}
    for seed in {
        app_of(page.url)
        for page in crawl.app_pages
        if page.run_id == crawl.app_pages[-1].run_id
    } - {""}:
        visited, frontier, depth = set(), {seed}, 0
        while frontier:
            shortest.update(
                {
                    node: min(shortest.get(node, (depth, seed)), (depth, seed))
                    for node in frontier
                }
            )
            visited |= frontier
            frontier, depth = {
                target for source, target in edges if source in frontier
            } - visited, depth + 1
    assert_same_rows(
        links.discovery_depth(spark, data_dir),
        [(node, *depth_and_seed) for node, depth_and_seed in shortest.items()],
    )
