"""Test that query plans used only for large or skewed tables return the same rows as the default plans."""

import pytest

from listing_ledger.operators.graphs import connected_components
from listing_ledger.operators.joins import IdSet
from listing_ledger.plans.catalog import JOBS
from listing_ledger.plans.sql import SqlLibrary
from tests.support.awkward import generate_edge_case_tables
from tests.support.by_hand import crawl_of, build_fragment_tables
from tests.support.listing import PAGE
from tests.support.plans import explain_plan, watching_computed_frames
from tests.support.tables import assert_matches_sql, assert_same_rows, write_tables

SQL = SqlLibrary()
FRAGMENT_JOBS = [
    "download_history",
    "changelog_revisions",
    "drop_repeated_visits",
    "stream_crawl_sessions",
]


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write a skewed dataset: a third of each fragment table duplicates one row, and most links target one page."""
    tables = generate_edge_case_tables(seed=8)
    for name in ("changelog_entries", "info_tiles", "star_cells", "rating_payloads"):
        tables[name] += tables[name][-1:] * (len(tables[name]) // 2)

    (run_id, run_timestamp), base_url = tables["crawl_runs"][0], "https://stats.example"
    listing_html = (
        '<a class="dev-page-table-app-link" href="/promoted">Promoted</a>' * 4
    )
    tables["watchlist"] += [
        (batch_id, run_id, "https://store.example/?id=Hot", "enable")
        for batch_id in range(1_000, 1_040)
    ]
    tables["developer_pages"].append(
        (1_000, run_id, f"{base_url}/dev/Hot/", None, run_timestamp, listing_html)
    )
    tables["app_pages"].append(
        (1_000, run_id, f"{base_url}/promoted", None, run_timestamp, PAGE)
    )
    return write_tables(tmp_path_factory.mktemp("lopsided"), **tables)


@pytest.fixture(autouse=True)
def nothing_is_small(settings, monkeypatch):
    monkeypatch.setattr(IdSet, "MAX_BROADCAST", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.mark.parametrize("name", FRAGMENT_JOBS)
def test_fragment_job_matches_sql_on_skewed_data(spark, lopsided_dir, name):
    assert_matches_sql(
        JOBS[name](spark, lopsided_dir), lopsided_dir, SQL.statement(name)
    )


@pytest.mark.parametrize("table", ["download_history", "rating_history"])
def test_history_from_pages_matches_sql_on_skewed_data(
    spark, lopsided_dir, tmp_path, table
):
    accepted_dir = write_tables(
        tmp_path, **build_fragment_tables(crawl_of(lopsided_dir).accepted)
    )
    assert_matches_sql(
        JOBS[f"{table}_from_pages"](spark, lopsided_dir),
        accepted_dir,
        SQL.statement(table),
    )


def test_connected_components_salts_hub_edges(spark):
    """The hot key is initially the star's highest node ID, then the root once the edges are reassigned to it."""
    edges_df = (
        spark.range(300)
        .selectExpr("300L AS node", "id AS target")
        .union(spark.sql("SELECT 400L, 401L"))
    )
    plans = []
    with watching_computed_frames(lambda df: plans.append(explain_plan(df))):
        roots_df = connected_components(edges_df)
    assert_same_rows(roots_df, [*((node, 0) for node in range(1, 301)), (401, 400)])
    join_keys = [
        line
        for plan in plans
        for line in plan.splitlines()
        if line.startswith("Left keys")
    ]
    assert join_keys and all("_share" in keys for keys in join_keys)
