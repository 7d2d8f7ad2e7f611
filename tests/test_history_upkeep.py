"""Test named tables, repairs and retention against Python reference results, including recovery and idempotency."""

import uuid
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from listing_ledger.history.load import Warehouse
from listing_ledger.history.rows import RESERVED_COLUMNS
from listing_ledger.plans import history
from listing_ledger.plans.sql import SqlLibrary
from listing_ledger.sources.catalog import NamedTable
from listing_ledger.sources.tables import Table
from listing_ledger.upkeep.cleaning import SOURCE_PART_COLUMN
from tests.support.by_hand import Page, crawl_of, build_fragment_tables
from tests.support.listing import write_one_page_crawl
from tests.support.stopping import stopped_before_publishing
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    query,
    write_tables,
)

SQL = SqlLibrary()
LOADED = datetime(2025, 1, 1)
REPAIRED = datetime(2025, 2, 1)


@pytest.fixture
def table_names():
    return tuple(f"{prefix}_{uuid.uuid4().hex}" for prefix in ("downloads", "ratings"))


def list_parquet_files(folder) -> set[Path]:
    return set(Path(folder.path).rglob("*.parquet"))


def test_named_table_evolves_schema_without_rewriting_files(spark, folder, table_names):
    table = NamedTable(spark, table_names[0], location=folder.path)
    table.append(spark.sql("SELECT 1 AS id, 'x' AS `size (mb)`"))
    files_before = list_parquet_files(folder)
    table.append(spark.sql("SELECT 'y' AS `what's ``new``? {é}:a`, 2 AS id"))
    assert_same_rows(
        spark.sql(f"SELECT * FROM {table.name}"), [(1, "x", None), (2, None, "y")]
    )
    assert table.read().columns == ["id", "size (mb)", "what's `new`? {é}:a"]
    assert files_before < list_parquet_files(folder)


def test_load_appends_to_named_tables(spark, tmp_path, table_names):
    report_df = history.scrape_to_history(
        spark, write_one_page_crawl(tmp_path), table_names=table_names
    )
    assert_same_rows(report_df, [(1, 1, "loaded", 1, 0, 0, 1, 2, 2)])
    assert [spark.table(name).count() for name in table_names] == [2, 2]


def test_all_runs_are_loaded_into_named_tables(spark, data_dir, tmp_path, table_names):
    run_id_by_batch = dict(query(data_dir, "SELECT batch_id, run_id FROM watchlist"))
    row_counts = Counter()
    apps_by_run = defaultdict(set)
    keys_by_run = defaultdict(set)
    for source_dir in (
        data_dir,
        write_tables(tmp_path, **build_fragment_tables(crawl_of(data_dir).accepted)),
    ):
        pages = defaultdict(lambda: Page(*[None] * 6))
        for batch_id, page_seq, *tile in query(
            source_dir, "SELECT batch_id, page_seq, tooltip, tile_text FROM info_tiles"
        ):
            pages[batch_id, page_seq].tiles.append(tile)
        for batch_id, page_seq, votes, srcs in query(
            source_dir, "SELECT batch_id, page_seq, votes, srcs FROM star_cells"
        ):
            pages[batch_id, page_seq].star_blocks.append(
                ([vote or "" for vote in votes], [s or [] for s in srcs])
            )
        for history_type in ("download", "rating"):
            for batch_id, page_seq, _, app, *_ in query(
                source_dir, SQL.statement(f"{history_type}_history")
            ):
                run_id, page = run_id_by_batch.get(batch_id), pages[batch_id, page_seq]
                row_counts[run_id, history_type] += 1
                apps_by_run[run_id].add(app)
                keys_by_run[run_id].update(
                    page.tile_values() | page.star_votes()
                    if history_type == "download"
                    else ()
                )

    expected, seen_keys = [], set()
    for run_id in sorted(apps_by_run, key=lambda run_id: (run_id is None, run_id)):
        counts = (
            row_counts[run_id, "download"],
            row_counts[run_id, "rating"],
            len(apps_by_run[run_id]),
            len(keys_by_run[run_id]),
            len(keys_by_run[run_id] - seen_keys),
        )
        expected.append((run_id, *counts))
        seen_keys |= keys_by_run[run_id]
    assert_same_rows(
        history.load_named_tables(spark, data_dir, table_names=table_names), expected
    )
    column_types = dict(spark.table(table_names[0]).dtypes)
    assert column_types["date"] == column_types["inserted_at"] == "timestamp_ntz"
    assert all(
        column_types[key] == "string" for key in seen_keys - {"", *RESERVED_COLUMNS}
    )


def compute_expected_repaired_rows(data_dir: str, output_dir: Path) -> list[tuple]:
    crawl = crawl_of(data_dir)
    valid_pages = {
        (page.run_id, page.url): page for page in crawl.app_pages if not page.reason
    }
    repairable_visits = [
        visit
        for visit in crawl.visits
        if visit.page and visit.page.reason and visit[1::2] in valid_pages
    ]
    repaired_visits = [
        visit._replace(page=valid_pages[visit.run_id, visit.link])
        for visit in repairable_visits
    ]
    link_counts = Counter(
        (visit.batch_id, visit.page.app_name) for visit in repaired_visits
    )
    repaired_batches = {v.batch_id for v in repaired_visits}
    counts_sql = f"""
        SELECT batch_id, app_name, coalesce(downloads, 0), coalesce(ratings, 0), released, installs,
            ratings > 0 OR stamp IS NOT NULL
        FROM (
            SELECT batch_id, app_name, count(*) AS downloads, max(release_date) AS released,
                max(latest_installs) AS installs, max(inserted_at) AS stamp
            FROM ({SQL.statement("download_history")}) GROUP BY ALL
        ) NATURAL FULL JOIN (
            SELECT batch_id, app_name, count(*) AS ratings FROM ({SQL.statement("rating_history")}) GROUP BY ALL
        )"""
    assert repaired_visits
    return [
        (
            *row[:4],
            link_counts[row[:2]],
            *row[4:6],
            (REPAIRED if row[0] in repaired_batches else LOADED) if row[6] else None,
        )
        for row in query(
            write_tables(
                output_dir, **build_fragment_tables(crawl.accepted + repaired_visits)
            ),
            counts_sql,
        )
    ]


def test_repair_resumes_after_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, folder
):
    with stopped_before_publishing("rating_history/snapshot"):
        history.repair_history(spark, awkward_dir, folder.path, repair_time=REPAIRED)
    assert Warehouse(folder).ratings.read().select(
        "inserted_at"
    ).distinct().collect() == [(LOADED,)]

    expected = compute_expected_repaired_rows(awkward_dir, tmp_path / "by_hand")
    assert_same_rows(
        history.repair_history(spark, awkward_dir, folder.path, repair_time=REPAIRED),
        expected,
    )
    files_before = list_parquet_files(folder)
    assert_same_rows(
        history.repair_history(
            spark, awkward_dir, folder.path, repair_time=datetime.max
        ),
        expected,
    )
    assert list_parquet_files(folder) == files_before


def test_interrupted_expiry_resumes_without_losing_or_duplicating_rows(
    spark, awkward_dir, folder
):
    with stopped_before_publishing("rating_history/snapshot"):
        history.expire_history(spark, awkward_dir, folder.path)
    ratings = Warehouse(folder).ratings
    archive = Table(folder / "rating_archive")
    assert_matches_sql(ratings.read(), awkward_dir, SQL.statement("rating_history"))
    assert archive.read().count() > 0
    assert [
        name for name in Warehouse(folder).downloads.folder.names() if "=" in name
    ] == ["snapshot=00000001"]

    report_df = history.expire_history(spark, awkward_dir, folder.path)
    assert_matches_sql(report_df, awkward_dir, SQL.statement("expire_history"))
    all_ratings_df = ratings.read().unionByName(archive.read().drop(SOURCE_PART_COLUMN))
    assert_matches_sql(all_ratings_df, awkward_dir, SQL.statement("rating_history"))
    assert set(ratings.superseded()) < set(
        ratings.folder.names()
    ), "what an earlier run wrote is never removed"

    files_before = list_parquet_files(folder)
    history.expire_history(spark, awkward_dir, folder.path)
    assert list_parquet_files(folder) == files_before
