"""Tests that maintained tables are independent of load order and that compaction preserves all rows."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import year

from listing_ledger.operators.changelog import with_date
from listing_ledger.operators.ratings import extract_rated_points
from listing_ledger.plans import upkeep
from listing_ledger.plans.catalog import JOBS
from listing_ledger.plans.sql import SqlLibrary
from listing_ledger.sources.crawl import SCHEMAS, read_table
from listing_ledger.sources.tables import Table
from listing_ledger.upkeep import attributes, cleaning, current
from listing_ledger.upkeep.backfill import split_by_month
from tests.support.tables import assert_matches_sql, assert_same_rows, write_tables

SQL = SqlLibrary()


def make_late_and_duplicate_loads(loads: dict) -> list:
    oldest, second, *remaining = loads.values()
    return [oldest, *remaining, second, oldest]


@pytest.fixture
def entries(spark, awkward_dir):
    return read_table(spark, awkward_dir, "changelog_entries")


def test_changelog_upsert_handles_late_and_duplicate_loads(
    entries, awkward_dir, folder
):
    table = current.open_changelog_table(folder)
    for load_df in make_late_and_duplicate_loads(split_by_month(entries)):
        table.upsert(current.build_changelog_updates(load_df))
    assert_matches_sql(table.current(), awkward_dir, SQL.statement("merge_changelog"))


def test_ratings_upsert_handles_late_and_duplicate_loads(spark, awkward_dir, folder):
    table = current.open_ratings_table(folder)
    for load_df in make_late_and_duplicate_loads(
        split_by_month(
            extract_rated_points(read_table(spark, awkward_dir, "rating_payloads"))
        )
    ):
        table.upsert(load_df)
    ratings_df = table.current().select("app_name", "day", "rating", "fetched_at")
    assert_matches_sql(ratings_df, awkward_dir, SQL.statement("upsert_daily_ratings"))


def test_catalog_upsert_handles_late_and_duplicate_loads(
    spark, entries, awkward_dir, folder
):
    table = current.open_catalog_table(folder)
    updates_df = current.build_catalog_updates(
        entries, read_table(spark, awkward_dir, "watchlist")
    )
    for load_df in make_late_and_duplicate_loads(split_by_month(updates_df, "seen_at")):
        table.upsert(load_df)
    assert_matches_sql(
        table.current(), awkward_dir, SQL.statement("upsert_app_catalog")
    )


def test_attribute_versions_handle_hot_key_with_frequent_value_changes(
    spark, tmp_path, folder
):
    rng = Random(4)

    def make_random_tile_row(visit_id):
        timestamp = datetime(2024, rng.randint(1, 3), 1) + timedelta(
            minutes=rng.randrange(600)
        )
        return (
            visit_id,
            0,
            0,
            rng.choice(["hot"] * 50 + [f"app{visit_id}"]),
            timestamp,
            "Price",
            rng.choice("aaab"),
        )

    data_dir = write_tables(
        tmp_path / "crawl",
        info_tiles=[make_random_tile_row(visit_id) for visit_id in range(200)],
    )
    versions = attributes.AttributeVersions(folder)
    for load_df in make_late_and_duplicate_loads(
        split_by_month(read_table(spark, data_dir, "info_tiles"))
    ):
        versions.apply(load_df)
    assert_matches_sql(versions.read(), data_dir, SQL.statement("attribute_versions"))


def make_price_tile_row(
    visit_id: int,
    day: int,
    app_name: str = "app",
    tooltip: str = "Price",
    text: str = "free",
) -> tuple:
    return visit_id, 0, 0, app_name, datetime(2024, 1, day), tooltip, text


def test_attribute_load_writes_only_changed_periods(spark, folder):
    def load_tiles(*tile_rows):
        versions.apply(spark.createDataFrame(tile_rows, SCHEMAS["info_tiles"]))

    versions = attributes.AttributeVersions(folder)
    load_tiles(
        *(
            make_price_tile_row(n, 1 + n % 3, f"app{n // 3}", text=str(n))
            for n in range(300)
        )
    )
    initial_parts = versions.periods.parts()
    load_tiles(make_price_tile_row(900, 9, "app0"))
    (new_part,) = set(versions.periods.parts()) - set(initial_parts)
    assert set(initial_parts) < set(versions.periods.parts())
    written_df = versions.periods.read(parts=[new_part]).select("tile_value", "is_open")
    assert_same_rows(written_df, [("2", False), ("free", True)])
    assert versions.read().count() == 301


def test_attribute_versions_job_splits_single_month_into_two_loads(
    spark, tmp_path, folder
):
    crawl_dir = write_tables(
        tmp_path / "crawl",
        info_tiles=[make_price_tile_row(1, 1), make_price_tile_row(2, 2, text="$1")],
    )
    assert_matches_sql(
        upkeep.attribute_versions(spark, crawl_dir, folder.path),
        crawl_dir,
        SQL.statement("attribute_versions"),
    )
    observations = attributes.AttributeVersions(folder).observations
    assert [
        observations.read(parts=[part]).count() for part in observations.parts()
    ] == [1, 1]


def test_next_run_appends_late_arriving_visit_for_loaded_month(spark, tmp_path, folder):
    tile_rows = [
        make_price_tile_row(1, 1),
        make_price_tile_row(2, 2, tooltip="Other attributes"),
    ]
    upkeep.append_evolving_attributes(
        spark, write_tables(tmp_path / "early", info_tiles=tile_rows[:1]), folder.path
    )
    late_crawl_dir = write_tables(tmp_path / "late", info_tiles=tile_rows)
    for _ in range(2):
        profile_df = upkeep.append_evolving_attributes(
            spark, late_crawl_dir, folder.path
        )
        assert_same_rows(
            profile_df, [("price", 1, 1, 1), ("other_attributes", 1, 1, 1)]
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("latest_page_snapshots", "page_snapshots"),
        ("quarantine_pages", "page_quarantine"),
        ("quarantine_payloads", "payload_quarantine"),
    ],
)
def test_job_rerun_does_not_duplicate_rows(spark, tmp_path, folder, job, table):
    invalid_rows_by_table = {
        "app_pages": [(1, 1, "u", None, datetime(2024, 1, 1))],
        "rating_payloads": [(1, 0, "app")],
    }
    crawl_dir = write_tables(tmp_path / "crawl", **invalid_rows_by_table)
    for _ in range(2):
        JOBS[job](spark, crawl_dir, folder.path)
    assert Table(folder / table).read().count() == 1


def test_keep_first_visits_is_idempotent(entries):
    deduplicated_df = cleaning.keep_first_visits(entries)
    assert deduplicated_df.columns == entries.columns
    assert_same_rows(
        cleaning.keep_first_visits(deduplicated_df), deduplicated_df.collect()
    )


def test_compaction_preserves_all_rows_and_subsequent_loads(entries, folder):
    table = Table(folder)
    entries_df = with_date(entries)
    table.append(entries_df.repartition(5))
    cleaning.compact_by_year(table)
    files_per_partition = {
        path.name: len(list(path.glob("*.parquet")))
        for path in Path(folder.path).glob("snapshot=*/entry_year=*")
    }
    assert set(files_per_partition.values()) == {1} and {
        "entry_year=2021",
        "entry_year=__HIVE_DEFAULT_PARTITION__",
    } <= set(files_per_partition)

    table.append(entries_df)
    assert_same_rows(
        cleaning.read_years(table, 2021, 2021),
        entries_df.filter(year("date") == 2021).collect() * 2,
    )
    cleaning.compact_by_year(table)
    assert_same_rows(table.read().drop("entry_year"), entries_df.collect() * 2)


def test_compaction_preserves_concurrent_append(spark, folder, monkeypatch):
    def append_load(load_id):
        Table(folder).append(
            spark.sql(f"SELECT {load_id} AS id, TIMESTAMP_NTZ '2021-01-01' AS date"),
            f"load{load_id}",
        )

    table = Table(folder)
    append_load(1)
    original_replace = table.replace
    monkeypatch.setattr(
        table,
        "replace",
        lambda df, **options: append_load(2) or original_replace(df, **options),
    )
    cleaning.compact_by_year(table)
    append_load(2)
    assert_same_rows(table.read().select("id"), [(1,), (2,)])


def test_compaction_raises_on_row_loss_and_leaves_table_unchanged(
    entries, folder, monkeypatch
):
    table = Table(folder)
    expected_rows = table.append(with_date(entries)).collect()
    original_replace = table.replace
    monkeypatch.setattr(
        table, "replace", lambda df, **options: original_replace(df.limit(3), **options)
    )
    with pytest.raises(cleaning.CompactionError):
        cleaning.compact_by_year(table)
    assert_same_rows(table.read(), expected_rows)
