"""Test history loads against hand-computed cases, including reruns and recovery from interruptions."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from listing_ledger.functions.free_form_dates import parse_free_form
from listing_ledger.history.load import Warehouse
from listing_ledger.history.options import LoadOptions
from listing_ledger.history.rows import (
    DERIVED_COLUMNS,
    ENTRY_COLUMNS,
    select_headline_columns,
)
from listing_ledger.operators.changelog import app_summary, with_date
from listing_ledger.operators.pages import Layout, validate_pages
from listing_ledger.plans import history
from listing_ledger.plans.sql import SqlLibrary
from listing_ledger.sources.sheet import SheetError
from tests.support.listing import PAGE, write_one_page_crawl
from tests.support.stopping import stopped_before_publishing
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    query,
    write_tables,
)

# Each case pairs input entries, as (month of 2020, description) in page order, with the expected summary:
# (release month, category, previous month, previous installs, latest month, latest installs).
SUMMARY_CASES = {
    "usual": (
        [
            (5, "1,000+ installs"),
            (4, "Version 2"),
            (3, "500+ installs"),
            (2, "1+ installs"),
            (1, "Version in T for"),
        ],
        (1, " T ", 3, "500+ ", 5, "1,000+ "),
    ),
    "one milestone": (
        [(2, "10+ installs"), (1, "Version 1.0")],
        (1, None, 2, "10+ ", 2, "10+ "),
    ),
    "no milestone": (
        [(1, "Version 1 integrate pay platform"), (2, None)],
        (1, " pay pl", None, None, None, None),
    ),
    "no release": ([(2, "10+ installs")], None),
    "tied dates": (
        [
            (2, "9+ installs"),
            (2, "5+ installs"),
            (2, "1+ installs"),
            (1, "Version in B for"),
            (1, "Version in A for"),
        ],
        (1, " B ", 2, "5+ ", 2, "1+ "),
    ),
    "one undated": (
        [
            (None, "99+ installs"),
            (3, "50+ installs"),
            (2, "10+ installs"),
            (1, "Version 1"),
        ],
        (1, None, 3, "50+ ", 3, "50+ "),
    ),
    "two undated": (
        [
            (None, "99+ installs"),
            (None, "98+ installs"),
            (2, "10+ installs"),
            (1, "Version 1"),
        ],
        (1, None, None, None, None, None),
    ),
    "undated release": (
        [(None, "Version in A for"), (1, "Version 2 information")],
        (1, "", None, None, None, None),
    ),
}

MARKUP_EDIT_CASES = {
    ("app-changelog-description", "other"): "changelog_span",
    ('src="grey.png"', ""): "star_src",
    ("var rating", "let rating"): "no_payload",
    ("4.5]]", "4.5]\n]"): "no_payload",
    ("'2020-01-01'", "'a;b'"): "bad_payload",
    ("<script>", "<script>var ratingHistoryData = [;</script><script>"): "bad_payload",
    ("<script>", "<script>var ratingHistoryData = null;</script><script>"): None,
    ("Feb 1, 2020", "junk"): "bad_date",
    ("Feb 1, 2020", " "): None,
    ("app-changelog-type", "other"): None,
    ('<ul class="app-changelog">', "<ul>"): None,
}


def test_app_summary(spark):
    rows = [
        (1, 0, pos, app, month and f"2020-{month:02}-01", description)
        for app, (entries, _) in SUMMARY_CASES.items()
        for pos, (month, description) in enumerate(entries)
    ]
    schema = "batch_id int, page_seq int, pos int, app_name string, date_text string, description string"
    summary_df = app_summary(with_date(spark.createDataFrame(rows, schema))).select(
        "app_name",
        F.month("release_date"),
        "app_category",
        F.month("previous_date"),
        "previous_installs",
        F.month("latest_date"),
        "latest_installs",
    )
    assert_same_rows(
        summary_df,
        [(app, *expected) for app, (_, expected) in SUMMARY_CASES.items() if expected],
    )


def test_page_rejection_reasons(spark):
    pages_df = spark.createDataFrame(
        [(*edit, PAGE.replace(*edit)) for edit in MARKUP_EDIT_CASES],
        "old string, new string, html string",
    )
    assert {
        (row.old, row.new): row.reason for row in validate_pages(pages_df).collect()
    } == MARKUP_EDIT_CASES


def test_page_with_invalid_utf8_passes_validation(spark):
    pages_df = spark.createDataFrame(
        [(b"\xff\xfe" + PAGE.encode(),)], "html binary"
    ).select(col("html").cast("string"))
    assert validate_pages(pages_df).first().reason is None


def test_attributes_become_columns_and_duplicate_links_duplicate_rows(
    spark, tmp_path, folder, monkeypatch, real_clock
):
    monkeypatch.setattr("listing_ledger.history.options.current_time", real_clock)
    report_df = history.scrape_to_history(
        spark, write_one_page_crawl(tmp_path, links=2), folder.path
    )
    assert_same_rows(report_df, [(1, 1, "loaded", 2, 0, 0, 2, 4, 4)])

    downloads_df = Warehouse(folder).downloads.read()
    ratings_df = Warehouse(folder).ratings.read()
    attributes = {
        "app_size": "4 MB",
        "star_2": "1,204",
        "tile_": "?",
        "tile_date": "today",
        "tile_fetch_id": "7",
    }
    assert downloads_df.columns == [*ENTRY_COLUMNS, *attributes, *DERIVED_COLUMNS]
    assert_same_rows(
        downloads_df.select("app_name", *attributes),
        [("com.notes", *attributes.values())] * 4,
    )

    (inserted_at,) = {
        row.inserted_at for df in (downloads_df, ratings_df) for row in df.collect()
    }
    assert (
        abs(datetime.now(UTC) - inserted_at.replace(tzinfo=UTC)).total_seconds() < 600
    )


def test_high_cardinality_attributes_get_one_column_per_key(spark, tmp_path, folder):
    tooltips = [*(f"Key {i}" for i in range(1_200)), "Other attributes"]
    tiles = [
        (1, 0, pos, "app", datetime(2024, 1, 1), tooltip, tooltip)
        for pos, tooltip in enumerate(tooltips)
    ]
    crawl_dir = write_tables(
        tmp_path / "crawl", info_tiles=tiles, changelog_entries=[tiles[0][:5]]
    )
    history.download_history(spark, crawl_dir, folder.path)
    (row,) = (
        Warehouse(folder)
        .downloads.read()
        .drop(*ENTRY_COLUMNS, *DERIVED_COLUMNS)
        .collect()
    )
    assert row.asDict() == {
        tooltip.lower().replace(" ", "_"): tooltip for tooltip in tooltips
    }


def test_load_options_support_another_site(spark, tmp_path, folder):
    html = PAGE.replace('ul class="app-changelog"', 'ul id="log"').replace(
        "Jan 1, 2020", "1st of January 2020"
    )
    options = LoadOptions(
        layout=Layout(changelog="#log"),
        read_date=parse_free_form,
        tidy=True,
        with_change_type=True,
    )
    history.scrape_to_history(
        spark,
        write_one_page_crawl(tmp_path, html.replace("2020-01-01", "1/31/20")),
        folder.path,
        options,
    )
    downloads_df = (
        Warehouse(folder)
        .downloads.read()
        .select("release_date", "app_category", "latest_installs", "change_type")
    )
    assert_same_rows(
        downloads_df,
        [
            (datetime(2020, 1, 1), "Tools", "100+", change_type)
            for change_type in ("Installs", "New")
        ],
    )
    assert_same_rows(
        Warehouse(folder).ratings.read().select("rating_history_date"),
        [(datetime(2020, 1, 31),)] * 2,
    )


def test_nothing_is_written_if_no_row_is_enabled(spark, tmp_path, folder):
    with pytest.raises(SheetError, match="no row"):
        history.scrape_to_history(
            spark, write_one_page_crawl(tmp_path, flag="Enable"), folder.path
        )
    assert not Path(folder.path).exists()


def test_rerun_with_same_load_id_completes_load_interrupted_between_appends(
    spark, tmp_path, folder
):
    crawl_dir = write_one_page_crawl(tmp_path)
    warehouse = Warehouse(folder)
    with stopped_before_publishing("rating_history"):
        history.scrape_to_history(spark, crawl_dir, folder.path, load_id="monday")
    assert warehouse.downloads.exists() and not warehouse.ratings.exists()

    history.scrape_to_history(spark, crawl_dir, folder.path, load_id="monday")
    assert (warehouse.downloads.read().count(), warehouse.ratings.read().count()) == (
        2,
        2,
    )


def test_second_load_preserves_existing_rows(spark, awkward_dir, folder):
    appended_counts = [
        history.rating_history(spark, awkward_dir, folder.path).count()
        for _ in range(2)
    ]
    assert Warehouse(folder).ratings.read().count() == sum(appended_counts) > 0


def test_resume_appends_only_missing_rows_to_each_table(spark, awkward_dir, folder):
    sql, warehouse = SqlLibrary(), Warehouse(folder)
    with stopped_before_publishing("rating_history"):
        history.resume_interrupted_load(spark, awkward_dir, folder.path)

    report_rows = history.resume_interrupted_load(
        spark, awkward_dir, folder.path
    ).collect()
    assert all(
        row.download_added == 0 and row.rating_added == row.rating_rows
        for row in report_rows
    )
    assert_matches_sql(
        select_headline_columns(warehouse.downloads.read()),
        awkward_dir,
        sql.statement("download_history"),
    )
    assert_matches_sql(
        warehouse.ratings.read(), awkward_dir, sql.statement("rating_history")
    )
    rejects_sql = f"""SELECT batch_id, page_seq, reason, payload FROM ({sql.statement("quarantine_payloads")})
                  JOIN rating_payloads USING (batch_id, page_seq) WHERE reason IS NOT NULL"""
    assert_same_rows(
        warehouse.rejects.read().drop("url", "fetch_id"),
        query(awkward_dir, rejects_sql),
    )

    files_before = set(Path(folder.path).rglob("*"))
    history.resume_interrupted_load(spark, awkward_dir, folder.path)
    assert set(Path(folder.path).rglob("*")) == files_before
