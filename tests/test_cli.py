"""CLI tests that run in the shared test Spark session."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from listing_ledger import cli
from listing_ledger.history.load import Warehouse
from listing_ledger.plans.catalog import JOBS
from tests.support.listing import PAGE, write_one_page_crawl
from tests.support.tables import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def create_inbox(tmp_path: Path, data_dir: str, table: str) -> str:
    (tmp_path / "inbox" / table).mkdir(parents=True)
    shutil.copy(f"{data_dir}/{table}.parquet", tmp_path / "inbox" / table)
    return str(tmp_path / "inbox")


def test_list_describes_every_job(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_load_and_compact(tmp_path, folder, capsys):
    path_args = [
        "--data-dir",
        write_one_page_crawl(tmp_path),
        "--output-dir",
        folder.path,
    ]
    (tmp_path / "sheet.csv").write_text(
        "batch_id,run_id,url,scrape\n5,1,https://store.example/d?id=Acme,enable\n"
    )
    options = [
        "--sheet",
        str(tmp_path / "sheet.csv"),
        "--load-time",
        "2024-05-06",
        "--tidy",
    ]
    assert cli.main(["load", *path_args, *options]) == 0
    assert "loaded" in capsys.readouterr().out
    assert cli.main(["compact", f"{folder.path}/download_history"]) == 0
    downloads_df = (
        Warehouse(folder)
        .downloads.read()
        .select("batch_id", "app_category", "inserted_at", "entry_year")
    )
    assert_same_rows(downloads_df, [(5, "Tools", datetime(2024, 5, 6), 2020)] * 2)


def test_load_sheet_without_ids_using_custom_selector(tmp_path, folder):
    (tmp_path / "sheet.csv").write_text(
        "url,scrape\n" + "https://store.example/d?id=Acme,enable\n" * 2
    )
    crawl_dir = write_one_page_crawl(
        tmp_path, PAGE.replace('class="app-changelog"', 'id="log"')
    )
    options = [
        "--sheet",
        str(tmp_path / "sheet.csv"),
        "--run-id",
        "1",
        "--selector",
        "changelog=#log",
    ]
    assert (
        cli.main(
            ["load", "--data-dir", crawl_dir, "--output-dir", folder.path, *options]
        )
        == 0
    )
    assert_same_rows(
        Warehouse(folder).downloads.read().groupBy("batch_id").count().select("count"),
        [(2,), (2,)],
    )


def test_load_rejects_unknown_selector_key(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "load",
                "--data-dir",
                "in",
                "--output-dir",
                "out",
                "--selector",
                "footer=div",
            ]
        )
    assert "PART is one of app_link" in capsys.readouterr().err


def test_load_fails_when_sheet_has_no_enabled_rows(tmp_path, folder, capsys):
    assert (
        cli.main(
            [
                "load",
                "--data-dir",
                write_one_page_crawl(tmp_path, flag="off"),
                "--output-dir",
                folder.path,
            ]
        )
        == 1
    )
    assert "no row of the control sheet is enabled" in capsys.readouterr().err


def test_run_writes_result_in_requested_format(spark, tmp_path, folder):
    output_args = ["--result", folder.path, "--format", "json"]
    cli.main(
        [
            "run",
            "extract_star_votes",
            "--data-dir",
            write_one_page_crawl(tmp_path),
            *output_args,
        ]
    )
    assert_same_rows(spark.read.json(folder.path), [(2, "star_2", "1,204")])


def test_ingest(tmp_path, folder):
    crawl_dir = write_one_page_crawl(tmp_path)
    inbox = create_inbox(tmp_path, crawl_dir, "watchlist")
    cli.main(
        [
            "ingest",
            "--data-dir",
            crawl_dir,
            "--inbox",
            inbox,
            "--output-dir",
            folder.path,
        ]
    )
    assert Warehouse(folder).ratings.read().count() == 2


def test_stream(tmp_path, folder, capsys):
    inbox = create_inbox(tmp_path, write_one_page_crawl(tmp_path), "app_pages")
    cli.main(["stream", "fetch-health", "--inbox", inbox, "--output-dir", folder.path])
    assert "2024-01-01 00:00:00" in capsys.readouterr().out
