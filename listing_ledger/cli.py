"""Load crawled app-listing pages into download and rating histories, keep them tidy, and report on them."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame

from listing_ledger.functions.dates import parse_timestamp
from listing_ledger.functions.free_form_dates import parse_free_form
from listing_ledger.functions.urls import DEVELOPER_BASE_URL
from listing_ledger.history.options import LoadOptions
from listing_ledger.operators.pages import Layout
from listing_ledger.plans.catalog import JOBS
from listing_ledger.plans.history import scrape_to_history
from listing_ledger.session import build_session
from listing_ledger.sources.folders import Folder
from listing_ledger.sources.sheet import SheetError, read_sheet
from listing_ledger.sources.tables import Table
from listing_ledger.streaming.ingest import BatchIngest, PageExtraction
from listing_ledger.streaming.milestones import LatestMilestones, MilestoneAlerts
from listing_ledger.streaming.monitoring import CrawlSessions, FetchHealth, LinkFetchLag
from listing_ledger.upkeep.cleaning import compact_by_year

_STREAMS = {
    "page-extraction": PageExtraction,
    "milestone-alerts": MilestoneAlerts,
    "latest-milestones": LatestMilestones,
    "fetch-health": FetchHealth,
    "link-fetch-lag": LinkFetchLag,
    "crawl-sessions": CrawlSessions,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    try:
        options.command(options)
    except (SheetError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _list(_: argparse.Namespace) -> None:
    """List the jobs that 'run' knows."""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job over a folder of crawl tables."""
    job = JOBS[options.job]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    output = {"output_dir": options.output_dir} if writes_tables else {}
    _write_or_show(job(build_session(), options.data_dir, **output), options)


def _load(options: argparse.Namespace) -> None:
    """Append the sheet's enabled developers to both histories, and report per batch."""
    spark = build_session()
    sheet = read_sheet(spark, options.sheet, options.run_id) if options.sheet else None
    report = scrape_to_history(
        spark,
        options.data_dir,
        options.output_dir,
        _build_load_options(options),
        sheet,
        options.load_id,
        options.tables,
    )
    _write_or_show(report, options)


def _ingest(options: argparse.Namespace) -> None:
    """Append to both histories for each sheet file that arrives under INBOX/watchlist."""
    spark = build_session()
    job = BatchIngest(
        Folder(spark, options.output_dir),
        options.data_dir,
        _build_load_options(options),
    )
    job.watch(
        Folder(spark, options.inbox), **_build_trigger_options(options)
    ).awaitTermination()


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive under INBOX/<table>."""
    spark = build_session()
    job = _STREAMS[options.job](Folder(spark, options.output_dir))
    job.watch(
        Folder(spark, options.inbox), **_build_trigger_options(options)
    ).awaitTermination()
    _write_or_show(job.read(), options)


def _compact(options: argparse.Namespace) -> None:
    """Rewrite a history table into one folder per year."""
    compact_by_year(Table(Folder(build_session(), options.table)), options.date_column)


def _build_load_options(options: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        load_time=options.load_time,
        base_url=options.base_url,
        layout=Layout(**dict(options.selector)),
        read_date=parse_free_form if options.free_form_dates else parse_timestamp,
        tidy=options.tidy,
        with_change_type=options.with_change_type,
    )


def _selector(argument: str) -> tuple[str, str]:
    part, _, css = argument.partition("=")
    parts = [field.name for field in fields(Layout)]
    if part not in parts or not css:
        raise argparse.ArgumentTypeError(
            f"expected PART=CSS, where PART is one of {', '.join(parts)}"
        )
    return part, css


def _build_trigger_options(options: argparse.Namespace) -> dict[str, str]:
    return {"processingTime": options.every} if options.every else {}


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.result:
        result.write.format(options.format).option("header", True).save(options.result)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument(
        "--data-dir",
        required=True,
        help="folder of the crawl tables, each as <name>.parquet",
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output-dir", required=True, help="folder of the tables to write"
    )

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--result",
        help="new folder for the whole result; otherwise its first rows are shown",
    )
    result.add_argument(
        "--format",
        default="parquet",
        help="Spark data source for --result (default: parquet)",
    )

    loading = argparse.ArgumentParser(add_help=False)
    loading.add_argument(
        "--base-url",
        default=DEVELOPER_BASE_URL,
        help="address of the site's developer pages",
    )
    loading.add_argument(
        "--selector",
        action="append",
        default=[],
        type=_selector,
        metavar="PART=CSS",
        help="where the site has a part",
    )
    loading.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="inserted_at in UTC (default: now)",
    )
    loading.add_argument(
        "--free-form-dates",
        action="store_true",
        help="accept dates in any common spelling",
    )
    loading.add_argument(
        "--tidy", action="store_true", help="strip categories and install labels"
    )
    loading.add_argument(
        "--with-change-type",
        action="store_true",
        help="add the site's label of each entry",
    )

    arrivals = argparse.ArgumentParser(add_help=False)
    arrivals.add_argument(
        "--inbox", required=True, help="folder with one subfolder per arriving table"
    )
    arrivals.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; otherwise catch up",
    )

    parser = argparse.ArgumentParser(prog="listing-ledger", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__[1:], parents=parents, help=action.__doc__
        )
        added.set_defaults(command=action)
        return added

    load = command(_load, tables, output, loading, result)
    load.add_argument(
        "--sheet", help="control sheet as CSV, instead of the watchlist table"
    )
    load.add_argument(
        "--run-id",
        type=int,
        help="run that crawled a --sheet of only url and scrape columns",
    )
    target = load.add_mutually_exclusive_group()
    target.add_argument(
        "--load-id", help="name of this load; running again under it adds no rows"
    )
    target.add_argument(
        "--tables",
        nargs=2,
        metavar=("DOWNLOADS", "RATINGS"),
        help="catalog tables to append to",
    )
    command(_ingest, tables, output, loading, arrivals)
    command(_stream, output, arrivals, result).add_argument("job", choices=_STREAMS)
    compact = command(_compact)
    compact.add_argument("table", help="folder of the table")
    compact.add_argument(
        "--date-column", default="date", help="column whose year names the folders"
    )
    run = command(_run, tables, result)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--output-dir",
        help="folder for the tables that the job writes (default: a scratch folder)",
    )
    command(_list)
    return parser
