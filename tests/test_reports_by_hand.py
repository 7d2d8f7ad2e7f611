"""Test each report on small edge-case inputs against manually calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest

from listing_ledger.plans.catalog import JOBS
from tests.support.ahead import run_in_background
from tests.support.tables import assert_same_rows, write_tables

PAGE_ID_COUNTER = count()
RELEASE_DESCRIPTION = "Version 1.0 in Tools for free"
DEVELOPERS = {1: "Acme", 2: "Bolt", 3: "Cask"}
WATCHLIST_ROWS = [
    (batch, 1, f"https://store.example/?id={name}", "enable")
    for batch, name in DEVELOPERS.items()
]


def day(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(offset)


def month(month_number: int) -> date:
    return date(2020, month_number, 1)


def make_noon_timestamp(day_offset: int) -> datetime:
    return datetime(2020, 1, 1, 12) + timedelta(day_offset)


def make_changelog_rows(
    app: str, *entries: tuple[int, str | int], batch: int = 1, seen: int = 1_000
) -> list[tuple]:
    """Build changelog rows for one visit from (day offset, description) or (day offset, install milestone) pairs."""
    page_seq = next(PAGE_ID_COUNTER)
    formatted_entries = [
        (str(day(n)), f"{x:,}+ installs" if isinstance(x, int) else x)
        for n, x in entries
    ]
    return [
        (
            batch,
            page_seq,
            pos,
            app,
            make_noon_timestamp(seen),
            date_text,
            date_text,
            description,
        )
        for pos, (date_text, description) in enumerate(formatted_entries)
    ]


def make_chart_rows(app: str, points: dict[int, float | str]) -> list[tuple]:
    values = ",".join(f"['{day(offset)}',{value}]" for offset, value in points.items())
    return [
        (
            1,
            next(PAGE_ID_COUNTER),
            app,
            make_noon_timestamp(1_000),
            f"[{{values:[{values}]}}]",
        )
    ]


def entry(
    pos: int,
    date_text: str | None = None,
    description: str | None = None,
    entry_type: str | None = None,
) -> tuple:
    return (
        1,
        0,
        pos,
        "a",
        make_noon_timestamp(0),
        date_text,
        date_text,
        description,
        entry_type,
    )


def make_report_case(
    expected: list[tuple], *visits: list[tuple], **tables: list[tuple]
) -> tuple[dict, list[tuple]]:
    return {
        "watchlist": WATCHLIST_ROWS,
        "changelog_entries": sum(visits, []),
        **tables,
    }, expected


REPORT_CASES = {
    "top_movers": make_report_case(
        [
            ("Tools", 1, "fast", 1_000, 300.0),
            *(("Tools", 2 + n, f"tied{n:02}", 110, 10.0) for n in range(9)),
        ],
        make_changelog_rows(
            "fast", (0, RELEASE_DESCRIPTION), (1, 10), (2, 100), (5, 1_000), (9, 1_000)
        ),
        make_changelog_rows("same day", (0, RELEASE_DESCRIPTION), (1, 10), (1, 9_000)),
        make_changelog_rows("no category", (0, "Version 1"), (1, 10), (2, 9_000)),
        *(
            make_changelog_rows(
                f"tied{n:02}", (0, RELEASE_DESCRIPTION), (1, 10), (11, 110)
            )
            for n in range(11)
        ),
    ),
    "days_to_milestone": make_report_case(
        [("Tools", 100, 3, 10.0, 26.0), (None, 100, 1, 5.0, 5.0)],
        *(
            make_changelog_rows(
                f"after {days}", (1, RELEASE_DESCRIPTION), (1 + days, 100), (99, 100)
            )
            for days in (-1, 0, 10, 30)
        ),
        make_changelog_rows("no category", (0, "Version 1"), (5, 100)),
        make_changelog_rows("no release", (5, 100)),
    ),
    "update_cadence": make_report_case(
        [
            ("a", 5, day(0), day(20), 5.0, 4.5, 10, -2),
            ("b", 1, day(3), day(3), None, None, None, 15),
        ],
        make_changelog_rows(
            "a", *((n, "Version 2") for n in (0, 0, 1, 4, 10, 20)), seen=18
        ),
        make_changelog_rows("b", (3, "Version 2"), (4, "version 3"), seen=18),
    ),
    "developer_portfolio": make_report_case(
        [
            ("Acme", 3, 1, 200, "a", day(0), day(5)),
            ("Bolt", 1, 1, 10, "moved", day(2), day(2)),
        ],
        make_changelog_rows("a", (0, RELEASE_DESCRIPTION), (1, 100), (2, 50)),
        make_changelog_rows("b", (5, RELEASE_DESCRIPTION), (6, 100)),
        make_changelog_rows("c", (1, "Removed")),
        make_changelog_rows("moved", (2, RELEASE_DESCRIPTION), (3, 10), seen=10),
        make_changelog_rows("moved", (4, "Removed"), batch=2, seen=11),
        make_changelog_rows("unlisted", (0, RELEASE_DESCRIPTION), batch=9),
    ),
    "category_concentration": make_report_case(
        [("Tools", 3, 800, "Acme", 0.375, 0.34375)],
        *(
            make_changelog_rows(f"{b}{n}", (0, RELEASE_DESCRIPTION), (1, n), batch=b)
            for b, n in [(1, 100), (1, 200), (2, 300), (3, 200), (9, 700)]
        ),
        make_changelog_rows("no milestone", (0, "Version 1 in Games for free")),
    ),
    "monthly_install_base": make_report_case(
        [
            *(
                ("Tools", month(n), 1, *metrics)
                for n, *metrics in [
                    (1, 100, 100),
                    (2, 100, 0),
                    (3, 100, 0),
                    (4, 500, 400),
                ]
            ),
            *((None, month(n), 1, 10, delta) for n, delta in [(3, 10), (4, 0)]),
        ],
        make_changelog_rows(
            "a", (0, RELEASE_DESCRIPTION), (30, 100), (31, 10), (91, 500)
        ),
        make_changelog_rows("b", (60, 10)),
    ),
    "milestone_survival": make_report_case(
        [("Tools", 10, 4, 1, 0.75), ("Tools", 20, 2, 1, 0.375)],
        make_changelog_rows("reaches", (0, RELEASE_DESCRIPTION), (10, 10_000)),
        make_changelog_rows("skips", (0, RELEASE_DESCRIPTION), (20, 50_000)),
        make_changelog_rows(
            "before its release", (5, RELEASE_DESCRIPTION), (4, 10_000)
        ),
        *(
            make_changelog_rows(
                f"censored {seen}", (0, RELEASE_DESCRIPTION), (1, 5_000), seen=seen
            )
            for seen in (9, 10, 30)
        ),
    ),
    "price_periods": make_report_case(
        [
            ("a", day(0), day(10), Decimal(0), Decimal(1), 2),
            ("a", day(10), None, Decimal(1), Decimal(0), 1),
        ],
        make_changelog_rows(
            "a",
            (0, "Price changed from free to $8.00"),
            (0, 10),
            (9, 50),
            (10, 100),
            (11, 50),
            seen=20,
        ),
        make_changelog_rows(
            "a", *((0, f"Price changed from free to ${n}.00") for n in (1, 9))
        ),
        make_changelog_rows("a", (10, "Price changed from $1.00 to free")),
    ),
    "update_waves": make_report_case(
        [("Acme", day(0), day(14), 3, 2), ("Acme", day(31), day(31), 2, 2)],
        make_changelog_rows("a", *((n, "Version 2") for n in (0, 0, 14, 22, 23, 31))),
        make_changelog_rows("b", *((n, "Version 2") for n in (7, 31))),
        make_changelog_rows("c", (22, "Version 2"), batch=2),
    ),
    "rating_at_milestone": make_report_case(
        [
            ("a", 10, day(4), None, None),
            ("a", 50, day(5), day(5), 4.0),
            ("a", 100, day(9), day(5), 4.0),
            ("a", 500, day(900), day(10), 3.0),
        ],
        make_changelog_rows("a", (4, 10), (6, 10), (5, 50), (9, 100), (900, 500)),
        rating_payloads=make_chart_rows("a", {5: 4, 10: 3}),
    ),
    "update_rating_impact": make_report_case(
        [("a", day(100), 2, 2, 3.0, 4.5, 1.5)],
        make_changelog_rows("a", (69, "Version 1"), (100, "Version 2")),
        rating_payloads=make_chart_rows(
            "a", {69: 1, 70: 2, 99: 4, 100: 5, 129: 4, 130: 1}
        ),
    ),
    "monthly_rating_panel": make_report_case(
        [
            ("a", month(1), 2, 3.5, 3.0),
            ("a", month(2), 0, None, 3.0),
            ("a", month(3), 1, 5.0, 5.0),
        ],
        rating_payloads=make_chart_rows("a", {0: 4, 30: 3, 40: 0, 60: 5}),
    ),
    "rating_drop_alerts": make_report_case(
        [("a", day(60), 4.1, 4.6, day(0), 0.5), ("b", day(3), 4.0, 5.0, day(1), 1.0)],
        rating_payloads=make_chart_rows("a", {0: 4.6, 60: 4.1, 61: 4})
        + make_chart_rows("b", {0: 5, 1: 5, 2: 4.51, 3: 4}),
    ),
    "category_rating_rank": make_report_case(
        [
            (app, "Tools", *metrics)
            for app, *metrics in [
                ("a", 4.5, 1, 0.5),
                ("b", 4.5, 1, 0.5),
                ("c", 4.0, 3, 0.25),
            ]
        ]
        + [("d", "Tools", 3.0, 4, 0.0)],
        *(make_changelog_rows(app, (0, RELEASE_DESCRIPTION)) for app in "abcde"),
        rating_payloads=make_chart_rows("a", {1: 4.5})
        + make_chart_rows("b", {0: 1, 1: 4.5})
        + make_chart_rows("c", {1: 4})
        + make_chart_rows("d", {1: 3}),
    ),
    "chart_annotations": make_report_case(
        [
            ("a", day(1), "n1", None, None, None),
            *(("a", day(n), f"n{n}", day(5), "Version 2", n - 5) for n in (5, 8)),
        ],
        make_changelog_rows("a", (3, "Version 1"), (5, "Version 2"), (9, "Version 3")),
        rating_payloads=make_chart_rows(
            "a", {n: f"4,{{annotationText:'n{n}'}}" for n in (1, 5, 8)}
        )
        * 2,
    ),
    "attribute_drift": make_report_case(
        [
            *(
                (2, key, visits, visits / 2, None, None)
                for key, visits in [("size", 1), ("price", 2), ("ads", 0)]
            ),
            (1, "size", 0, 0.0, 0.5, "gone"),
            (1, "price", 1, 1.0, 1.0, None),
            (1, "ads", 1, 1.0, 0.0, "new"),
        ],
        crawl_runs=[
            (1, make_noon_timestamp(9)),
            (2, make_noon_timestamp(0)),
            (3, make_noon_timestamp(5)),
        ],
        watchlist=[(1, 2), (2, 1), (3, 7)],
        info_tiles=[
            (batch, page_seq, pos, "a", make_noon_timestamp(0), tooltip, "x")
            for pos, (batch, page_seq, tooltip) in enumerate(
                [
                    (1, 0, "Size"),
                    (1, 0, "Price"),
                    (1, 1, "price."),
                    (2, 0, "Price"),
                    (2, 0, "Ads"),
                    (3, 0, "No run"),
                ]
            )
        ],
    ),
    "changelog_profile": make_report_case(
        [
            (month(1), "short", 2, 0.5, 1, 0, 2),
            (month(1), "long", 1, 0.25, 1, 1, None),
            (month(1), "unreadable", 1, 0.25, 1, 0, 1),
        ],
        [entry(0, "May 4, 2020", "🙂é")] * 2
        + [entry(1, "July 4, 2020"), entry(2, "Feb 30, 2021", "x")],
    ),
    "incomplete_visits": make_report_case(
        [(1, 0, "A", 2, 1, 0, True), (1, 2, "c", 0, 0, 0, False)],
        [entry(0), entry(0), entry(64), (1, 1, 0, "complete", make_noon_timestamp(0))],
        info_tiles=[
            (1, 0, 0, "A", make_noon_timestamp(0), "", ""),
            (1, 1, 0, "complete", make_noon_timestamp(0), "", ""),
        ],
        star_cells=[(1, 1, 0, "complete", make_noon_timestamp(0), [], [])],
        rating_payloads=[
            (1, 0, "a", make_noon_timestamp(0), "junk"),
            (1, 1, "complete", make_noon_timestamp(0), ""),
            (1, 2, "c", make_noon_timestamp(0), None),
        ],
    ),
    "tag_type_agreement": make_report_case(
        [("Update", "update", 2, 2 / 3, 2 / 3), ("Update", "both", 1, 1 / 3, 1.0)]
        + [(None, "update", 1, 1 / 3, 1 / 3), (None, "none", 2, 2 / 3, 1.0)],
        [entry(pos, None, "Version 2", "Update") for pos in (0, 0, 1)],
        [entry(2, None, "Versions reinstalls", "Update"), entry(3, None, "Version")],
        [entry(4, None, "Installs"), entry(5)],
    ),
    "milestone_regressions": make_report_case(
        [("a", day(3), 50, 100, day(1))],
        make_changelog_rows(
            "a", (1, 100), (1, 10), (2, 100), (3, 50), (3, 50), (3, 500)
        ),
    ),
    "recrawl_priority": make_report_case(
        [("Acme", 2, 73, 0.4)],
        make_changelog_rows(
            "a", *((n, "Removed") for n in (35, 36, 400, 400, 401)), seen=400
        ),
        make_changelog_rows("b", (470, "Removed"), seen=473),
    ),
    "frequent_wordings": make_report_case(
        [("Version #", 987, True), ("#+ installs", 5, True), ("Now $#", 5, False)],
        make_changelog_rows(
            "a",
            *((0, f"Version 1.{n}") for n in range(987)),
            *[(0, 1_000), (0, "Now $1.99")] * 5,
            *[(0, "rare")] * 3,
        ),
        [entry(pos) for pos in range(500)],
    ),
}


@pytest.fixture(scope="module")
def compare(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by_hand")

    def check_report(name):
        tables, expected = REPORT_CASES[name]
        assert_same_rows(
            JOBS[name](spark, write_tables(base_dir / name, **tables)), expected
        )

    yield from run_in_background(check_report, REPORT_CASES)


@pytest.mark.parametrize("name", REPORT_CASES)
def test_report(compare, name):
    compare(name)
