"""Generate a small synthetic crawl in which nearly every row is an edge case.

Values are sampled from short lists to produce many combinations of ties, duplicates, nulls and malformed HTML.
"""

import json
from datetime import date, datetime, timedelta
from html import escape
from random import Random

APPS = ["hot"] * 6 + [
    "",
    "a",
    "A",
    "b",
    "c",
    "d",
    "e",
    "f",
    "g",
    "h",
    "é",
    "b?x=1",
    "\uff5a",
    "\U0001d4b5",
]
INVALID_DATES = [
    None,
    "yesterday",
    "Feb 30, 2021",
    "2021-13-01",
    "2021-1-5",
    "2021-01-05T10:00:00",
    "Sept 1, 2021",
]
DESCRIPTIONS = [
    None,
    "",
    "Version 1.0 in Tools for free",
    "Version 1.0 in Tools for free",
    "Version 1.0 in Cafés & Dining for $1.99",
    "New: Version 1 in arcade for kids for free",
    "Version 1 integrate pay platform",
    "Version 2 information",
    "in\nVersion 3 in\u2028Tools for all\nfor you",
    "Version 2.1\r\nSmaller installs, 7+ installs",
    "version 4",
    "10+ installs",
    "50+ installs",
    "1,000+ installs",
    "10,000+ installs",
    "Reached 500,000+ installs today",
    "Good news\nNow 100+ installs, was 50+ installs.",
    "5K+ installs",
    "0+ installs",
    "100+ Installs",
    "Price changed from free to $1.99",
    "Price changed from $12345678.00 to free",
    "Price changed from $1.9 to free",
    "Price changed from free to $2.00\n",
]
TOOLTIPS = [
    "Downloads",
    " downloads\xa0",
    "App size",
    " App Size. ",
    "PRICE",
    "",
    "Date",
    "tile date",
    "Star 1",
    "Ü/`x`",
]
TILE_TEXTS = [
    "",
    " \n",
    "\n1,000+\n\n\ndownloads\n",
    "50+",
    "0+",
    "4.5\n\n\n\nstars\u2003",
    "free",
    "free",
]
VOTES = [" 1,204 ", "7", "\n90\xa0", "1 000", "n/a", "1.2K", "", "1234567890123"]
EDGE_CASE_ITEMS = [
    "null",
    "undefined",
    "true",
    "false",
    "0",
    "[1,]",
    "''",
    "{annotationText:null}",
    "{annotationText:5}",
]
NOTES = [
    "{annotationText:'Update'}",
    "{'annotationText':\"it's [a,] undefined\",}",
    "{annotationText:''}",
]
INVALID_ITEMS = ["'4.5'", "'junk'", "{marker:1}"]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "[]",
    "[{values:[]}]",
    "[{values:[[]]}]",
    "{values:[['2024-01-01',4]]}",
    "[{values:[['2024-01-01',4]]}] extra",
    "[{values:[['2024-01-01',4],",
    "[{values:[[4,'2024-01-01']]}]",
    "[{values:[null,['2021-03-03',2.5],7]}]",
    "[{values:[['2024-01-01',NaN]]}]",
    "[{values:[[,]]}]",
]
STORE_QUERIES = [
    "?id=D+0",
    "?id=D+0 ",
    "?id=D%201",
    "?id=D2#top",
    "?id=Dä3\xa0",
    "?id=D4",
    "?id=D5",
    "?id=D6",
    "?id=D7",
]
BAD_STORE_QUERIES = ["", "?id", "#x?id=D2", "?id=D2&hl=en", "?id="]
DEVELOPERS = ["D+0", "D%201", "D2", "Dä3", "D4", "D5", "D6", "D7"]
SITE = "https://stats.example"


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    runs = [
        (run_id, datetime(2024, month, 27))
        for run_id, month in ((1, 4), (3, 5), (2, 6), (4, 7))
    ]
    tables = {"crawl_runs": [*runs[:3], (9, datetime(2024, 12, 1))], "watchlist": []}
    for run_id, started_at in runs:
        for row_index in range(12):
            query_string = rng.choice(STORE_QUERIES * 4 + BAD_STORE_QUERIES)
            url = rng.choice(
                [f"https://store.example/developer{query_string}"] * 20 + [None]
            )
            flag = rng.choice(["enable"] * 20 + ["Enable", "enable ", "", None])
            remark = rng.choice([None, "", ' a, "b"\n\\c '])
            tables["watchlist"].append(
                (100 * run_id + row_index, run_id, url, flag, remark)
            )
            _add_fragments(tables, rng, 100 * run_id + row_index + 1, started_at)
        _add_pages(tables, rng, run_id, started_at)
    tables["pages"] = [
        (
            1,
            "HTTP://a.example/x/y?q#f",
            "<NAV><p><a href='../é?a=1&amp;b=2'>1<a>2</a><a href=#top>3</a></nav><a href=/n>",
        ),
        (
            2,
            None,
            "<nav><nav><a href='http://b.example/'>1</a></nav><!-- <a href=/c> --></nav>",
        ),
        (
            3,
            "https://a.example",
            "<nav><a href='p'>1</a><a href='//[bad/'>2</a><a href='p'>3</a></nav>",
        ),
        (4, "https://a.example/", None),
    ]
    return tables


def _random_timestamp(rng: Random, started_at: datetime) -> datetime:
    seconds = rng.choice(
        [
            0,
            0,
            100,
            300,
            600,
            600.000001,
            6 * 3_600,
            6 * 3_600 + 100,
            86_400,
            5 * 86_400,
        ]
    )
    return started_at + timedelta(seconds=seconds)


def _random_date_text(rng: Random, day: date) -> str:
    formatted_dates = [
        f"{day}",
        f"{day} 10:30:00",
        f"{day:%b} {day.day}, {day.year}",
        f"{day:%B %d, %Y}".upper(),
    ]
    return rng.choice(formatted_dates)


def _random_entries(rng: Random) -> list[tuple]:
    def make_entry() -> tuple:
        description = rng.choice(DESCRIPTIONS)
        offsets = (
            [0, 0, 1]
            if " in " in (description or "")
            else [0, 7, 8, 15, 30, 31, 60, 61, 400, 1_000, 1_250]
        )
        day = date(2020, 12, 31) + timedelta(rng.choice(offsets))
        date_text = (
            rng.choice(INVALID_DATES)
            if rng.random() < 0.06
            else _random_date_text(rng, day)
        )
        return date_text, description, rng.choice([None, "New", "Update", "Installs"])

    return [make_entry() for _ in range(rng.randrange(7))]


def _random_tiles(rng: Random) -> list[tuple]:
    return [
        (rng.choice(TOOLTIPS), rng.choice(TILE_TEXTS)) for _ in range(rng.randrange(5))
    ]


def _random_star_blocks(rng: Random) -> list[tuple]:
    def make_cell() -> list:
        return ["yellow.png"] * rng.randrange(7) + rng.choice(
            [[]] * 12 + [["Yellow.png"], ["grey.png"], [None]]
        )

    return [
        (
            rng.choices(VOTES, k=rng.randrange(5)),
            [make_cell() for _ in range(rng.randrange(5))],
        )
        for _ in range(rng.randrange(3))
    ]


def _random_payload(rng: Random) -> str | None:
    def make_point() -> str:
        day = date(2020, 12, 1) + timedelta(
            rng.choice([0, 1, 29, 30, 31, 37, 45, 60, 61, 90, 91, 200])
        )
        items = [
            json.dumps(_random_date_text(rng, day)),
            rng.choice(["4.3", "3.8", "3.81", "1", "-2", "45e-1"]),
        ]
        for choices, probability in (
            (NOTES, 0.2),
            (EDGE_CASE_ITEMS, 0.2),
            (INVALID_ITEMS, 0.02),
        ):
            if rng.random() < probability:
                items.insert(rng.choice([0, 1, 2, 2, 2, 3]), rng.choice(choices))
        return "[" + ", ".join(rng.choice([items] * 10 + [items[1:], []])) + "]"

    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_PAYLOADS)
    points = ",".join(make_point() for _ in range(rng.randrange(1, 6)))
    return f"[{{key:'Rating',values:[{points}{rng.choice(['', ' , '])}]}}{rng.choice(['', ',5', ',{values:1}'])}]"


def _add_fragments(
    tables: dict, rng: Random, batch_id: int, started_at: datetime
) -> None:
    for page_seq in rng.sample(range(9), rng.randrange(6)):
        app, fetched_at = rng.choice(APPS), _random_timestamp(rng, started_at)
        entries = [
            (text, rng.choice([text, text, None, "May 1, 2020"]), *rest)
            for text, *rest in _random_entries(rng)
        ]
        blocks = [
            ([rng.choice([vote] * 9 + [None]) for vote in votes], srcs)
            for votes, srcs in _random_star_blocks(rng)
        ]
        for name, fragments in (
            ("changelog_entries", entries),
            ("info_tiles", _random_tiles(rng)),
            ("star_cells", blocks),
        ):
            rows = [
                (batch_id, page_seq, pos, app, fetched_at, *fragment)
                for pos, fragment in enumerate(fragments)
            ]
            tables.setdefault(name, []).extend(
                rows + [row for row in rows if rng.random() < 0.15]
            )
        payload = (batch_id, page_seq, app, fetched_at, _random_payload(rng))
        tables.setdefault("rating_payloads", []).extend(
            [payload] * rng.choice([0, 1, 1, 1, 1, 2])
        )


def _random_app_html(rng: Random) -> str | None:
    def render_span(name: str, text: str | None) -> str:
        element = f"<SPAN class='x app-changelog-{name}'>\xa0{escape(text or '')}<!-- 5+ installs --> </span>"
        return "" if rng.random() < 0.01 else element

    def render_star_block(votes: list, cells: list) -> str:
        images = (
            "".join("<img>" if src is None else f"<img src={src}>" for src in cell)
            for cell in cells
        )
        stars = "".join(
            f'<div class="app-ratings-cell-stars">{cell}</div>' for cell in images
        )
        counts = "".join(
            f'<div class="app-ratings-cell-votes"><b>{vote}</b></div>' for vote in votes
        )
        return f'<div class="table-div">{stars}{counts}</div>'

    tiles = "".join(
        f'<div tooltip="{tooltip}">{text}<script>1</script></div>'
        for tooltip, text in _random_tiles(rng)
    )
    panel = rng.choice(
        ['<div class="infotiles">{}</div>'] * 9
        + ['<div><div class="infotiles">{}</div></div>']
    )
    items = (
        render_span("date", day)
        + render_span("type", kind)
        + render_span("description", text)
        for day, text, kind in _random_entries(rng)
    )
    related_hrefs = (
        f"/app/t/n{rng.randrange(45)}{rng.choice(['', '', '?r=/x', '/'])}"
        for _ in range(rng.randrange(3))
    )
    payloads = (_random_payload(rng) for _ in range(rng.choice([1, 1, 1, 1, 2])))
    parts = [
        '<html><script>var row = "<ul class=app-changelog><li>";</script><body><p>About',
        f'<div id="main_content">{panel.format(tiles)}</div>',
        '<ul class="app-changelog">'
        + "".join(f"<li>{item}{rng.choice(['', '</li>'])}" for item in items)
        + "</ul>",
        '<div id="ratinghistory">'
        + "".join(render_star_block(*cells) for cells in _random_star_blocks(rng))
        + "</div>",
        "".join(
            f'<a class="related-app-link" href="{href}">x</a>' for href in related_hrefs
        ),
        "<!-- <script>var ratingHistoryData = [];</script> -->",
        "".join(
            f"<script>\nvar ratingHistoryData = {payload};</script>"
            for payload in payloads
            if payload is not None
        ),
        "</body></html>",
    ]
    return rng.choice(["".join(parts)] * 20 + ["".join(parts[:3]), "", None])


def _random_developer_html(rng: Random, developer_index: int) -> str | None:
    prefixes = ["/app/t/", "../../app/t/", f"{SITE}/app/t/", "//stats.example/app/t/"]
    names = [
        "n0",
        *(
            f"n{4 * developer_index + rng.randrange(1, 6)}"
            for _ in range(rng.randrange(5))
        ),
    ]
    hrefs = [
        rng.choice(prefixes) + name + rng.choice([""] * 9 + ["?a=1&amp;b=2", "/"])
        for name in names
    ]
    rows = "".join(
        f"<tr><td><A CLASS=dev-page-table-app-link HREF='{href}'>app</a><td>Tools"
        for href in hrefs
    )
    ignored_links = '<a class="dev-page-table-app-link">none</a><a class="dev-page-table-app-link-more" href="/more">more</a>'
    malformed_link = '<a class="dev-page-table-app-link" href="//[bad/n1">bad</a>'
    return rng.choice(
        [f"<table>{rows}</table>{ignored_links}"] * 9
        + [malformed_link, ignored_links, None]
    )


def _add_pages(tables: dict, rng: Random, run_id: int, started_at: datetime) -> None:
    def add_fetch(
        table: str, url: str, final_url: str | None, html: str | None
    ) -> None:
        rows = tables.setdefault(table, [])
        rows.append(
            (
                len(rows),
                run_id,
                url,
                final_url,
                _random_timestamp(rng, started_at),
                html,
            )
        )

    for index, developer in enumerate(DEVELOPERS):
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            add_fetch(
                "developer_pages",
                f"{SITE}/dev/{developer}/",
                "https://other.example/",
                _random_developer_html(rng, index),
            )
    for index in range(34):
        url = f"{SITE}/app/t/n{index}"
        redirects = [f"{SITE}/app/t/n{index + offset}" for offset in (1, 1, 1, 1, -1)]
        for _ in range(
            rng.choice([0, 0, 0, 1] if run_id == 4 else [0, 1, 1, 1, 1, 2, 3])
        ):
            final_url = rng.choice(
                [url, url, None, f"{url}/", f"{SITE}/mature-warning?to=1", *redirects]
            )
            add_fetch("app_pages", url, final_url, _random_app_html(rng))
