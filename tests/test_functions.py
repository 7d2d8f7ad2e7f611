"""Unit tests for column functions using hand-picked inputs."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import array, lit, struct

from listing_ledger.functions import arrays, attributes, changelog, dates, text, urls
from listing_ledger.functions.free_form_dates import parse_free_form, parse_relative
from tests.support.tables import evaluate

JULY_4 = datetime(2020, 7, 4)
STORE = "https://store.example/developer"

TEXT_FUNCTION_CASES = {
    text.strip: {"\xa0\n a b\u3000\x1f": "a b", "\u200b": "\u200b", "": "", None: None},
    text.clean_text: {"\n  ": None, " a ": "a"},
    urls.developer_url: {
        f"{STORE}?id=Acme+Labs \xa0": "https://stats.example/dev/Acme+Labs/",
        f"{STORE}?id=Acme&hl=en": "https://stats.example/dev/Acme&hl/",
        f"{STORE}?id=#top": "https://stats.example/dev//",
        f"{STORE}#top?id=Acme": None,
        f"{STORE}?Acme": None,
        STORE: None,
    },
    urls.developer_slug: {
        "https://stats.example/dev/Acme+Labs%20Inc/": "AcmeLabsInc",
        "x/a%2+0b/": "ab",
    },
    urls.app_name_from_url: {
        "https://s/app/n/com.notes?x=1": "com.notes?x=1",
        "https://s/app/n/": "",
        "n": "n",
    },
    urls.linked_app: {"/app/n/com.notes?from=/top#a/b": "com.notes", "/app/n/": None},
    attributes.tile_key: {
        " No. of  Ratings. ": "no_of__ratings",
        "Übersetzungen": "übersetzungen",
        ".": "",
    },
    attributes.tile_value: {"\n4.5\n\n\n\nstars ": "4.5 \nstars", " \n": ""},
    attributes.vote_count: {
        " 1,204\xa0": 1204,
        "1.2K": 0,
        "-5": 0,
        "1" * 13: 0,
        None: 0,
    },
    changelog.tag_installs: {
        "News\nNow 5+ installs, was 1+ installs.\n9+ installs": "Now 5+ installs, was 1+ installs",
        "a\r\u2028installs": "a\r\u2028installs",
        "5+ Installs": None,
    },
    changelog.tag_version: {
        "New Version 2.1\r\nFixes": "Version 2.1\r",
        "version 2": None,
        None: None,
    },
    changelog.milestone_label: {
        "1,000+ installs": "1,000+ ",
        "installs or installs": " or ",
    },
    changelog.install_level: {
        "Reached 1,000+ installs": 1000,
        "5K+ installs": None,
        "0+ installs": None,
    },
    changelog.extract_category: {
        "Version 1 integrate pay platform": "tegrate pay plat",
        "Version 2 information": "",
        "in\nVersion 1 in A for b for c": " A for b ",
        "Version 2": None,
    },
    changelog.trim_category: {"tegrate pay plat": " pay pl", " Tools ": " Tools "},
    changelog.tidy_category: {
        "1 in\xa0Tools for free": "Tools",
        "éin x for": None,
        "in for": None,
    },
    changelog.listed_category: {
        "1 in A in B for free": "A in B",
        "1 in for free": None,
    },
    changelog.wording: {"Version 2.3.1, 1,000+": "Version # #+"},
    changelog.version_note: {
        "Updated to Version 2.1: Adds sync": " Adds sync",
        "Version 1.0 in Tools for free": "",
    },
    dates.parse_timestamp: {
        **dict.fromkeys(["2020-07-04", "Jul 4, 2020", "JULY 04, 2020"], JULY_4),
        "2020-07-04 10:30:00": datetime(2020, 7, 4, 10, 30),
        **dict.fromkeys(
            [
                "junk",
                "",
                "Feb 30, 2021",
                "2020-07-04\n",
                "2020-7-4",
                "2020-07-04 24:00:00",
                "0000-01-01",
            ]
        ),
    },
    dates.date_form: {
        "May 4, 2020": "short",
        "June 4, 2020": "long",
        "2020-02-30": "unreadable",
        None: "missing",
    },
    parse_free_form: {
        **dict.fromkeys(
            [
                "Jul 4, 2020",
                " 4 July 2020 ",
                "Saturday, the 4th of July, 2020",
                "04-Jul-20",
                "Jul. 4 '20",
                "2020 July 4",
                "7/4/2020",
                "2020.7.4",
                "20200704",
                "2020-07-04T00:00:00Z",
                "12am on July 4 2020",
            ],
            JULY_4,
        ),
        "13.07.2020": datetime(2020, 7, 13),
        "Sept 2020": datetime(2020, 9, 1),
        "1/2/69": datetime(1969, 1, 2),
        "7/4/20 at 3 p.m.": datetime(2020, 7, 4, 15),
        "2020-07-04T01:30:15.25+02:00": datetime(2020, 7, 3, 23, 30, 15, 250_000),
        "Sat, 04 Jul 2020 10:30:00 GMT": datetime(2020, 7, 4, 10, 30),
        **dict.fromkeys(
            [
                "unknown",
                "4.31",
                "Feb 30, 2021",
                "July 4",
                "7/4/2020 25:00",
                "3 days ago",
                "",
                None,
            ]
        ),
    },
}

# Examples from RFC 3986, section 5.4, plus additional edge cases.
URL_RESOLUTION_CASES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../g": "http://a/g",
    "/./g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x#s/./x": "http://a/b/c/g?y/../x#s/./x",
    "HTTPS://B/é//x/../%41?": "https://B/é//%41?",
    " /g\n": "http://a/g",
    "//[::1]:80/g": "http://[::1]:80/g",
    "//[broken/g": None,
}


@pytest.mark.parametrize(
    "function", TEXT_FUNCTION_CASES, ids=lambda function: function.__name__
)
def test_text_function_returns_expected_values(spark, function):
    assert (
        dict(
            zip(
                TEXT_FUNCTION_CASES[function],
                evaluate(spark, function, TEXT_FUNCTION_CASES[function]),
            )
        )
        == TEXT_FUNCTION_CASES[function]
    )


def test_resolve_url(spark):
    resolved = evaluate(
        spark,
        partial(urls.resolve_url, lit("HTTP://a/b/c/d;p?q#f")),
        URL_RESOLUTION_CASES,
    )
    assert dict(zip(URL_RESOLUTION_CASES, resolved)) == URL_RESOLUTION_CASES


def test_resolve_url_requires_absolute_base(spark):
    pairs = [("http://a", "g"), ("a/b", "g"), (None, "http://g/")]
    assert evaluate(spark, urls.resolve_url, pairs, "base string, href string") == [
        "http://a/g",
        None,
        None,
    ]


def test_whitespace_matches_python_isspace():
    assert text.WHITE_SPACE == "".join(filter(str.isspace, map(chr, range(0x110000))))


def test_parses_time_zones_offsets_and_compact_timestamps(spark):
    expected_utc_hours = {
        "Sat, 04 Jul 2020 10:30:00 EST": 15.5,
        "July 4, 2020 3:00 PM PST": 23,
        "4 Jul 2020 10:30 GMT+2": 8.5,
        "4 Jul 2020 10:30\xa0 cest": 8.5,
        "4 Jul 2020 10:30 -0800 (PST)": 18.5,
        "2020-07-04T10:30:00+02": 8.5,
        "2020-07-04T10:30:00.000+05:30": 5,
        "20200704T103000": 10.5,
        "20200704T1030Z": 10.5,
        "20200704T103000-0100": 11.5,
    }
    parsed = evaluate(
        spark,
        parse_free_form,
        [
            *expected_utc_hours,
            "4 Jul 2020 10:30 XYZ",
            "2020-07-04T10:30+25",
            "20200704T256000",
        ],
    )
    assert parsed == [
        *(JULY_4 + timedelta(hours=hours) for hours in expected_utc_hours.values()),
        None,
        None,
        None,
    ]


def test_parses_day_first_dates(spark):
    parsed = evaluate(
        spark, partial(parse_free_form, day_first=True), ["4/7/2020", "7/13/2020"]
    )
    assert parsed == [JULY_4, datetime(2020, 7, 13)]


def test_parses_relative_dates(spark):
    inputs = [
        "Today",
        " yesterday",
        "3 days ago",
        "a week ago",
        "1 month ago",
        "2 years ago",
        "soon",
    ]
    parsed = evaluate(
        spark, lambda value: parse_relative(value, lit(date(2020, 7, 4))), inputs
    )
    assert parsed == [
        *(JULY_4 - timedelta(days) for days in (0, 1, 3, 7, 30, 731)),
        None,
    ]


def test_parses_price_change(spark):
    prices = evaluate(
        spark,
        lambda d: array(*changelog.parse_price_change(d)),
        ["Price changed from $1.99 to free"],
    )
    assert prices == [[Decimal("1.99"), Decimal("0.00")]]


def test_star_pairs_truncate_to_shorter_array_and_keep_last_value_per_key(spark):
    filled = ["yellow.png"]
    unfilled = ["Yellow.png", None]
    blocks = [
        ([" 1 ", "2", None, "unpaired"], [filled * 2, unfilled, filled * 2 + unfilled]),
        (["1"], [filled, filled * 3]),
        ([], [filled]),
    ]
    schema = "votes array<string>, srcs array<array<string>>"
    actual = evaluate(
        spark,
        lambda *block: arrays.last_value_by_key(attributes.star_pairs(*block)),
        blocks,
        schema,
    )
    assert actual == [{"star_2": None, "star_0": "2"}, {"star_1": "1"}, {}]


def test_tag_extraction_runs_in_linear_time_on_long_input(spark):
    line = "Version 1 " + "in a " * 200_000 + "\n5+ installs"
    extractors = (
        changelog.tag_installs,
        changelog.extract_category,
        changelog.tidy_category,
        changelog.listed_category,
    )
    assert evaluate(
        spark, lambda d: array(*(extract(d) for extract in extractors)), [line]
    ) == [["5+ installs", None, None, None]]


def test_date_functions_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    tz_aware_time = dst_gap_time.replace(tzinfo=UTC).astimezone(
        timezone(timedelta(hours=9))
    )

    def apply_date_functions(value):
        timestamp = dates.parse_timestamp(value)
        seconds_since_midnight = dates.seconds_between(
            dates.parse_timestamp(lit("Mar 10, 2024")), timestamp
        )
        return struct(
            timestamp,
            dates.hour_of(timestamp),
            dates.timestamp_literal(tz_aware_time),
            seconds_since_midnight,
        )

    assert evaluate(spark, apply_date_functions, [str(dst_gap_time)]) == [
        (dst_gap_time, datetime(2024, 3, 10, 2), dst_gap_time, 9_000),
    ]
