"""Test value recovery, layout groups and the date inventory. The damaged pages are synthetic."""

from collections import Counter
from datetime import datetime

from listing_ledger.plans import quality
from listing_ledger.plans.sql import SqlLibrary
from listing_ledger.quality.recovery import recover_values
from tests.support.by_hand import crawl_of
from tests.support.listing import PAGE
from tests.support.tables import assert_same_rows, query, write_tables

EXPECTED_CONTENT = {
    ("tiles", 0, "app_size", "3 MB"),
    ("tiles", 1, "app_size", "4 MB"),
    ("tiles", 2, "date", "today"),
    ("tiles", 3, "", "?"),
    ("tiles", 4, "fetch_id", "7"),
    ("changelog", 0, "Feb 1, 2020", "100+ installs"),
    ("changelog", 1, "Jan 1, 2020", "Version 1.0 in Tools for free"),
    ("stars", 0, "star_2", "1,204"),
}


def get_salvaged_fields(spark, pages):
    fields_by_page = [set() for _ in pages]
    for row in recover_values(
        spark.createDataFrame(list(enumerate(pages)), "id int, html string")
    ).collect():
        fields_by_page[row.id].add((row.section, row.pos, row.key, row.value))
    return fields_by_page


def test_recovers_only_complete_values_at_any_truncation_point(spark):
    fields_by_page = get_salvaged_fields(
        spark, [PAGE[:length] for length in range(len(PAGE))]
    )
    assert all(
        shorter <= longer for shorter, longer in zip(fields_by_page, fields_by_page[1:])
    )
    assert fields_by_page[0] == set() and fields_by_page[-1] == EXPECTED_CONTENT


def test_truncated_value_is_not_treated_as_complete(spark):
    truncated_html = PAGE[: PAGE.index("204")]
    pages = [
        f"{prefix}{truncated_html}"
        for prefix in ("<!-- </body> -->", "<script>'</html>'</script>", "</body>")
    ]
    pages += [f"{truncated_html}<!-- <b>", f"{truncated_html}<i a='>"]
    assert get_salvaged_fields(spark, pages) == [
        {row for row in EXPECTED_CONTENT if row[0] != "stars"}
    ] * len(pages)
    pages_df = spark.createDataFrame(
        list(enumerate([f"{PAGE}</body>", *pages])), "id int, html string"
    )
    assert_same_rows(
        recover_values(pages_df).select("id", "cut_off").distinct(),
        [(n, n > 0) for n in range(len(pages) + 1)],
    )


def test_leading_svg_does_not_affect_recovery(spark):
    assert get_salvaged_fields(spark, [f"<svg><title/></svg>{PAGE}"]) == [
        EXPECTED_CONTENT
    ]


def test_audit_compares_damaged_pages_with_stored_copy(spark, tmp_path):
    def make_fetch(fetch_id, html, url="u"):
        return fetch_id, 1, url, None, datetime(2024, 1, fetch_id), html

    modified_html = PAGE.replace("3 MB", "8 MB").replace("Feb 1, 2020", "2020-02-01")
    damaged_rows = [
        make_fetch(3, PAGE[: PAGE.index("100+")]),
        make_fetch(4, modified_html),
        make_fetch(5, None),
        make_fetch(6, PAGE, "v"),
    ]
    crawl_dir = write_tables(
        tmp_path,
        app_pages=[make_fetch(1, ""), make_fetch(2, PAGE)],
        damaged_pages=damaged_rows,
    )
    expected = [(3, 5, 8, 5), (4, 8, 8, 7), (5, 0, 8, 0), (6, 8, None, None)]
    assert_same_rows(
        quality.audit_damaged_pages(spark, crawl_dir).drop("run_id", "url"), expected
    )


def test_ambiguous_page_dates_return_both_interpretations(spark, tmp_path):
    expected_by_text = {
        "7/4/20": (datetime(2020, 7, 4), datetime(2020, 4, 7), "ambiguous"),
        "4/4/20": (datetime(2020, 4, 4), None, "absolute"),
        "17.4.2023 1am CET": (datetime(2023, 4, 17), None, "absolute"),
        "3\xa0weeks  ago": (datetime(2024, 1, 1), None, "relative"),
        None: (None, None, "unreadable"),
    }
    rows = [
        (1, 0, pos, "app", datetime(2024, 1, 22, 8), text)
        for pos, text in enumerate(expected_by_text)
    ]
    parsed_df = quality.type_page_dates(
        spark, write_tables(tmp_path, page_dates=rows * 2)
    )
    assert_same_rows(
        (row[4:] for row in parsed_df.collect()),
        [(text, *expected) for text, expected in expected_by_text.items()],
    )


def test_recovery_finds_misplaced_sections_and_skips_malformed_elements(spark):
    nested_html = PAGE.replace(
        '<div class="infotiles">', '<div><div class="infotiles">'
    ).replace('id="ratinghistory">', "></div>")
    malformed_html = PAGE.replace('src="grey.png"', "").replace(
        "app-changelog-description", "other", 1
    )
    valid_fields = {
        row
        for row in EXPECTED_CONTENT
        if row[:2] not in (("stars", 0), ("changelog", 0))
    }
    assert get_salvaged_fields(spark, [nested_html, malformed_html, None]) == [
        EXPECTED_CONTENT,
        valid_fields,
        set(),
    ]


def test_value_without_closing_tag_ends_at_next_value(spark):
    edits = [
        ("</span><span", "<span"),
        ("Installs</span>", "Installs"),
        ("3 MB</div>", "<i>3 MB"),
        ('"grey.png"></div>', '"grey.png">'),
        ("1,204 </div>", "1,204"),
    ]
    assert get_salvaged_fields(spark, [PAGE.replace(*edit) for edit in edits]) == [
        EXPECTED_CONTENT
    ] * len(edits)


def test_recovers_changelogs_from_rejected_pages_only(spark, data_dir):
    expected = [
        (page.fetch_id, page.reason, pos, date_text, description)
        for page in crawl_of(data_dir).app_pages
        for pos, (date_text, _, description) in enumerate(page.entries)
        if page.reason and description
    ]
    recovered_df = quality.recover_broken_markup(spark, data_dir).filter(
        "section = 'changelog'"
    )
    assert_same_rows(recovered_df.drop("cut_off", "section"), expected)


def test_layout_groups_ignore_content_and_detect_redesigns(spark, tmp_path):
    pages = [
        PAGE,
        PAGE.replace("Tools", "<b>Puzzle</b>"),
        PAGE.replace("</ul>", "<li>more</ul>"),
        *(f'{PAGE}<div id="ad-{ad_id}"></div>' for ad_id in (1, 22)),
        PAGE.replace("infotiles", "cards"),
        *["<h1>Too many requests</h1>"] * 4,
        None,
    ]
    rows = [
        (fetch_id, 1, "u", None, datetime(2024, 1, 1 + fetch_id), html)
        for fetch_id, html in enumerate(pages)
    ]
    groups_df = quality.page_layout_groups(
        spark, write_tables(tmp_path, app_pages=rows)
    )
    expected = [
        ("usual", 3, 0, "changelog, stars, tiles", ""),
        ("variant", 2, 3, "changelog, stars, tiles", "html > div#ad-*"),
        (
            "partial",
            1,
            5,
            "changelog, stars",
            "div#main_content > div.cards, div.cards > div",
        ),
        ("unfit", 4, 6, "", "html > h1"),
        ("unfit", 1, 10, "", ""),
    ]
    assert_same_rows(
        groups_df.select("verdict", "pages", "example_fetch_id", "sections", "extra"),
        expected,
    )


def test_date_inventory_counts_all_strings_and_matches_strict_parsing(spark, data_dir):
    strict_rows = query(data_dir, SqlLibrary().statement("strictly_read_dates"))
    inventory = quality.parse_free_form_dates(spark, data_dir).collect()
    assert Counter(
        row[:2] for row in inventory for _ in range(row.occurrences)
    ) == Counter(strict_row[:2] for strict_row in strict_rows)
    assert {strict_row for strict_row in strict_rows if strict_row[2]} <= {
        row[:3] for row in inventory if row.reading == "absolute"
    }


def test_relative_dates_resolve_against_crawl_date(spark, tmp_path):
    cases = [
        (10, "yesterday"),
        (20, "yesterday"),
        (10, "4 July 2020"),
        (20, "4 July 2020"),
        (10, "Feb 30, 2021"),
    ]
    entries = [
        (1, 0, pos, "app", datetime(2024, 1, day, 8), text)
        for pos, (day, text) in enumerate(cases)
    ]
    expected = [
        ("changelog", "yesterday", datetime(2024, 1, 9), "relative", 1),
        ("changelog", "yesterday", datetime(2024, 1, 19), "relative", 1),
        ("changelog", "4 July 2020", datetime(2020, 7, 4), "absolute", 2),
        ("changelog", "Feb 30, 2021", None, "unreadable", 1),
    ]
    assert_same_rows(
        quality.parse_free_form_dates(
            spark, write_tables(tmp_path, changelog_entries=entries)
        ),
        expected,
    )
