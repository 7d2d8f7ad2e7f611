"""Recover values from damaged pages that the regular load rejects."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import takewhile
from operator import is_not
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    forall,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from listing_ledger.functions.arrays import key_value, zip_shortest
from listing_ledger.functions.attributes import tile_pairs
from listing_ledger.functions.dates import parse_day
from listing_ledger.operators.crawl import FETCH_ORDER, PAGE_KEYS, get_visited_pages
from listing_ledger.operators.frames import ensure_parallelism, stored
from listing_ledger.operators.joins import SaltedJoin, skew_join
from listing_ledger.operators.markup import Selector, parse_html, get_text
from listing_ledger.operators.pages import (
    LAYOUT,
    Field,
    Layout,
    flatten_star_blocks,
    clean_entries,
    extract_fields,
    raw_entries_field,
    raw_star_blocks_field,
    raw_tiles_field,
)
from listing_ledger.operators.ranking import last_per_group

# Unicode noncharacter inserted where a page is truncated. It appears in the text of every element still open there.
_TRUNCATION_MARKER = "\ufdd0"
# Unicode noncharacter marking the start of a value nested inside an unclosed one.
_NEXT_VALUE_MARKER = "\ufdd1"


def recover_values(pages: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Return one row per recoverable changelog entry, tile and star vote on each page.

    Replaces ``html`` with ``cut_off``, ``section``, ``pos`` (position within the section), ``key`` (an entry's
    date text or an attribute's key) and ``value``. Sections are matched at any depth, since an unclosed or stray
    tag can change their parent. A value with a missing end tag ends where the next value begins.
    Drops truncated values, entries without a description, and votes whose stars cannot be counted because
    an image has no source.
    """
    relaxed_layout = replace(
        layout,
        tile_panel=layout.tile_panel.rpartition(">")[2],
        star_block=layout.star_block.rpartition(">")[2],
    )
    fields = {
        "entries": raw_entries_field(relaxed_layout),
        "tiles": raw_tiles_field(relaxed_layout),
        "blocks": raw_star_blocks_field(relaxed_layout),
    }
    cut_off_field = Field("boolean", lambda page: "#cut" in page.attrib)
    raw_df = extract_fields(
        pages, to_tree=_make_recovery_parser(layout), cut_off=cut_off_field, **fields
    )

    entries = transform(
        clean_entries(col("entries")),
        lambda e: key_value(e["date_text"], e["description"]),
    )
    valid_mask = flatten(transform("blocks", _valid_star_cells))
    stars = zip_with(
        flatten_star_blocks(col("blocks")),
        valid_mask,
        lambda pair, is_valid: when(is_valid, pair),
    )
    sections = {"changelog": entries, "tiles": tile_pairs(col("tiles")), "stars": stars}
    section_rows = concat(
        *(_build_section_rows(name, pairs) for name, pairs in sections.items())
    )
    exploded_df = raw_df.select("*", inline(section_rows)).drop(
        "entries", "tiles", "blocks"
    )
    return exploded_df.filter(
        isnotnull("value") & ~concat_ws("", "key", "value").contains(_TRUNCATION_MARKER)
    )


def audit_recovery(
    damaged_pages: DataFrame, app_pages: DataFrame, layout: Layout = LAYOUT
) -> DataFrame:
    """Compare the values recovered from each damaged fetch against a reference page from the page store.

    The reference is the latest fetch of the same URL in the same run. ``salvaged`` counts the recovered values,
    ``stored`` the reference values, and ``confirmed`` the values in both. The last two are null if the reference
    is missing or has no values. Values are deduplicated, and entry dates are compared by parsed day because
    their format varies between fetches.
    """
    candidates = skew_join(
        app_pages.select(*PAGE_KEYS, *FETCH_ORDER),
        damaged_pages.select(*PAGE_KEYS).distinct(),
        PAGE_KEYS,
        "left_semi",
    )
    latest_fetches = stored(last_per_group(candidates, PAGE_KEYS, FETCH_ORDER))
    reference_df = _collect_value_hashes(
        recover_values(get_visited_pages(latest_fetches, app_pages), layout), "known"
    )
    recovered_df = _collect_value_hashes(
        recover_values(
            ensure_parallelism(damaged_pages.select("fetch_id", "html"), "fetch_id"),
            layout,
        ),
        "saved",
    )

    fetches = damaged_pages.select("fetch_id", *PAGE_KEYS)
    joined_df = SaltedJoin(fetches, PAGE_KEYS).join(
        fetches,
        latest_fetches.join(reference_df, "fetch_id").select(*PAGE_KEYS, "known"),
        "left",
    )
    recovered_hashes = coalesce("saved", array())
    hashes_by_metric = {
        "salvaged": recovered_hashes,
        "stored": col("known"),
        "confirmed": array_intersect(recovered_hashes, "known"),
    }
    return joined_df.join(recovered_df, "fetch_id", "left").select(
        *fetches.columns,
        *(
            array_size(hashes).cast("bigint").alias(name)
            for name, hashes in hashes_by_metric.items()
        ),
    )


def _collect_value_hashes(values_df: DataFrame, output_col: str) -> DataFrame:
    """Collect distinct value hashes per fetch. The aggregation sorts all rows of a task, so text is dropped first."""
    key = coalesce(parse_day(col("key")).cast("string"), "key")
    hashes = values_df.select(
        "fetch_id", xxhash64("section", key, "value").alias("hash")
    )
    return hashes.groupBy("fetch_id").agg(collect_set("hash").alias(output_col))


def _make_recovery_parser(layout: Layout) -> Callable[[str | None], Element]:
    """Build an HTML parser that repairs unclosed value elements so that none contains another."""
    entry_selectors = layout.entry_date, layout.entry_type, layout.entry_description
    value_selector = Selector(
        ", ".join((*entry_selectors, layout.tile, layout.vote_cell, layout.star_cell))
    )

    def parse_and_repair(html: str | None) -> Element:
        page = parse_html(html, _TRUNCATION_MARKER)
        for node in list(value_selector.all(page)):
            if (nested := value_selector.first(node)) is not None:
                repaired = Element(node.tag, node.attrib)
                preceding = takewhile(partial(is_not, nested), node.iter())
                repaired.extend(
                    [
                        Element("img", element.attrib)
                        for element in preceding
                        if element.tag == "img"
                    ]
                )
                original_text, nested.text = nested.text, _NEXT_VALUE_MARKER
                repaired.text, nested.text = (
                    get_text(node).partition(_NEXT_VALUE_MARKER)[0],
                    original_text,
                )
                node.tag, node.attrib = "unclosed", {}
                node.insert(0, repaired)
        return page

    return parse_and_repair


def _valid_star_cells(block: Column) -> Column:
    return zip_shortest(
        block["votes"], block["srcs"], lambda _, cell: forall(cell, isnotnull)
    )


def _build_section_rows(section: str, pairs: Column) -> Column:
    def build_row(pair: Column, pos: Column) -> Column:
        position_cols = lit(section).alias("section"), pos.cast("bigint").alias("pos")
        return struct(
            *position_cols, pair["key"].alias("key"), pair["value"].alias("value")
        )

    return transform(pairs, build_row)
