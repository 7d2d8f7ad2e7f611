"""Extraction and validation of stored pages.

:func:`extract_fields` is the only step that runs outside the JVM. It parses each page once and returns raw strings
in nested columns; all cleaning, decoding and validation is done with Spark expressions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    col,
    exists,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from listing_ledger.functions.arrays import last_value_by_key, zip_shortest
from listing_ledger.functions.attributes import star_pairs, tile_pairs
from listing_ledger.functions.charts import PAYLOAD_ASSIGNMENT, extract_script_payloads
from listing_ledger.functions.dates import DateParser, parse_timestamp
from listing_ledger.functions.literals import is_malformed
from listing_ledger.functions.text import clean_text
from listing_ledger.functions.urls import linked_app, resolve_url
from listing_ledger.operators import markup
from listing_ledger.operators.frames import with_columns_computed_once
from listing_ledger.operators.markup import Selector, parse_html, get_text
from listing_ledger.operators.ratings import validate_payloads, has_bad_date

# Serialise the parser with the task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

_PAGES_PER_BATCH = 256


class Field(NamedTuple):
    """A field to extract from each page: its Spark type and a function that reads it from the parsed HTML tree."""

    data_type: str
    read: Callable[[Element], Any]


@dataclass(frozen=True)
class Layout:
    """CSS selectors for the site's page elements. Pass a custom layout if the site's markup changes."""

    app_link: str = "a.dev-page-table-app-link"
    related_link: str = "a.related-app-link"
    changelog: str = "ul.app-changelog"
    entry: str = "li"
    entry_date: str = "span.app-changelog-date"
    entry_type: str = "span.app-changelog-type"
    entry_description: str = "span.app-changelog-description"
    tile_panel: str = "div#main_content > div.infotiles"
    tile: str = "div[tooltip], a[tooltip]"
    star_block: str = "#ratinghistory > div.table-div"
    vote_cell: str = "div.app-ratings-cell-votes"
    star_cell: str = "div.app-ratings-cell-stars"


LAYOUT = Layout()


def extract_fields(
    pages: DataFrame,
    keep_html: bool = False,
    to_tree: Callable[[str | None], Element] = parse_html,
    **fields: Field,
) -> DataFrame:
    """Extract the given fields from the ``html`` column, which is dropped unless ``keep_html`` is set.

    Null HTML is treated as an empty page. Spark cannot prune columns or push down filters through this step, so
    select and filter before calling it.
    """
    passthrough_fields = [
        field for field in pages.schema if keep_html or field.name != "html"
    ]
    extracted_schema = StructType.fromDDL(
        ", ".join(f"{name} {field.data_type}" for name, field in fields.items())
    )
    readers = [field.read for field in fields.values()]
    arrow_types = {
        field.name: to_arrow_type(field.dataType) for field in extracted_schema
    }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                chunk = batch.slice(start, _PAGES_PER_BATCH)
                sources = chunk["html"].cast(pa.large_binary()).to_pylist()
                trees = (
                    to_tree(source and source.decode(errors="replace"))
                    for source in sources
                )
                columns = zip(*([read(tree) for read in readers] for tree in trees))
                chunk = chunk.select([field.name for field in passthrough_fields])
                for (name, arrow_type), values in zip(arrow_types.items(), columns):
                    chunk = chunk.append_column(name, pa.array(values, arrow_type))
                yield chunk

    return pages.mapInArrow(
        parse_batches, StructType(passthrough_fields + extracted_schema.fields)
    )


def hrefs(selector: str) -> Field:
    """Build a field that extracts the ``href`` of every matching element that has one."""
    anchor_selector = Selector(selector)
    return Field(
        "array<string>",
        lambda page: [
            a.get("href") for a in anchor_selector.all(page) if "href" in a.attrib
        ],
    )


def raw_entries_field(layout: Layout = LAYOUT) -> Field:
    """Build a field that extracts the raw text of each entry of each changelog, with null for missing elements."""
    changelog_selector = Selector(layout.changelog)
    entry_selector = Selector(layout.entry)
    span_selectors = [
        Selector(css)
        for css in (layout.entry_date, layout.entry_type, layout.entry_description)
    ]

    def read(page: Element) -> list:
        entries = (
            entry
            for changelog in changelog_selector.all(page)
            for entry in entry_selector.all(changelog)
        )
        return [
            tuple(get_text(selector.first(entry)) for selector in span_selectors)
            for entry in entries
        ]

    return Field(
        "array<struct<date_text: string, change_type: string, description: string>>",
        read,
    )


def raw_tiles_field(layout: Layout = LAYOUT) -> Field:
    """Build a field that extracts the tooltip and text of every info tile."""
    panel_selector = Selector(layout.tile_panel)
    tile_selector = Selector(layout.tile)

    def read(page: Element) -> list:
        unique_tiles = dict.fromkeys(
            tile
            for panel in panel_selector.all(page)
            for tile in tile_selector.all(panel)
        )
        return [(tile.get("tooltip", ""), get_text(tile)) for tile in unique_tiles]

    return Field("array<struct<tooltip: string, tile_text: string>>", read)


def raw_star_blocks_field(layout: Layout = LAYOUT) -> Field:
    """Build a field that extracts the vote cell text and star cell image sources of every star block."""
    block_selector = Selector(layout.star_block)
    vote_selector = Selector(layout.vote_cell)
    star_selector = Selector(layout.star_cell)

    def read_block(block: Element) -> tuple:
        sources = [
            [image.get("src") for image in cell.iter("img")]
            for cell in star_selector.all(block)
        ]
        return [get_text(cell) for cell in vote_selector.all(block)], sources

    data_type = "array<struct<votes: array<string>, srcs: array<array<string>>>>"
    return Field(
        data_type,
        lambda page: [read_block(block) for block in block_selector.all(page)],
    )


def chart_scripts_field() -> Field:
    """Build a field that extracts the source of every script containing ``PAYLOAD_ASSIGNMENT``."""

    def read(page: Element) -> list:
        return [
            source
            for s in page.iter("script")
            if PAYLOAD_ASSIGNMENT in (source := s.get("#content", ""))
        ]

    return Field("array<string>", read)


def parse_page_links(pages: DataFrame, selector: str = LAYOUT.app_link) -> DataFrame:
    """Return one row per link on each page, with ``pos``, ``href`` and ``link`` resolved against the page's ``url``."""
    links = _explode_with_position(
        extract_fields(pages, hrefs=hrefs(selector)), "hrefs", "href"
    )
    return with_columns_computed_once(links, link=resolve_url(col("url"), col("href")))


def parse_page_apps(pages: DataFrame, selector: str = LAYOUT.app_link) -> DataFrame:
    """Return each page with ``apps``, an array of the distinct apps it links to."""
    app_names = array_distinct(array_compact(transform("apps", linked_app)))
    return extract_fields(pages, apps=hrefs(selector)).withColumn("apps", app_names)


def parse_page_entries(pages: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Return one row per changelog entry on each page, with ``pos`` and the cleaned text fields."""
    extracted = extract_fields(pages, entries=raw_entries_field(layout)).withColumn(
        "entries", clean_entries(col("entries"))
    )
    return (
        _explode_with_position(extracted, "entries", "entry")
        .select("*", "entry.*")
        .drop("entry")
    )


def parse_page_tiles(pages: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Return one row per page and ``tile_key``, keeping the last ``tile_value`` for duplicate keys."""
    tiles = explode(last_value_by_key(tile_pairs(col("tiles")))).alias(
        "tile_key", "tile_value"
    )
    return (
        extract_fields(pages, tiles=raw_tiles_field(layout))
        .select("*", tiles)
        .drop("tiles")
    )


def parse_page_star_votes(pages: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Return one row per page and ``star_key``, keeping the last ``votes`` text for duplicate keys."""
    votes = explode(last_value_by_key(flatten_star_blocks(col("blocks")))).alias(
        "star_key", "votes"
    )
    return (
        extract_fields(pages, blocks=raw_star_blocks_field(layout))
        .select("*", votes)
        .drop("blocks")
    )


def parse_page_payloads(pages: DataFrame) -> DataFrame:
    """Return each page with the ``payload`` of its last chart script and the number of ``matching_scripts``."""
    extracted = extract_fields(pages, scripts=chart_scripts_field()).withColumn(
        "scripts", extract_script_payloads(col("scripts"))
    )
    return extracted.select(
        "*",
        try_element_at("scripts", lit(-1)).alias("payload"),
        array_size("scripts").cast("bigint").alias("matching_scripts"),
    ).drop("scripts")


def validate_pages(
    pages: DataFrame,
    layout: Layout = LAYOUT,
    date_parser: DateParser = parse_timestamp,
    keep_refused: bool = False,
) -> DataFrame:
    """Fully parse app pages and validate that each can be loaded.

    Replaces ``html`` with the cleaned ``entries``, the ``tiles`` and ``stars`` as key-value pairs in page order,
    the ``payload`` with its decoded ``points``, and a rejection ``reason``. The reason is null for a valid page
    and otherwise names the first failed check:

    * ``changelog_span``: an entry is missing its date or description element.
    * ``star_src``: an image in a paired star cell has no source.
    * The reasons from :func:`~listing_ledger.operators.ratings.validate_payloads`, where ``bad_payload`` also
      covers an earlier chart script that cannot be decoded, and ``bad_date`` also covers changelog dates.

    If ``keep_refused`` is set, ``html`` is retained for rejected pages so they do not have to be read again.
    """
    raw = extract_fields(
        pages,
        keep_refused,
        raw_entries=raw_entries_field(layout),
        tiles=raw_tiles_field(layout),
        blocks=raw_star_blocks_field(layout),
        scripts=chart_scripts_field(),
    )
    cleaned = with_columns_computed_once(
        raw,
        entries=clean_entries(col("raw_entries")),
        payloads=extract_script_payloads(col("scripts")),
    )
    validated = validate_payloads(
        cleaned.withColumn("payload", try_element_at("payloads", lit(-1))), date_parser
    )

    earlier_payloads = F.slice(
        "payloads", 1, greatest(array_size("payloads") - 1, lit(0))
    )
    reason = (
        when(exists("raw_entries", _has_missing_span), "changelog_span")
        .when(exists("blocks", _has_missing_image_source), "star_src")
        .when(exists(earlier_payloads, is_malformed), "bad_payload")
        .when(isnotnull("payload_reason"), col("payload_reason"))
        .when(has_bad_date(col("entries.date_text"), date_parser), "bad_date")
    )
    return with_columns_computed_once(
        validated.withColumnRenamed("reason", "payload_reason"), reason=reason
    ).select(
        *(name for name in pages.columns if name != "html"),
        "entries",
        tile_pairs(col("tiles")).alias("tiles"),
        flatten_star_blocks(col("blocks")).alias("stars"),
        "payload",
        array_size("payloads").cast("bigint").alias("matching_scripts"),
        "points",
        "reason",
        *(
            [when(isnotnull("reason"), col("html")).alias("html")]
            if keep_refused
            else []
        ),
    )


def clean_entries(entries: Column) -> Column:
    """Trim the text fields of raw changelog entries and convert empty strings to null."""
    field_names = ("date_text", "change_type", "description")
    return transform(
        entries,
        lambda entry: struct(
            *(clean_text(entry[name]).alias(name) for name in field_names)
        ),
    )


def flatten_star_blocks(blocks: Column) -> Column:
    """Flatten a page's raw star blocks into key-value pairs, preserving page order."""
    return flatten(
        transform(blocks, lambda block: star_pairs(block["votes"], block["srcs"]))
    )


def _has_missing_span(entry: Column) -> Column:
    return entry["date_text"].isNull() | entry["description"].isNull()


def _has_missing_image_source(block: Column) -> Column:
    missing_src_flags = zip_shortest(
        block["votes"], block["srcs"], lambda _, cell: exists(cell, isnull)
    )
    return array_contains(missing_src_flags, True)


def _explode_with_position(
    df: DataFrame, array_col: str, element_col: str
) -> DataFrame:
    exploded = df.select("*", posexplode(array_col).alias("pos", element_col)).drop(
        array_col
    )
    return exploded.withColumn("pos", col("pos").cast("bigint"))
