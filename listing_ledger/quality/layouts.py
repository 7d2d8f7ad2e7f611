"""Page layout fingerprinting, to detect redesigns and block pages before they cause an empty load."""

from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from listing_ledger.operators.joins import skew_join
from listing_ledger.operators.markup import Selector
from listing_ledger.operators.pages import LAYOUT, Field, Layout, extract_fields

# Tags that define page structure. Inline markup, rows and list items are excluded because they vary with content.
CONTAINER_TAGS = frozenset(
    "article aside div footer form h1 header main nav ol section table title ul".split()
)


def fingerprint_page_layouts(pages: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Replace ``html`` with the page's ``skeleton``, the ``sections`` matched by the selectors, and a ``layout_id``.

    The skeleton is the set of parent-child pairs such as ``div#main_content > div.infotiles``, with numbers masked.
    Text and repetition are ignored, so pages from the same template get the same ID regardless of length.
    """
    fingerprints = extract_fields(
        pages, skeleton=_skeleton_field(), sections=_matched_sections_field(layout)
    )
    masked_skeleton = transform(
        "skeleton", lambda pair: regexp_replace(pair, r"(?<!\bh)\d+", "*")
    )
    fingerprints = fingerprints.withColumn(
        "skeleton", sort_array(array_distinct(masked_skeleton))
    )
    return fingerprints.withColumn("layout_id", xxhash64("skeleton", "sections"))


def summarise_layouts(layouts: DataFrame) -> DataFrame:
    """Aggregate :func:`fingerprint_page_layouts` output by ``source`` and layout, and compare each to a baseline.

    A source's baseline is its most common layout with a selector match. ``verdict`` is ``usual`` for the baseline,
    ``variant`` if all baseline sections match, ``partial`` if some are missing, and ``unfit`` if no selector
    matches, as on an empty page, a block page or a full redesign. ``similarity`` is the Jaccard index of
    the two skeletons; ``missing`` and ``extra`` list their differences.
    """
    layout_stats = layouts.groupBy("source", "layout_id", "skeleton", "sections").agg(
        count("*").alias("pages"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min("fetch_id").alias("example_fetch_id"),
    )
    has_sections = array_size("sections") > 0
    source_baselines = layout_stats.groupBy("source").agg(
        F.max(struct(has_sections, "pages", "layout_id", "skeleton", "sections")).alias(
            "usual"
        ),
        F.sum("pages").alias("all_pages"),
    )
    verdict = (
        when(~has_sections, "unfit")
        .when(col("layout_id") == col("usual.layout_id"), "usual")
        .when(array_size(array_except("usual.sections", "sections")) == 0, "variant")
        .otherwise("partial")
    )
    intersection = array_intersect("skeleton", "usual.skeleton")
    union = array_union("skeleton", "usual.skeleton")
    return skew_join(layout_stats, source_baselines, ["source"]).select(
        "source",
        "layout_id",
        verdict.alias("verdict"),
        "pages",
        (col("pages") / col("all_pages")).alias("share"),
        "first_seen",
        "last_seen",
        "example_fetch_id",
        array_join("sections", ", ").alias("sections"),
        coalesce(
            try_divide(array_size(intersection), array_size(union)), lit(1.0)
        ).alias("similarity"),
        array_join(array_except("usual.skeleton", "skeleton"), ", ").alias("missing"),
        array_join(array_except("skeleton", "usual.skeleton"), ", ").alias("extra"),
    )


def _skeleton_field() -> Field:
    def format_selector(element: Element) -> str:
        id_selector = f"#{element.get('id')}" if element.get("id") else ""
        return ".".join(
            [element.tag + id_selector, *sorted(element.get("class", "").split())]
        )

    def extract_skeleton(page: Element) -> list[str]:
        pairs = (
            (parent, child)
            for parent in page.iter()
            for child in parent
            if child.tag in CONTAINER_TAGS
        )
        return list(
            {
                f"{format_selector(parent)} > {format_selector(child)}"
                for parent, child in pairs
            }
        )

    return Field("array<string>", extract_skeleton)


def _matched_sections_field(layout: Layout) -> Field:
    section_selectors = {
        "app_links": Selector(layout.app_link),
        "changelog": Selector(layout.changelog),
        "stars": Selector(layout.star_block),
        "tiles": Selector(layout.tile_panel),
    }

    def find_matched_sections(page: Element) -> list[str]:
        return [
            name
            for name, selector in section_selectors.items()
            if selector.first(page) is not None
        ]

    return Field("array<string>", find_matched_sections)
