"""Pure Python reference implementation of the page jobs, parsing one page at a time with independent parsers."""

import ast
import re
from collections import namedtuple
from contextlib import suppress
from datetime import datetime
from functools import cache, cached_property
from html.parser import HTMLParser
from urllib.parse import urljoin

from listing_ledger.plans.sql import SqlLibrary
from tests.support.tables import query

Visit = namedtuple("Visit", "batch_id run_id page_seq link page")


class Node:
    def __init__(self, tag: str, attributes: dict, parent: "Node | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content = []

    def find(
        self, tag: str | None = None, class_name: str | None = None
    ) -> list["Node"]:
        matches = []
        for child in self.content:
            if isinstance(child, Node):
                if tag in (None, child.tag) and class_name in (
                    None,
                    *child.attributes.get("class", "").split(),
                ):
                    matches.append(child)
                matches += child.find(tag, class_name)
        return matches

    @property
    def text(self) -> str:
        return "".join(
            part if isinstance(part, str) else part.text * (part.tag != "script")
            for part in self.content
        )


class Document(HTMLParser):
    """Minimal HTML tree builder. Assumes only ``li``, ``p``, ``td`` and ``tr`` elements are left unclosed."""

    def __init__(self, html: str | None):
        super().__init__()
        self.root = self.current = Node("", {}, None)
        self.feed(re.sub(r"\r\n?", "\n", html or ""))
        self.close()

    def handle_starttag(self, tag, attributes):
        if (
            self.current.tag == tag
            and tag in ("a", "li", "p", "td")
            or (self.current.tag, tag) == ("p", "div")
        ):
            self.current = self.current.parent
        node = Node(
            tag, {name: value or "" for name, value in attributes}, self.current
        )
        self.current.content.append(node)
        if tag not in ("br", "img", "meta"):
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.current = node.parent

    def handle_data(self, data):
        self.current.content.append(data)


def resolve_url(base: str | None, href: str) -> str | None:
    with suppress(ValueError):
        return None if base is None else urljoin(base, href)


def app_of(address: str) -> str:
    return re.split("[?#]", address)[0].rpartition("/")[2]


def is_date(text: str) -> bool:
    if re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|[A-Za-z]+ \d\d?, \d{4}", text):
        for date_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%b %d, %Y", "%B %d, %Y"):
            with suppress(ValueError):
                return bool(datetime.strptime(text, date_format))
    return False


def decode(literal: str):
    """Parse a JavaScript literal with Python's parser, which happens to accept the same non-JSON syntax."""

    def eval_node(node: ast.expr):
        if isinstance(node, ast.List):
            return [eval_node(child) for child in node.elts]
        if isinstance(node, ast.Dict):
            return {
                getattr(key, "id", None) or key.value: eval_node(child)
                for key, child in zip(node.keys, node.values)
            }
        if isinstance(node, ast.Name):
            return {"true": True, "false": False, "null": None, "undefined": None}[
                node.id
            ]
        return ast.literal_eval(node)

    return eval_node(ast.parse(literal, mode="eval").body)


class Page(namedtuple("Page", "fetch_id run_id url final_url fetched_at html")):
    @cached_property
    def root(self) -> Node:
        return Document(self.html).root

    @property
    def app_name(self) -> str:
        return (self.url if self.final_url is None else self.final_url).rpartition("/")[
            2
        ]

    def hrefs(self, class_name: str = "dev-page-table-app-link") -> list[str]:
        return [
            a.attributes["href"]
            for a in self.root.find("a", class_name)
            if "href" in a.attributes
        ]

    def links(self) -> list[str | None]:
        return [resolve_url(self.url, href) for href in self.hrefs()]

    def apps(self, class_name: str = "dev-page-table-app-link") -> set[str]:
        return set(map(app_of, self.hrefs(class_name))) - {""}

    @cached_property
    def spans(self) -> list[list[list[Node]]]:
        items = (
            item
            for changelog in self.root.find("ul", "app-changelog")
            for item in changelog.find("li")
        )
        return [
            [
                item.find("span", f"app-changelog-{field}")
                for field in ("date", "type", "description")
            ]
            for item in items
        ]

    @cached_property
    def entries(self) -> list[tuple]:
        return [
            tuple(matches and matches[0].text.strip() or None for matches in entry)
            for entry in self.spans
        ]

    @cached_property
    def tiles(self) -> list[tuple]:
        return [
            (node.attributes["tooltip"], node.text)
            for panel in self.root.find("div", "infotiles")
            if (panel.parent.tag, panel.parent.attributes.get("id"))
            == ("div", "main_content")
            for node in panel.find()
            if node.tag in ("a", "div") and "tooltip" in node.attributes
        ]

    @cached_property
    def star_blocks(self) -> list[tuple]:
        return [
            (
                [cell.text for cell in block.find("div", "app-ratings-cell-votes")],
                [
                    [img.attributes.get("src") for img in cell.find("img")]
                    for cell in block.find("div", "app-ratings-cell-stars")
                ],
            )
            for block in self.root.find("div", "table-div")
            if block.parent.attributes.get("id") == "ratinghistory"
        ]

    def tile_values(self) -> dict[str, str]:
        keys = (
            "_".join(tooltip.strip().lower().split(" ")).replace(".", "")
            for tooltip, _ in self.tiles
        )
        return dict(
            zip(keys, (re.sub("\n{3}", " ", text.strip()) for _, text in self.tiles))
        )

    def star_votes(self) -> dict[str, str]:
        pairs = (pair for block in self.star_blocks for pair in zip(*block))
        return {
            f"star_{sum('yellow' in (src or '') for src in cell)}": vote.strip()
            for vote, cell in pairs
        }

    @cached_property
    def payloads(self) -> list[str]:
        matches = (
            re.search("var ratingHistoryData = (.*?);", script.text)
            for script in self.root.find("script")
        )
        return [match[1] for match in matches if match]

    @cached_property
    def items(self) -> list | None:
        with suppress(SyntaxError, LookupError, TypeError, ValueError):
            points = [decode(payload) for payload in self.payloads][-1][0]["values"]
            return sum(points, []) if isinstance(points, list) else None

    @cached_property
    def reason(self) -> str | None:
        items = self.items or []
        dates = [item for item in items if isinstance(item, str)] + [
            entry[0] for entry in self.entries
        ]
        rejection_checks = {
            "changelog_span": any(
                not (day and description) for day, _, description in self.spans
            ),
            "star_src": any(
                None in cell
                for votes, cells in self.star_blocks
                for cell in cells[: len(votes)]
            ),
            "no_payload": not self.payloads,
            "bad_payload": self.items is None,
            "no_first_date": any(
                isinstance(item, int | float | dict) for item in items[:1]
            ),
            "no_annotation": any(
                isinstance(item, dict) and "annotationText" not in item
                for item in items
            ),
            "bad_date": any(text and not is_date(text) for text in dates),
        }
        return next(
            (reason for reason, failed in rejection_checks.items() if failed), None
        )


class ReferenceCrawl:
    def __init__(self, data_dir: str):
        self.app_pages, self.developer_pages = (
            [
                Page(*row)
                for row in query(
                    data_dir, f"FROM {table} ORDER BY fetched_at, fetch_id"
                )
            ]
            for table in ("app_pages", "developer_pages")
        )
        self.latest_app_page = {
            (page.run_id, page.url): page for page in self.app_pages
        }
        self.latest_developer_page = {
            (page.run_id, page.url): page for page in self.developer_pages
        }
        self.store_urls = dict(query(data_dir, "SELECT batch_id, url FROM watchlist"))
        self.batches = [
            row[:3] for row in query(data_dir, SqlLibrary().statement("developer_urls"))
        ]
        self.visits = [
            Visit(
                batch_id,
                run_id,
                page_seq,
                link,
                self.latest_app_page.get((run_id, link)),
            )
            for batch_id, run_id, url in self.batches
            if (run_id, url) in self.latest_developer_page
            for page_seq, link in enumerate(
                self.latest_developer_page[run_id, url].links()
            )
        ]
        self.accepted = [
            visit for visit in self.visits if visit.page and not visit.page.reason
        ]


@cache
def crawl_of(data_dir: str) -> ReferenceCrawl:
    return ReferenceCrawl(data_dir)


def build_fragment_tables(visits: list[Visit]) -> dict[str, list[tuple]]:
    """Build the fragment tables that a crawler would have archived for these visits."""
    tables = {
        "changelog_entries": [],
        "info_tiles": [],
        "star_cells": [],
        "rating_payloads": [],
    }
    for batch_id, _, page_seq, _, page in visits:
        entries = [
            (day, day, description, kind) for day, kind, description in page.entries
        ]
        for name, rows in zip(tables, (entries, page.tiles, page.star_blocks)):
            tables[name] += [
                (batch_id, page_seq, pos, page.app_name, page.fetched_at, *row)
                for pos, row in enumerate(rows)
            ]
        tables["rating_payloads"] += [
            (batch_id, page_seq, page.app_name, page.fetched_at, p)
            for p in page.payloads[-1:]
        ]
    return tables
