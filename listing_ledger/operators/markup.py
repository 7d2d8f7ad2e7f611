"""Parse HTML into an element tree and query it with CSS selectors. This is the only per-page helper run in Python.

Spark's XML functions reject ordinary HTML. This parser follows the HTML standard where scraped pages depend on it:
void and raw-text elements, comments, entities, implied and unmatched end tags, unclosed formatting elements, inline
SVG and MathML, and foster parenting of misplaced table content.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Set
from html import unescape
from html.entities import html5
from xml.etree.ElementTree import Element, TreeBuilder


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
_VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
_FORMATTING = _tag_set("a b big code em font i nobr s small strike strong tt u")
_HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
_CELLS = _tag_set("caption td th")
_ROW_GROUPS = _tag_set("colgroup tbody tfoot thead")
_TABLE = _tag_set("table")
_TABLE_PARTS = _CELLS | _ROW_GROUPS | {"tr"}
_TABLE_FRAME = _tag_set("table tbody tfoot thead tr")
_TABLE_CONTENT = _TABLE_PARTS | _tag_set("col script style template")
_FOREIGN = _tag_set("math svg")
_SCOPE = _CELLS | _tag_set("applet marquee object table")
_BLOCKS = _HEADINGS | _tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre search section summary table ul"
)
_STRUCTURE = _BLOCKS | _SCOPE | _TABLE_PARTS | _tag_set("body button head html select")

# Each start tag implicitly closes the nearest open element in the first set, unless one in the second set is nearer.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCKS, [({"p"}, _SCOPE)]),
    **dict.fromkeys(
        ("dd", "dt"),
        [({"dd", "dt"}, _STRUCTURE - {"address", "div", "p"}), ({"p"}, _SCOPE)],
    ),
    **dict.fromkeys(_CELLS, [(_CELLS, _TABLE)]),
    **dict.fromkeys(
        _ROW_GROUPS, [(_CELLS, _TABLE), ({"tr"}, _TABLE), (_ROW_GROUPS, _TABLE)]
    ),
    "tr": [(_CELLS, _TABLE), ({"tr"}, _TABLE)],
    "table": [(_TABLE, _CELLS), ({"p"}, _SCOPE)],
    "li": [({"li"}, _STRUCTURE - {"address", "div", "p"}), ({"p"}, _SCOPE)],
    "option": [({"option"}, _STRUCTURE)],
    "body": [({"head"}, _SCOPE)],
}

_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_TOKEN = re.compile(
    rf"""([^<]*+ (?: <(?![a-zA-Z!?/]) [^<]*+ )*+)  # text, and then
         (?: <(/?[a-zA-Z]{_TAG_BODY})>             # a tag
           | </?[a-zA-Z].*                         # a tag in which the page breaks off
           | <!--(?:-?>|.*?(?:--!?>|\Z))           # a comment
           | <[!?/][^>]*+>?                        # a doctype or the like
           | \Z
         )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
# Inside "<!--", a script may contain a nested script whose end tag does not close the outer one.
_ESCAPED_SCRIPT = r"<!(?=--)(?:<script[\s/>](?:(?!-->|</script[\s/>]).)*+<?|(?!-->|</script[\s/>]).)*+|"
_RAW_TEXT = {
    name: re.compile(
        rf"(?ais)((?:[^<]++|{_ESCAPED_SCRIPT * (name == 'script')}<(?!/{name}[\s/>]))*+)(?:<[^>]*+>?)?"
    )
    for name in _tag_set(
        "iframe noembed noframes script style template textarea title xmp"
    )
}
_TAG_NAME = re.compile(r"/?([^\s/]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY = re.compile(r"&#\w+;?|&([a-zA-Z0-9]++(?:;|(?!=)))")
_SELECTOR_STEP = re.compile(
    r"\s*(>)?\s*(?=[\w#.\[])([\w-]+)?(?:#([\w-]+))?((?:\.[\w-]+)*)(?:\[([\w-]+)\])?"
)

# A site repeats the same few tags on every page, so cache the parse result for each distinct tag string.
_MAX_TAG_CACHE_SIZE = 20_000
_tag_cache: dict[str, tuple[str, dict[str, str] | None]] = {}


def _parse_tag(tag: str) -> tuple[str, dict[str, str] | None]:
    """Parse a tag into its name and attributes. The attributes are ``None`` for an end tag."""
    if len(_tag_cache) >= _MAX_TAG_CACHE_SIZE:
        _tag_cache.clear()
    name_match, attributes = _TAG_NAME.match(tag), {}
    for key, *value in _ATTRIBUTE.findall(tag, name_match.end()):
        attributes.setdefault(
            key.lower(), _ATTRIBUTE_ENTITY.sub(_decode_attribute_entity, "".join(value))
        )
    _tag_cache[tag] = parsed = name_match[1].lower(), (
        None if tag[0] == "/" else attributes
    )
    return parsed


def _decode_attribute_entity(match: re.Match) -> str:
    """Decode an entity in an attribute. Names must match in full, so ``?a=1&copy=2&region=eu`` stays intact."""
    return unescape(match[0]) if match[1] is None or match[1] in html5 else match[0]


class _HtmlTreeBuilder:
    """Tracks the stack of open elements and determines which of them each tag closes."""

    def __init__(self):
        self.builder = TreeBuilder()
        self.builder.start("html", {})
        self.open = ["html"]
        # Depths of the open elements by tag name, to avoid scanning the stack for each tag.
        self.depths: dict[str, list[int]] = defaultdict(list)
        # Formatting elements implicitly closed by the end of a block, to be reopened around the next content.
        self.interrupted: list[Element] = []
        # Depths of formatting elements whose end tag appeared inside a nested block. They close with that block.
        self.overdue: set[int] = set()
        # Table content outside any cell, which needs foster parenting.
        self.misplaced: list[Element] = []
        self.complete = False

    def start(self, name: str, attributes: dict[str, str], tag: str) -> None:
        if name in _IMPLIED_END_TAGS:
            if name in _TABLE_PARTS and not self.depths["table"]:
                return
            for names, boundaries in _IMPLIED_END_TAGS[name]:
                if depth := self.nearest(names, boundaries):
                    self._close_from(depth)
            if name in _TABLE_PARTS:
                self._close_from(self.nearest(_TABLE_FRAME) + 1)
        elif name == "a":
            self.end("a")
        if self.interrupted:
            if name in _CELLS:
                self.interrupted.clear()
            elif name not in _STRUCTURE:
                self._resume_formatting()
        self._push(name, attributes)
        if name in _VOID or (tag[-1] == "/" and self.nearest(_FOREIGN)):
            self._pop()
        self.complete = False

    def end(self, name: str) -> None:
        if name in {"body", "html"}:
            self.complete = True
        elif self.open[-1] == name and not (self.interrupted or self.overdue):
            self._pop()
        elif self.interrupted and (
            matches := [element for element in self.interrupted if element.tag == name]
        ):
            self.interrupted.remove(matches[0])
        elif name in _TABLE or name in _TABLE_PARTS:
            self._close_from(self.nearest({name}, _TABLE))
        elif name in _STRUCTURE:
            boundaries = _SCOPE | {"ol", "ul"} if name == "li" else _SCOPE
            self._close_from(
                self.nearest(_HEADINGS if name in _HEADINGS else {name}, boundaries)
            )
        elif depth := self.nearest({name}, _STRUCTURE):
            self._close_from(depth)
        elif name in _FORMATTING and (depth := self.nearest({name}, _SCOPE)):
            self.overdue.add(depth)

    def text(self, text: str) -> None:
        if self.open[-1] not in _TABLE_FRAME:
            if self.interrupted:
                self._resume_formatting()
        elif text.strip(" \t\n\f"):
            self._push("#text", {})
            self.builder.data(unescape(text))
            self._pop()
            return
        self.builder.data(unescape(text) if "&" in text else text)

    def raw_text(self, name: str, attributes: dict[str, str], content: str) -> None:
        self._push(name, {**attributes, "#content": content})
        if name in ("textarea", "title"):
            self.builder.data(unescape(content))
        self._pop()

    def finish(self) -> Element:
        while self.open:
            self.builder.end(self.open.pop())
        root = self.builder.close()
        if self.misplaced:
            _apply_foster_parenting(root, self.misplaced)
        return root

    def nearest(self, names: Set[str], boundaries: Set[str] = frozenset()) -> int:
        """Return the depth of the innermost open element in ``names``, or 0 if absent or beyond a scope boundary."""
        depth = 0
        for name in names:
            if (depths := self.depths[name]) and depths[-1] > depth:
                depth = depths[-1]
        if depth and len(self.open) - depth > len(boundaries):
            return depth if not boundaries or self.nearest(boundaries) <= depth else 0
        return depth if depth and boundaries.isdisjoint(self.open[depth + 1 :]) else 0

    def _push(self, name: str, attributes: dict[str, str]) -> None:
        element = self.builder.start(name, attributes)
        if self.open[-1] in _TABLE_FRAME and name not in _TABLE_CONTENT:
            self.misplaced.append(element)
        self.depths[name].append(len(self.open))
        self.open.append(name)

    def _pop(self) -> Element:
        name = self.open.pop()
        self.depths[name].pop()
        return self.builder.end(name)

    def _close_from(self, depth: int) -> None:
        while depth and (len(self.open) > depth or len(self.open) - 1 in self.overdue):
            element = self._pop()
            if len(self.open) in self.overdue:
                self.overdue.remove(len(self.open))
            elif element.tag in _SCOPE:
                self.interrupted.clear()
            elif element.tag in _FORMATTING and len(self.open) > depth:
                if element.tag not in [inner.tag for inner in self.interrupted]:
                    self.interrupted.insert(0, element)

    def _resume_formatting(self) -> None:
        for element in self.interrupted:
            self._push(element.tag, element.attrib)
        self.interrupted.clear()


def _apply_foster_parenting(root: Element, misplaced: list[Element]) -> None:
    parents = {child: parent for parent in root.iter() for child in parent}
    moved = set(misplaced)
    insert_before = {}
    for element in misplaced:
        table = parents[element]
        while table.tag != "table":
            table = parents[table]
        insert_before.setdefault(table, []).append(element)
    for parent in {parents[element] for element in (*moved, *insert_before)}:
        parent[:] = [
            node
            for child in parent
            if child not in moved
            for node in (*insert_before.get(child, ()), child)
        ]


def parse_html(html: str | None, cut_mark: str = "") -> Element:
    """Parse a page into an element tree. Script and style source is stored in the ``#content`` attribute, not as text.

    If the page is truncated before its closing tags, the root gets a ``#cut`` attribute, and the text of every
    unclosed element ends with ``cut_mark``.
    """
    html = re.sub(r"\r\n?", "\n", html) if html and "\r" in html else html or ""
    tree = _HtmlTreeBuilder()
    tokens = _TOKEN.finditer(html)
    while token := next(tokens, None):
        text, tag = token.groups()
        if text:
            tree.text(text)
        if tag:
            name, attributes = _tag_cache.get(tag) or _parse_tag(tag)
            if attributes is None:
                tree.end(name)
            elif name not in _RAW_TEXT or (tag[-1] == "/" and tree.nearest(_FOREIGN)):
                tree.start(name, attributes, tag)
            else:
                raw_match = _RAW_TEXT[name].match(html, token.end())
                tree.raw_text(name, attributes, raw_match[1])
                tokens = _TOKEN.finditer(html, raw_match.end())
    if not tree.complete:
        tree.builder.data(cut_mark)
    root = tree.finish()
    root.attrib.update({} if tree.complete else {"#cut": ""})
    return root


def get_text(element: Element | None) -> str | None:
    """Return all text within an element, or ``None`` if the element is ``None``."""
    return None if element is None else "".join(element.itertext())


class Selector:
    """A CSS selector of ``tag#id.class[attribute]`` steps, joined by spaces, ``>`` or commas."""

    def __init__(self, css: str):
        if not all(
            part.strip() and not _SELECTOR_STEP.sub("", part).strip()
            for part in css.split(",")
        ):
            raise ValueError(f"unsupported selector: {css!r}")
        self.paths = [
            [
                (
                    bool(child_combinator),
                    tag.lower() or None,
                    id_,
                    set(classes.split(".")[1:]),
                    attribute.lower(),
                )
                for child_combinator, tag, id_, classes, attribute in _SELECTOR_STEP.findall(
                    part
                )
            ]
            for part in css.split(",")
        ]

    def all(self, scope: Element) -> Iterator[Element]:
        """Return the matching descendants of ``scope`` in document order, without duplicates."""
        if len(self.paths) == len(self.paths[0]) == 1:
            return _match_selector_step(scope, *self.paths[0][0])
        matches = set()
        for path in self.paths:
            path_matches = {scope}
            for step in path:
                path_matches = {
                    element
                    for parent in path_matches
                    for element in _match_selector_step(parent, *step)
                }
            matches |= path_matches
        return filter(matches.__contains__, scope.iter())

    def first(self, scope: Element) -> Element | None:
        """Return the first matching descendant of ``scope``, or ``None`` if there is no match."""
        return next(self.all(scope), None)


def _match_selector_step(
    parent: Element,
    children_only: bool,
    tag: str | None,
    id_: str,
    classes: set,
    attribute: str,
) -> Iterator[Element]:
    for element in parent.findall(tag or "*") if children_only else parent.iter(tag):
        if (
            (not id_ or element.get("id") == id_)
            and (not classes or classes.issubset(element.get("class", "").split()))
            and (not attribute or element.get(attribute) is not None)
            and element is not parent
        ):
            yield element
