"""Test that the HTML parser builds the same trees as browsers. The malformed markup here is synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from listing_ledger.operators.markup import Selector, parse_html, get_text


def format_element_tree(element) -> str:
    content = (element.text or "") + "".join(
        f"{format_element_tree(child)}{child.tail or ''}" for child in element
    )
    return f"{element.tag}({content})"


def select_texts(html: str, css: str) -> list[str]:
    return [get_text(element) for element in Selector(css).all(parse_html(html))]


@pytest.mark.parametrize(
    ("html", "tree"),
    [
        ("<UL><LI>a<li>b</ul>c", "ul(li(a)li(b))c"),
        ("<li>a<ul><li>b</ul>c<li>d", "li(aul(li(b))c)li(d)"),
        ("<li><div><span>a<li>b", "li(div(span(a)))li(b)"),
        ("<p>a<p>b<div>c</div>", "p(a)p(b)div(c)"),
        ("<dl><dt>a<dd>b<dt>c</dl>", "dl(dt(a)dd(b)dt(c))"),
        (
            "<table><tbody><tr><td>a<td>b<tr><td>c</table>d",
            "table(tbody(tr(td(a)td(b))tr(td(c))))d",
        ),
        (
            "<div><table><tbody><tr><td>a</div>b</table></div>",
            "div(table(tbody(tr(td(ab)))))",
        ),
        ("<div><td>a</td></div>", "div(a)"),
        ("a<br>b<img src=x></img>c", "abr()bimg()c"),
        ("<div/>a", "div(a)"),
        ("<svg><path/>a</svg>", "svg(path()a)"),
        (
            "<svg><title/><style /><script/></svg><p>a",
            "svg(title()style()script())p(a)",
        ),
        ("<math><title/></math>a<title/><p>b</title>c", "math(title())atitle(<p>b)c"),
        (
            "<table><tbody><tr><td>a</td><i>b</i></tr><p>c<tr><td>d</table>",
            "i(b)p(c)table(tbody(tr(td(a))tr(td(d))))",
        ),
        (
            "<table><tbody><tr><td>a</td></tr>b</table>",
            "#text(b)table(tbody(tr(td(a))))",
        ),
        ("<table><table></table>a", "table()table()a"),
        ("<span><div>a</span>b</div>c", "span(div(ab)c)"),
        ("<div><span>a</div>b</span>", "div(span(a))b"),
        ("<h1>a</h2>b", "h1(a)b"),
        ("<a>1<a>2", "a(1)a(2)"),
        ("<p><b>1<p>2</b>3", "p(b(1))p(b(2)3)"),
        ("<b><i>1</b>2</i>3", "b(i(1))i(2)3"),
        (
            "<table><tbody><tr><td><a>1<td>2</table>3",
            "table(tbody(tr(td(a(1))td(2))))3",
        ),
        ("<body><div>a</body>b", "body(div(ab))"),
        ("a<!-- <b> -->b<!-->c<!DOCTYPE x>d<!-- open <i>", "abcd"),
        ("<script>'<b></p>'</SCRIPT >a<style><i></style>", "script()astyle()"),
        ("<title><b>&amp;</title>", "title(<b>&)"),
        ("1 < 2 <3 &lt;b&gt; &copy &#x27;", "1 < 2 <3 <b> © '"),
        ("a\r\nb\rc", "a\nb\nc"),
        ("<div>a<a href='cut>off", "div(a)"),
        ("", ""),
    ],
)
def test_parse_html_builds_expected_tree(html, tree):
    assert format_element_tree(parse_html(html)) == f"html({tree})"


def test_formatting_end_tag_inside_block_does_not_close_block():
    assert select_texts("<b><div>1</b>2</div><p>3</p>", "div, b > p") == ["12"]


def test_attributes():
    html = """<A HREF = '?a=1&amp;b=2&copy=3&region=4&#65;' href=second Class=x title="a>b" data-x=it's hidden>"""
    expected = {
        "href": "?a=1&b=2&copy=3&region=4A",
        "class": "x",
        "title": "a>b",
        "data-x": "it's",
        "hidden": "",
    }
    assert parse_html(html)[0].attrib == expected


@pytest.mark.parametrize(
    "source",
    [
        "<!-- <script>a</script> --> b",
        "<!-- <script> --> a",
        "<!--> <script> a",
        "<!-- a",
        "<!-- <SCRIPT >a</script>b",
    ],
)
def test_script_ends_at_matching_end_tag(source):
    page = parse_html(f"<script>{source}</script><p>after")
    assert (page[0].get("#content"), get_text(page)) == (source, "after")


@pytest.mark.parametrize("spans", [500, 600, 5_000, 200_000])
def test_end_tag_closes_any_number_of_open_elements(spans):
    assert select_texts(f"<ul><li>a{'<span></i>' * spans}</ul><li>footer", "ul li") == [
        "a"
    ]


def test_many_self_closing_svg_tags_parse_in_linear_time():
    assert select_texts("<svg><title/></svg>" * 100_000 + "<a>link</a>", "a") == [
        "link"
    ]


def test_truncated_script_preserves_source():
    assert parse_html("<script>a &amp; <b>")[0].get("#content") == "a &amp; <b>"


@pytest.mark.parametrize(
    ("css", "found"),
    [
        ("i.a", ["1", "3"]),
        (".a.b", ["3"]),
        ("#top > i", ["1", "4"]),
        ("div i", ["1", "2", "3", "4"]),
        ("i[title], div div > i.a", ["3", "4"]),
        ("p", []),
    ],
)
def test_selectors(css, found):
    html = "<div id=top><i class=a>1</i><div><i class='a-b A'>2</i><i class='b\ta'>3</i></div><i title>4</i></div>"
    assert select_texts(html, css) == found


@pytest.mark.parametrize("css", ["", "a,", "a:hover", "a + b", "a[href=x]", "a >"])
def test_unsupported_selectors_raise_value_error(css):
    with pytest.raises(ValueError, match="unsupported selector"):
        Selector(css)


TAGS = [
    "a",
    "b",
    "body",
    "div",
    "html",
    "li",
    "p",
    "script",
    "span",
    "svg",
    "table",
    "td",
    "tr",
    "ul",
]
MARKUP_TOKENS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<",
    "</",
    ">",
    "<!--",
    "-->",
    "'",
    "=",
    " ",
    "x",
]


@given(st.lists(st.sampled_from(MARKUP_TOKENS) | st.text(max_size=3), max_size=60))
def test_arbitrary_markup_parses_without_error(tokens):
    assert parse_html("".join(tokens)).tag == "html"


@given(
    st.lists(
        st.sampled_from(
            [token for token in MARKUP_TOKENS[: 2 * len(TAGS)] if "script" not in token]
        ),
        max_size=60,
    )
)
def test_arbitrary_tag_nesting_preserves_text(tags):
    assert get_text(parse_html("x".join(tags))) == "x" * max(len(tags) - 1, 0)


def test_deep_nesting():
    assert select_texts("<div>" * 100_000 + "<i>deep</i>", "i") == ["deep"]
