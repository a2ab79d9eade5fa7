"""Tests for HTML text extraction. The pages are synthetic and many are deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.html_layout import Layout
from kerbline.llm.html_text import render_pages
from kerbline.llm.html_tree import Document

SPACING_CASES = {
    "<h1>Title</h1><p>One\n  two</p><div>a</div><div><div>b</div></div>c": (
        "Title\n\nOne two\n\na\nb\nc"
    ),
    "un<b>bro</b>ken <i> and </i> spaced": "unbroken and spaced",
    "a<br>b <br><br> c</br>d<hr>e": "a\nb\n\nc\nd\n\ne",
    "<pre>\n  x = 1\n\n  y <b>=</b> 2</pre>after": "  x = 1\n\n  y = 2\n\nafter",
    "1 &lt; 2 < 3&nbsp;&amp &#x263A; &unknown;": "1 < 2 < 3\xa0& ☺ &unknown;",
    "<blockquote><p>a<p>b</blockquote>": "  a\n\n  b",
    '<div style="display: inline">a</div>b<span style="DISPLAY:block">c</span>': "ab\nc",
}
IMPLIED_TAG_CASES = {
    "<p hidden>a<p>b<div>c</div>": "b\n\nc",
    "<p><b>bold<br><p>next": "bold\n\nnext",
    "a</p>b</div>c": "a\n\nbc",
    "<head><title>T</title><meta charset=utf-8>body at once</body></html> and on": (
        "body at once and on"
    ),
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "<dl><dt>term<dd>meaning<dt>other</dl>": "term\n  meaning\nother",
    "<b><p>one</b> line</p>": "one line",
    "<select><option>a<option hidden>b<option>c</select>": "a\nc",
    "<a href='x>y' title=\"<p>\">link</a><a hidden>a<a>b": "linkb",
    "<td>no</td><td>table</td> cut <a href='": "notable cut",
}
VISIBILITY_CASES = {
    '<script>var t = "</p><!--";</SCRIPT >a<style>p {}</style><!-- <p>b --><?xml c?>d': "ad",
    "<template><p>a</template><noscript>b</noscript>c<script>never closed": "c",
    '<div style="color: red; display:none">a<p>b</p></div>c': "c",
    '<p style="visibility:hidden">a<b style="visibility: visible">b</b><i>c</i>': "b",
    "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>": (
        "a\nc\nd"
    ),
    "<dialog>a</dialog><dialog open>b</dialog><svg><title>c</title><g/><text>d</text></svg>": (
        "b\nd"
    ),
    "<style>/* x */ .a, #b, i.c {display: none} @media print {.d {display: none}}</style>"
    '<b class="z a">1</b><b id=b>2</b><i class=c>3</i><b class=c>4</b><b class=d>5</b>'
    '<b class=a style="display:inline">6</b>': "456",
}
LIST_CASES = {
    "x<ul><li>a<li>b<ul><li>c</ul><li>d<br>e</ul>y": "x\n\n- a\n- b\n  - c\n- d\n  e\n\ny",
    "<ol start=9><li>a<li hidden>b<li>c<br>d<li value=3>e<li>f</ol>": (
        "9. a\n10. c\n    d\n3. e\n4. f"
    ),
}
TABLE_CASES = {
    "<table><tr><th>name<th>n<tr><td>a<td>1<tr><td>longer<td>22</table>": (
        "name    n\na       1\nlonger  22"
    ),
    "<table><td>a<br>bb<td>c<tr><td><td>d</table>": "a   c\nbb\n    d",
    "<table><tr><td colspan=2>wide cell<td>x<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e</table>": (
        "wide cell  x\na  b       c\n   d       e"
    ),
    "<table>stray<caption>Cap</caption><thead><td>文字<td>x<tbody><td>ab<td>y</table>": (
        "stray\nCap\n文字  x\nab    y"
    ),
    "<table><td><table><td>a<td>b<tr><td>c<td>d</table><td>e</table>": "a  b  e\nc  d",
}
CASES = SPACING_CASES | IMPLIED_TAG_CASES | VISIBILITY_CASES | LIST_CASES | TABLE_CASES

TAGS = "a b blockquote caption dd div form h1 li ol p pre table tbody td tr ul".split()
MARKUP = st.sampled_from(
    [*(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")), "<br>", "word"]
)


def extract_text(html):
    return Layout(Document(html)).text()


@pytest.mark.parametrize("html", CASES)
def test_rendering(html):
    assert extract_text(html) == CASES[html]


@given(st.lists(MARKUP, max_size=60))
@settings(max_examples=500)
def test_tag_soup_preserves_visible_word_count(parts):
    assert extract_text("".join(parts)).count("word") == parts.count("word")


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<table><td>x",
        "<ul><li>x",
        "<b>x</i>",
        "x<",
        "x<!",
        "<td colspan=999>x",
    ],
)
def test_deep_nesting_takes_linear_time(unit):
    start_time = time.process_time()
    text = extract_text("<table>" + unit * 10_000)
    assert text.count("x") == (1 if unit.startswith("x<") else 10_000)
    assert time.process_time() - start_time < 10


def test_oversized_character_reference_becomes_replacement_character():
    assert extract_text("a&#" + "9" * 5000 + ";b") == "a\ufffdb"


def test_edge_case_rows(spark):
    page = "<title> A\n title </title><p>text"
    long_page = "<p>word" * 300_000
    rows = [
        (1, page, "own", 7),
        (1, page, "own", 7),
        (None, None, None, None),
        (2, "", "", 7),
    ]
    rows.append((3, long_page, "", 7))
    pages = spark.createDataFrame(rows, ["page_id", "html", "text", "found"])
    result_df = (
        render_pages(pages)
        .select("page_id", "found", "title", "text")
        .orderBy("page_id")
    )
    assert result_df.collect() == [
        (None, None, "", ""),
        (1, 7, "A title", "text"),
        (1, 7, "A title", "text"),
        (2, 7, "", ""),
        (3, 7, "", "\n\n".join(["word"] * 300_000)),
    ]
    assert render_pages(pages.limit(0)).collect() == []
