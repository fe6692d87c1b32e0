from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs
from tallyhouse.llm.html_extraction import extract_visible_text, extract_page_text
from tallyhouse.sources.local import create_local_df
from tests.llm.corpora import bag, with_conflicting_columns

# Synthetic HTML pages, some deliberately malformed.
LAYOUT_CASES = {
    "<h1>One</h1><p>Two<p>Three<div>Four</div><div>Five</div>": "One\n\nTwo\n\nThree\n\nFour\nFive",
    "a \r\n\t b<b> c </b> <i>d</i>e&nbsp;&nbsp;f": "a b c de\xa0\xa0f",
    "a<br>b <br> <br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<pre>\n x  y\n\n  z</pre>after": " x  y\n\n  z\n\nafter",
    "&lt;b&gt; &amp;amp; &copy &#x1F600; 1 < 2": "<b> &amp; © 😀 1 < 2",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=3>f</ol><li>g</ul>": (
        "- a\n- b\n  9. c\n     d\n  10. e\n  3. f\n- g"
    ),
    "<ol type=a start=26><li>x<li>y<li value=0>z</ol>": "z. x\naa. y\n0. z",
    "<ol type=I start=1994><li>x<li value=4000>y</ol>": "MCMXCIV. x\n4000. y",
    "<ol reversed type=i><li>x<li>y<li>z</ol>": "iii. x\nii. y\ni. z",
    "<dl><dt>term<dd>sense<dt>next</dl><blockquote>q</blockquote>": "term\n  sense\nnext\n\n  q",
    "<h1>a<h2>b</h2>c": "a\n\nb\n\nc",
    "<h1><b>a</h2>b": "a\n\nb",
    "<span style='display:block'>a</span><p style='display: inline'>b</p>c": "a\nbc",
    "<a title='1 > 0' href=/x/>a</a><!-- <p>no --><?php ?>b<p class=\"cut": "ab",
}
TABLE_CASES = {
    "<table><caption>T<tr><th>Name<th>Qty<tr><td>Rope<td>12<tr><td>Anchors<td>3</table>x": (
        "T\nName     Qty\nRope     12\nAnchors  3\n\nx"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>long one<tr><td><td>d<td>e</table>": (
        "a  b  c\n   long one\n   d  e"
    ),
    "<table><tr><td>a<br>bb<td>c<tr><td>漢字<td>d</table>": "a     c\nbb\n漢字  d",
    "<table><tr><td><table><tr><td>a<td>b</table><td>c</table>": "a  b  c",
    "<table><tr><td>a<td hidden>no<td>b</tr>stray<tr hidden><td>no</table>": "stray\na  b",
}
VISIBILITY_CASES = {
    '<head><title>no</title><style>p{}</style><script>x="</p><p>no"</script>yes': "yes",
    "<p hidden>no<p>yes<template><p>no</template><noscript>no</noscript>": "yes",
    "<ul><li STYLE='color:red; DISPLAY : none'>no<li class='hidden' aria-hidden=true>yes": "- yes",
    "<div style=visibility:hidden>no<b style='visibility:visible'>yes</b></div>": "yes",
    "<details><summary>a</summary>no</details><details open>b</details><dialog>no</dialog>": "a\nb",
    "<svg/>a<svg><path/><text>no</text></svg>b<script>never closed": "ab",
    "a<svg><title/><style/><script href='x.js'/></svg>b": "ab",
    "a<svg><title>never closed</svg>b": "ab",
    "a<svg><g><path d=x><p>b": "a\n\nb",
    "a<svg><foreignObject><div>no</div></foreignObject></svg>b": "ab",
    "<svg><style>b{display:none}</style></svg><b>no</b>yes": "yes",
    "<math><mi>x</mi><mspace/><mo>=</mo><mn>1</mn><annotation>no</annotation></math>": "x=1",
}
# Stylesheet -> expected visible text when it is applied to STYLED_HTML.
STYLED_HTML = "<div><b class='x y'>a</b> <i class=x id=k>b</i> <b>c</b></div>"
STYLESHEET_CASES = {
    ".x{display:none}": "c",
    "@import 'b{}'; /* b{display:none} */ B.x , #other { color: red; DISPLAY : none }": "b c",
    ".x{display:none} .x.y{display:block} b{display:inline}": "a c",
    "#k{display:inline} .x{display:none}": "b c",
    "#k{display:inline} .x{display:none !important}": "c",
    ".x{display:none} .y{display:inline}": "a c",
    "div{visibility:hidden} i{visibility:visible}": "b",
    "nav .x, b:empty, b::after, i[lang], b:not(.y, .z), body{display:none}": "a b c",
    "@media print{.x{display:none}} i{display:none}": "a c",
    ".x{display:none} @media (min-width: 9em){div > .y{display:inline}}": "a c",
    "}} b{display:none} i{": "b",
}


@pytest.mark.parametrize(
    ("html", "text"),
    [*LAYOUT_CASES.items(), *TABLE_CASES.items(), *VISIBILITY_CASES.items()],
)
def test_rendering(html, text):
    assert extract_page_text(html)[1] == text


@pytest.mark.parametrize(("sheet", "text"), STYLESHEET_CASES.items())
def test_stylesheets_remove_only_unambiguously_hidden_text(sheet, text):
    assert extract_page_text(f"<style>{sheet}</style>{STYLED_HTML}")[1] == text
    assert extract_page_text(f"{STYLED_HTML}<p><style>{sheet}")[1] == text
    assert (
        extract_page_text(f"<style media=print>{sheet}</style>{STYLED_HTML}")[1]
        == "a b c"
    )


def test_inline_style_overrides_stylesheet():
    assert (
        extract_page_text(
            "<style>p{display:none}</style><p>no<p style=display:block>yes"
        )[1]
        == "yes"
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"{}()[].#,;:@'\"/* p", "display:none", "<title>", "</style>"])
    )
)
def test_malformed_stylesheet_does_not_break_rendering(fragments):
    assert extract_page_text(f"yes <style>{''.join(fragments)}")[1].startswith("yes")


_TAGS = (
    "p div b a ul ol li table tr td th tbody caption dl dd h1 pre br blockquote".split()
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")])
    )
)
def test_nested_visible_tags_never_drop_or_duplicate_words(tags):
    _, text = extract_page_text("".join(f"{tag} w{i}w " for i, tag in enumerate(tags)))
    assert all(text.count(f"w{i}w") == 1 for i in range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deep_nesting_preserves_all_text(opening):
    assert extract_page_text(f"{opening}x " * 3000)[1].count("x") == 3000


def test_layout_table_is_rendered_cell_by_cell():
    article_lines = [f"line {i}" for i in range(21)]
    html = (
        f"<table><td>Home<br>News<td>{'<br>'.join(article_lines)}<tr><td>a<td>b</table>"
    )
    assert extract_page_text(html)[1].split("\n") == [
        "Home",
        "News",
        *article_lines,
        "a  b",
    ]


@pytest.mark.parametrize(
    "html",
    [
        "<table>" + f"<td>{'x' * 80}" * 1000 + "<td>" + "y<br>" * 2000,
        f"<table><td>{'x' * 80}<td>" * 42 + "y<br>" * 2000,
        "<table>" + f"<td rowspan=100>{'x' * 80}" * 1000 + "<tr><td>y" * 99,
    ],
    ids=["wide and tall", "nested", "pushed aside"],
)
def test_table_padding_is_bounded(html):
    _, text = extract_page_text(html)
    assert len(text) < 2 * len(html)
    assert (text.count("x"), text.count("y")) == (html.count("x"), html.count("y"))


def test_out_of_range_numbers_and_unclosed_quotes():
    assert extract_page_text("a&#" + "9" * 5000 + ";b")[1] == "a�b"
    assert (
        extract_page_text("<table><td colspan=99999999999 rowspan=-1>a<td>b")[1]
        == "a  b"
    )
    assert extract_page_text("x" + "<a b='" * 50_000)[1] == "x"


def test_edge_case_rows_and_empty_table(spark):
    long_html = "<p>word" * 50_000
    pages = [
        (1, None),
        (2, ""),
        (None, "<title> A \n B </title>c"),
        (4, long_html),
        (4, long_html),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, pages, "page_id bigint, html string")
    )
    df = df.withColumnsRenamed({"key": "text", "rank": "title"})
    actual = (
        extract_visible_text(df).select("page_id", "title", "text", "fields").collect()
    )
    expected = [(1, None, ""), (2, None, ""), (None, "A B", "c")]
    expected += [(4, None, "\n\n".join(["word"] * 50_000))] * 2
    assert bag(actual) == bag((*row, "mine") for row in expected)
    assert extract_visible_text(df.limit(0)).collect() == []


def test_job_on_sample_pages(spark, sample_dir):
    rows = jobs.page_texts(spark, sample_dir).collect()
    assert len(rows) == jobs.read_table(spark, sample_dir, "pages").count()
    for row in rows:
        assert row.text.startswith("- ") and "©" in row.text
        assert (
            "track(" not in row.text
            and "margin:0" not in row.text
            and "<p>" not in row.text
        )
