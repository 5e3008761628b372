import re
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brandweave.llm.html_text import extract_text, render
from brandweave.llm.queries import page_texts
from tests.llm.corpora import create_df_with_clashing_columns
from tests.support import bag, records, rows

HTML_CASES = {
    "white space collapses": ("  a \n <b> b</b>c<i> </i> d ", "a bc d"),
    "blocks": (
        "<h1>a</h1><div>b</div><div><div>c</div></div><p>d</p><p></p><p>e",
        "a\n\nb\nc\n\nd\n\ne",
    ),
    "line breaks": ("a<br>b<br><br>c</br>d<hr>e", "a\nb\n\nc\nd\n\ne"),
    "implied paragraph ends": ("<p hidden>a<p>b<p hidden>c<div>d</div>", "b\n\nd"),
    "stray end tags": ("a</div>b</p>c</b></table>", "ab\n\nc"),
    "misnested inline": ("<b><p>a</b>b</p>c", "ab\n\nc"),
    "head without tags": (
        "<title>a</title><meta x=1><script>'</p><p>'</script>b<!-- <p>c -->",
        "b",
    ),
    "unclosed comment": ("a<!-- b", "a"),
    "entities": (
        "&lt;a&gt;&nbsp;&nbsp;&amp;amp; &#x1F600; &copy 1 < 2",
        "<a>  &amp; 😀 © 1 < 2",
    ),
    "quoted brackets": ("<a title='>' href=/x/>a</a>", "a"),
    "hidden": (
        "<p hidden>a</p><p STYLE='Display : None'>b</p><template>c</template><dialog>d</dialog>e",
        "e",
    ),
    "visibility": (
        "<div style='visibility:hidden'>a<b>b</b><i style='visibility:visible'>c</i></div>",
        "c",
    ),
    "style sheets": (
        "<style>#k{display:block} .x,i{display:none} @media print{b{display:none}}</style>"
        "<p class='y x'>a<p class=x id=k>b<i>c</i><b>d</b>",
        "bd",
    ),
    "compound selectors": (
        "<style>.t.on{display:block}.t{display:none}</style><p class=t>a<p class='on t'>b",
        "b",
    ),
    "descendants and children": (
        "<style>nav i,div>b{display:none}</style><nav><u><i>a</i></u></nav><div><b>b</b><i><b>c</b></i></div>",
        "c",
    ),
    "classes of the root": (
        "<html class=plain><style>body,p{display:none} .plain body>p{display:block}</style><p>a</p><div><p>b</div>",
        "a",
    ),
    "attribute selectors": (
        "<style>[x],[y='1']{display:none}</style><p x>a<p y=1>b<p y=2>c",
        "c",
    ),
    "important": (
        "<style>p{display:block !important}#k{display:none}</style><p id=k style=display:none>a",
        "a",
    ),
    "doubtful rules only reveal": (
        "<style>b,i{display:none} @media (min-width:9em){b{display:inline}u{display:none}} i:not(a,b){display:inline}"
        "b~u,u:empty{display:none}</style><b>a</b><i>b</i><u>c</u>",
        "abc",
    ),
    "rules for other states and media": (
        "<style>@media screen{p{display:none}} p:hover,p::after{display:block}</style>"
        "<style media=print>p{display:block}</style>a<p>b",
        "a",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>",
        "a\nc\nd",
    ),
    "svg": ("<svg><title>a</title><style/><text>b</text></svg>c", "bc"),
    "preformatted": ("a<pre>\n b  c\n\n<b> d</b></pre>e", "a\n\n b  c\n\n d\n\ne"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li><li>e</ul>f",
        "- a\n  9. b\n     c\n  10. d\n- e\n\nf",
    ),
    "numbering": (
        "<ol reversed><li>a<li>b</ol><ol type=a><li>c<li value=5>d</ol>",
        "2. a\n1. b\n\na. c\ne. d",
    ),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "aligned cells": (
        "<table><td>apple<td align=right>7<tr><th>fig<td>120</table>",
        "apple    7\nfig    120",
    ),
    "wide characters": (
        "<table><tr><td>猫猫<td>a<tr><td>b<td>c</table>",
        "猫猫  a\nb     c",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>longer<tr><td>d<td><td>e</table>",
        "a  b  c\n   longer\nd     e",
    ),
    "cells of several lines": (
        "<table><td>a<br>bb<td><table><td>c<td>d<tr><td>e</table></table>",
        "a   c  d\nbb  e",
    ),
    "table parts out of place": (
        "<table><tfoot><td>z<thead><td>y</td>stray<tbody hidden><td>no<caption>title</table>",
        "stray\ntitle\ny\nz",
    ),
}
TAGS = "a b blockquote br button caption dd div h1 li ol option p pre span table tbody td th tr ul".split()


@pytest.mark.parametrize("html, text", HTML_CASES.values(), ids=HTML_CASES)
def test_renders_html_as_text(html, text):
    assert render(html) == text


@settings(max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [*(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")), *["{}"] * 12]
        ),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(fragments):
    words = [f"w{i}w" for i in range(fragments.count("{}"))]
    assert sorted(
        re.findall(r"w\d+w", render("".join(fragments).format(*words)))
    ) == sorted(words)


@pytest.mark.parametrize(
    "unit",
    ["<div><b>x", "<ul><li>x", "<table><td>x", "x</b><a b='", "x&#" + "9" * 5000],
)
def test_output_size_is_bounded_for_large_and_deeply_nested_pages(unit):
    html = unit * (200_000 // len(unit))
    assert 0 < len(render(html)) < 10 * len(html)


@given(
    st.lists(
        st.sampled_from(
            [*"{}[]()>+~*.#:,;='\\ ", "p", "@media", "display:block", "!important"]
        ),
        max_size=30,
    )
)
def test_malformed_css_does_not_drop_text(fragments):
    assert render(f"<style>{''.join(fragments)}</style><p>a") == "a"


def test_selectors_match_deeply_nested_elements():
    assert (
        render(
            f"<style>nav div b{{display:none}}</style><nav>{'<div><b>x</b>' * 20_000}y"
        )
        == "y"
    )


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    schema = "page_id long, url string, html string"
    pages_df = create_df_with_clashing_columns(
        spark, [(None, None, None), (1, "u", ""), *[(2, "v", "<p>a")] * 2], schema
    )
    assert rows(extract_text(pages_df)) == bag(
        [(None, None, ""), (1, "u", ""), *[(2, "v", "a")] * 2]
    )
    assert extract_text(create_df_with_clashing_columns(spark, [], schema)).isEmpty()


def test_extracted_text_matches_visible_text_of_sample_pages(spark, sample):
    class VisibleTextParser(HTMLParser):
        text = ""

        def handle_data(self, data):
            self.text += "" if self.lasttag in ("title", "style", "script") else data

    text_by_page_id = dict(list(rows(page_texts(spark, sample), "page_id", "text")))
    for page in records(sample, "pages"):
        (parser := VisibleTextParser()).feed(page.html)
        parser.close()
        assert re.sub(r"[\s-]", "", text_by_page_id[page.page_id]) == re.sub(
            r"[\s-]", "", parser.text
        )
