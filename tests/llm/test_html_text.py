"""Tests for HTML-to-text rendering. All pages are synthetic; many are deliberately malformed."""

import html
import random
import re

import pytest

from faretally.llm.html_text import extract_text, render_html
from faretally.llm.queries import page_texts
from tests.llm.corpora import (
    assert_passes_columns_through,
    read_records,
    make_corpus_df,
)
from tests.support import get_query_plan, collect_rows

SPACING_CASES = {
    "<h1>Title</h1><p>One\n  two <b> three</b>four</p>": "Title\n\nOne two threefour",
    "a<div>b</div><div><div>c</div></div>d": "a\nb\nc\nd",
    "<p>a<br>b<br><br>c<br><p>d<hr>e<br/>f</br>g": "a\nb\n\nc\n\nd\n\ne\nf\ng",
    "x<pre>\n  a  b\r\n\n c</pre>y": "x\n\n  a  b\n\n c\n\ny",
    "<blockquote>a<p>b</blockquote>": "  a\n\n  b",
    "&lt;a&gt; &amp;&nbsp;&nbsp;&#233; 1 < 2 &copy": "<a> &  é 1 < 2 ©",
    '<div style="display:inline">a</div>b<i style="display: block">c</i>': "ab\nc",
    '<p style="white-space: pre-line">a   b \n  <b>c\nd</b>': "a b\nc\nd",
    "<textarea><b>a</b>  &amp;</textarea><xmp><i> &amp;</xmp>": "<b>a</b>  &\n\n<i> &amp;",
    "a <textarea><never closed": "a <never closed",
}
IMPLIED_TAG_CASES = {
    "<head><title>t</title><p>a<p>b<div>c</div>": "a\n\nb\n\nc",
    "<p><b>a<p>b</b>c</p>d</p>e": "a\n\nbc\n\nd\n\ne",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "<p hidden>a<p>b<li hidden>c<li>d": "b\n\n- d",
    "<b>a<p>b</b>c</p></div></span>d": "a\n\nbc\n\nd",
    "<h1>a</h2>b<td>c</td>": "a\n\nbc",
    "<select><option>a<option>b</select>": "a\nb",
}
VISIBILITY_CASES = {
    '<script>var t="</p>";</script><style>p{}</style><!-- no -->a': "a",
    '<div hidden><p>x</div><p style="color:red; DISPLAY : none">x</p>a': "a",
    '<p style="visibility:hidden">x<b style="visibility:visible">a</b>x': "a",
    "<details><summary>a</summary>x</details><details open>b</details><dialog>x</dialog>": "a\nb",
    "<template><p>x</template><noscript><div>x</noscript><p aria-hidden=true>a": "a",
    "<span hidden><span>x</span>x</span>a<![if x]>b<![junk]>c": "abc",
    "a<!-->b<!--->c<!-- x --!>d<!-- x -- > x -->e": "abcde",
    '<p style="display:none !important;display:block">x<p style="/* ; */display:none">x<p>a': "a",
    '<p hidden style="display: block">a': "a",
    "<b hidden><p>x</b>a</p>b": "a\n\nb",
    '<body style="display: none">a': "a",
    "a<!-- never closed": "a",
    'a<a href="never closed': "a",
}
LIST_CASES = {
    "<ul><li>a<li>b<ul><li>c</ul><li>d<br>e</ul>f": "- a\n- b\n  - c\n- d\n  e\n\nf",
    "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=3>d</ol>": "9. a\n10. b\n    c\n3. d",
    "<ol reversed><li>a<li hidden>x<li>b<ol><li>c</ol><li>d</ol>": "3. a\n2. b\n   1. c\n1. d",
    "<ol type=a start=26><li>a<li>b<li type=A>c<li value=0>d</ol>": "z. a\naa. b\nAB. c\n0. d",
    "<ol type=I start=1994><li>a<li value=4000>b</ol>": "MCMXCIV. a\n4000. b",
    '<ul style="list-style: none"><li>a<li style="list-style-type: lower-roman">b': "a\nii. b",
    "<ul type=square><li>a</ul>": "- a",
}
TABLE_CASES = {
    "<table><tr><th>Name<th>Qty<tr><td>Apple pie<td align=right>3</table>": (
        "Name       Qty\nApple pie    3"
    ),
    "<table><td>漢字<td>a<tr><td>b<td>c</table>": "漢字  a\nb     c",
    "<table><tr><td colspan=2>wide cell<td>z<tr><td>a<td>b<td>c</table>": (
        "wide cell  z\na  b       c"
    ),
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<br>d<td>e</table>": "a  b\n   c  e\n   d",
    "<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>": "a  b\n   c\n   d",
    "<table><tfoot><tr><td>c<tbody><tr><td>b<thead><tr><td>a</table>": "a\nb\nc",
    "<table align=right><tr align=right><td>a<tr><td>b<tr><td>ccc</table>": "  a\nb\nccc",
    "<table><caption>c</caption><thead><tr><td>a<tbody><tr><td>b</td>s</table>": "c\ns\na\nb",
    "<table><tr><td><table><td>a<td>b</table><td>c<tr><td>d<td>e</table>": "a  b  c\nd     e",
    f"<table><tr><td>menu<br>more<td>{'x' * 90}</table>": f"menu\nmore\n{'x' * 90}",
}
ALL_CASES = (
    SPACING_CASES | IMPLIED_TAG_CASES | VISIBILITY_CASES | LIST_CASES | TABLE_CASES
)


@pytest.mark.parametrize("page, text", ALL_CASES.items())
def test_renders_expected_text(page, text):
    assert render_html(page) == text


def test_malformed_html_preserves_all_words():
    tags = "p div b li ul ol table tr td th tbody caption pre h1 br a form dd select option".split()
    markup = (
        [f"<{tag}>" for tag in tags] * 2
        + [f"</{tag}>" for tag in tags]
        + ["<td colspan=99>"]
    )
    for seed in range(300):
        rng = random.Random(seed)
        page = "".join(
            f"{''.join(rng.choices(markup, k=2))} w{i} " for i in range(seed)
        )
        assert sorted(map(int, re.findall(r"w(\d+)", render_html(page)))) == list(
            range(seed)
        )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<blockquote>", "<table><td>", "<table>"]
)
def test_handles_deeply_nested_tags(opening):
    assert render_html(f"{opening}x " * 3000).count("x") == 3000


@pytest.mark.parametrize(
    "hidden", ["<b hidden><div>y</b>", "<div><span hidden><i>y<u>y</span>"]
)
def test_hidden_element_closes_at_any_depth(hidden):
    assert render_html(f"{hidden}x " * 1000).split() == ["x"] * 1000


def test_handles_oversized_numeric_character_references():
    assert render_html(f"a&#{'9' * 5000};&#{'0' * 5000}98;") == "a\ufffdb"


def test_sample_pages_preserve_visible_words_in_order(spark, sample_dir):
    result_df = page_texts(spark, sample_dir)
    texts = dict(collect_rows(result_df.select("page_id", "text")))
    for page in read_records(sample_dir, "pages"):
        body = page["html"].partition("<body>")[2].replace("<li>", " - ")
        assert (
            texts[page["page_id"]].split()
            == html.unescape(re.sub("<.*?>", " ", body)).split()
        )
    assert "Exchange" not in get_query_plan(result_df)


def test_handles_nulls_duplicates_and_long_pages(spark):
    pages = [(1, None, None), (2, None, ""), *[(None, None, "<p>a")] * 2]
    pages.append((3, "", "<p>ab" * 100_000))
    texts = [
        text
        for text, in collect_rows(
            extract_text(make_corpus_df(spark, "pages", pages)).select("text")
        )
    ]
    assert texts == [None, "", "a", "a", "\n\n".join(["ab"] * 100_000)]
    assert extract_text(make_corpus_df(spark, "pages", [])).collect() == []


def test_other_columns_pass_through(spark):
    assert_passes_columns_through(
        extract_text, make_corpus_df(spark, "pages", [(1, "", "<p>a")]), ["text"]
    )
