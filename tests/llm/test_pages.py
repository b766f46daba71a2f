"""Tests for URL filtering and HTML text extraction. All URLs and pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs, jobs_sql
from holdfast.llm.html_text import extract_text, render_html
from holdfast.llm.url_rules import UrlRule, UrlTrie, apply_url_rules
from tests.llm.corpora import by_id, make_documents_df, generate_long_text
from tests.support import assert_same_rows, load, run_sql

hosts = st.text("ab.", max_size=5)
paths = st.text("xy/", max_size=5)
rules = st.builds(UrlRule, st.sampled_from(["allow", "block"]), hosts, paths)

URLS = {
    None: ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "HTTP://WWW.Example.ORG/es/A?x=/de/": (
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/19#top": (
        "example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/es": ("example.org", "/es", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://example.org?u=http://a.com/de/": ("example.org", "", None, "allow"),
    "http://É.com/de/\n"
    + "x/" * 9999: ("É.com", "/de/\n" + "x/" * 9999, "com/de/", "block"),
}

PAGES = {
    "<title>t</title><h1>A</h1>b <i>c</i>\n d<p>e<p>f<div>g</div>h": "A\n\nb c d\n\ne\n\nf\n\ng\nh",
    "a<br>b<br><br>c</p>d": "a\nb\n\nc\n\nd",
    '<script>"</p><b>"</script><style>p{}</style><!-- <p>x -->a &amp;&lt; 1 < 2': "a &< 1 < 2",
    "<p hidden>a<p style='DISPLAY: none'>b<p>c<template><p>d</template><dialog>e</dialog>": "c",
    '<div style="visibility:hidden">a<b style="visibility:visible">b</b></div>': "b",
    "<p><b hidden>a<p>b</b>c": "c",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=1>f</ol></ul>": (
        "* a\n* b\n  9. c\n     d\n  10. e\n  1. f"
    ),
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "<pre>\n a\n\n  b</pre>c": " a\n\n  b\n\nc",
    "<table><caption>T<th>name<th>n<tr><td>a<br>b<td>10<tr><td><td>2</table>z": (
        "T\nname  n\na     10\nb\n      2\n\nz"
    ),
    "<table><tr><td colspan=2>wide cell<td>c<tr><td rowspan=2>a<td>b<td>d<tr><td>e</table>": (
        "wide cell  c\na  b       d\n   e"
    ),
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table></table>": "a  b   c\n   dd  e",
    f"<table><td>{'w' * 200}<td>x</table>": f"{'w' * 200}\nx",
    '<a title="x > y">a</a><svg><title/><g/></svg>b<img alt="c">&#'
    + "9" * 5000: "ab\ufffd",
    "<div><b>" * 5000 + "deep": "deep",
    "a<b c='" + "<a " * 50_000: "a",
}


@settings(deadline=None, max_examples=500)
@given(st.lists(rules, max_size=30), hosts, paths)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matches = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    expected = max(matches, key=UrlRule.precedence, default=None)
    assert UrlTrie(rules).longest_match(host, path) == expected


def test_url_rules_handle_edge_cases_and_duplicates(spark):
    pages_df = make_documents_df(spark, [*URLS] * 2, ids=[*range(len(URLS))] * 2)
    rows = by_id(apply_url_rules(pages_df, jobs.URL_RULES, url="text"))
    actual = [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]
    assert actual[::2] == actual[1::2] == [*URLS.values()]


def test_blocks_on_conflicting_rules_and_supports_default_block(spark):
    pages_df = make_documents_df(spark, ["x://a.org/", "x://b.org/", "x://c.org"])
    url_rules = [("allow", "a.org", "/"), ("block", "A.org", "/"), ("allow", "c.org")]
    rows = by_id(apply_url_rules(pages_df, url_rules, default="block", url="text"))
    assert [row["verdict"] for row in rows] == ["block", "block", "allow"]


def test_url_verdicts_job_matches_reference_sql(spark, large_data):
    expected = run_sql(large_data, jobs_sql.URL_VERDICTS)
    assert_same_rows(jobs.url_verdicts(spark, large_data), expected)


@pytest.mark.parametrize("page", PAGES, ids=range(len(PAGES)))
def test_renders_expected_layout(page):
    assert render_html(page) == PAGES[page]


TAGS = "a b br caption dd div h1 li ol option p pre table tbody td th tr ul".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*(f"<{s}{t}>" for t in TAGS for s in ("", "/")), *"xxxx \n"])
    )
)
def test_preserves_text_in_malformed_html(parts):
    assert render_html("".join(parts)).count("x") == parts.count("x")


def test_extract_text_handles_null_empty_long_and_duplicate_pages(spark):
    sources = [None, "", "<p>", f"<p>{generate_long_text()}", "a", "a"]
    pages_df = make_documents_df(spark, sources, ids=[*range(5), 4])
    rows = by_id(extract_text(pages_df, html="text", text="result"))
    assert [row["result"] for row in rows] == [
        None,
        "",
        "",
        generate_long_text(),
        "a",
        "a",
    ]


def test_page_texts_job_preserves_visible_characters_in_order(spark, medium_data):
    pages = load(medium_data, "pages").sort_values("page_id")["html"]
    for row, page in zip(
        by_id(jobs.page_texts(spark, medium_data), "page_id"), pages, strict=True
    ):
        visible_text = html.unescape(
            re.sub("<[^>]*>", "", page.partition("</head>")[2])
        )
        assert re.sub(r"[\s*]", "", row["text"]) == re.sub(r"[\s*]", "", visible_text)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        by_id(apply_url_rules(empty_df, [], url="text"))
        == by_id(extract_text(empty_df, "text"))
        == []
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<b><p>one</b> two</p>three", "one two\n\nthree"),
        ("<font><ol><li>one</font> two<li>three</ol>", "1. one two\n2. three"),
        ("<b><div hidden>one</b> two</div>three", "three"),
        ("<b hidden>one<p>two</b>three</p>", "three"),
        ("<b><i hidden><p>one</b>two</i>three", "three"),
        ("<span><div hidden>one</span>two</div>three", "three"),
        ("<video><p>no player</video>one", "one"),
        (
            "<ol><li>one<ul><li>two</li></li><li>three</ul></ol>",
            "1. one\n   * two\n   * three",
        ),
        ("<pre>one\rtwo\r\nthree</pre>", "one\ntwo\nthree"),
    ],
)
def test_misplaced_end_tags_do_not_split_blocks(page, text):
    assert render_html(page) == text


def test_misnested_tags_do_not_drop_or_reorder_words():
    rng = random.Random(8)
    tag_names = ("a", "b", "i", "span", "div", "p", "section")
    for end_tag_rate in (0.1, 0.3, 0.5) * 20:
        words = [f"w{n}" for n in range(600)]
        tags = (
            f"<{'/' * (rng.random() < end_tag_rate)}{rng.choice(tag_names)}>"
            for _ in words
        )
        assert render_html(" ".join(map(str.__add__, tags, words))).split() == words


def test_padding_is_bounded_for_wide_and_tall_table():
    page = "<table><tr>" + "<td>cell" * 2000 + "<td>" + "line<br>" * 2000
    text = render_html(page)
    assert len(text) < len(page)
    assert text.split() == ["cell"] * 2000 + ["line"] * 2000
