"""Tests for main-text extraction across HTML layouts. The pages are synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from seepmeter.llm import queries
from seepmeter.llm.extraction import extract_main_text, main_text
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, collect_rows

ONE, TWO, THREE = (generate_text(seed, 60) for seed in range(3))
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 8)}</a></li>' for n in range(30))
MALFORMED_HTML_FRAGMENTS = (
    "<p> </p> <li> <td> <tr> <a> </a> <svg> </div> <![ <! < & x".split()
)
LAYOUTS = {
    "semantic elements": (
        f"<header><p>{THREE}</p></header><nav><ul>{LINKS}</ul></nav><article><h1>Title</h1>{BODY}"
        f"<aside>{THREE}</aside><form><p>{THREE}</p></form></article><footer>{THREE}</footer>",
        f"Title {ONE} {TWO}",
    ),
    "no hints at all": (
        f'<div class="a"><ul>{LINKS}</ul></div><div class="b">Buy now, and save.</div>'
        f'<div class="c"><h1>Title</h1><div class="d">{BODY}<h2>More</h2><ul><li>x<li>y</ul>'
        '<p>End.</p></div></div><div class="e"><p>Copyright 2024. All rights reserved.</p></div>',
        f"Title {ONE} {TWO} More x y End.",
    ),
    "a table for layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td class=x>{ONE}<br>{TWO}<tr><td class=y>Help.</table>",
        f"{ONE} {TWO}",
    ),
    "comments longer than the article": (
        f'<div class="post has-comments"><p>{ONE}</p></div><div id="userComments">'
        + f"<article><p>{THREE}</p></article>" * 20
        + f'</div><div class="cookie-notice">{THREE}</div>',
        ONE,
    ),
    "furniture inside the article": (
        f'<article>{BODY}<div class="ad">{THREE}</div><ul>{LINKS}</ul><p hidden>x</p>'
        '<p>Last<span class="ad">a<span>b</span>c</span> <button>Like</button>word.</p>'
        "<table><tr><td>1<td>2</table><blockquote>Quoted</blockquote></article>",
        f"{ONE} {TWO} Last word. 1 2 Quoted",
    ),
    "a form and a misnamed wrapper around everything": (
        f'<form><div class="page header-fixed"><div class="header"><h1>Site</h1></div>'
        f'<div><h1>Title</h1>{BODY}</div><div class="sidebar">{THREE}</div></div></form>',
        f"Title {ONE} {TWO}",
    ),
    "sloppy markup": (
        '<title>Tab</title><script>var t="</p>";</script><style>p{}</style><!-- <p>x</p> -->'
        "<![odd]><P><b>Fish &amp; ch<i>i</i>ps,<br>\n 2 &lt; 3&#33;"
        "<p>See <a href=x>this</a>.</div>",
        "Fish & chips, 2 < 3! See this.",
    ),
    "only furniture": (f"<nav>{ONE}</nav><ul>{LINKS}</ul><footer>{TWO}</footer>", ""),
    "no markup": ("just  words", "just words"),
    "tied paths": ("<div class=a>Same.</div><div class=b>Same.</div>", "Same. Same."),
    "very deep": ("<div>" * 20_000 + BODY, f"{ONE} {TWO}"),
    "very long": (BODY * 5000, " ".join([ONE, TWO] * 5000)),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_and_removes_boilerplate(layout):
    page, expected = LAYOUTS[layout]
    assert main_text(page.encode()) == expected


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_parser_handles_malformed_html(fragments):
    text = main_text("".join(fragments).encode())
    assert text == " ".join(text.split())


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_rows(
        queries.read(spark, sample_dir, "pages"), "page_id", "url", "html"
    )
    texts_df = queries.page_texts(spark, sample_dir)
    assert "Exchange" not in physical_plan(texts_df)
    assert_same_rows(
        texts_df.collect(),
        [
            (n, url, extract_article(page), len(extract_article(page)))
            for n, url, page in pages
        ],
    )


def test_preserves_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "<p>a"), (None, "<p>a")]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    extracted_df = extract_main_text(pages_df.withColumn("text", lit(0)))
    assert extracted_df.columns == [*pages_df.columns, "text"]
    assert collect_rows(extracted_df, "page_id", "text") == [
        (1, ""),
        (2, ""),
        (None, "a"),
        (None, "a"),
    ]
    assert extract_main_text(pages_df.where("page_id < 0")).collect() == []
