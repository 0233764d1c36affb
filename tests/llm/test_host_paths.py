"""Test main-text extraction on synthetic HTML pages and the example dataset."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.texts import row_multiset, prose
from tillstream.llm.host_paths import extract_main_text, find_consensus_paths
from tillstream.llm.html_blocks import Page
from tillstream.llm.queries import page_main_texts, read_table

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = prose(1, 20)


def extract_single_page(markup: str) -> str:
    page = Page(markup)
    return "".join(page.text_of(container) for container in page.ranking()[:1])


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;lt; b&#233;&#x21;\n\t c <b>bo</b>ld<p>next",
            "a &lt; bé! c bold\nnext",
        ),
        ("1 < 2 and no markup", "1 < 2 and no markup"),
        (
            '<title>t</title><script>"</p><p>x"</SCRIPT><!-- <p>y --><p title="a>b">z<style>p{}',
            "z",
        ),
        (
            "<article><h1>Head</h1><p><b>open<br><p>text</article><footer>foot",
            "Head\nopen\ntext",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Head</h1></header><div><p>a</div>",
            "Head\na",
        ),
        (
            '<article><p>a<div class="ad-slot">buy</div><p>b <span class="share">share</span> c',
            "a\nb c",
        ),
        (
            '<article><p>a</p><form><p>sign up</form><p hidden>x<p style="display: none">y<p>b',
            "a\nb",
        ),
        (
            f'<article><p>short</article><section id="comments"><article><p>{LONG_TEXT}</article></section>',
            "short",
        ),
        (
            f"<article><section><p>{LONG_TEXT}</section><section><p>end</section></article><div>other</div>",
            f"{LONG_TEXT}\nend",
        ),
        (
            f'<form><div class="has-sidebar"><h1>Head</h1><p>{LONG_TEXT}<aside>side</aside></div></form>',
            f"Head\n{LONG_TEXT}",
        ),
        (
            "<div><p>a<ul><li>one<li>two</ul><table><tr><td>x<td>y</table></div>",
            "a\none\ntwo\nx\ny",
        ),
        (
            f"<div><p>{LONG_TEXT}<div><a>Home</a> <a>News</a> <a>Jobs</a></div><p><a>source</a></div>",
            f"{LONG_TEXT}\nsource",
        ),
        ('<article><pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            f'<div class="a"><h1>Head</h1><p>{LONG_TEXT}</div><div class="b">{LONG_TEXT}</div><div>{LONG_TEXT}</div>',
            f"Head\n{LONG_TEXT}",
        ),
        (
            f'<div><div class="a"><h1><a>Site</a></h1></div><div class="b"><p>{LONG_TEXT}</div><div>other</div></div>',
            LONG_TEXT,
        ),
        ("<nav><a>Home</a></nav><footer>foot</footer>", ""),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert extract_single_page(markup) == text


@pytest.mark.parametrize(
    "template",
    [
        "<header><a>Site</a></header><main><header><h1>Head</h1></header><p>{}</main>",
        '<div><div class="entry-header"><h1>Head</h1></div><div class="entry-content"><p>{}</div></div>',
        '<div class="post"><header><h1>Head</h1></header><div class="body"><p>{}</div></div>',
        '<div class="post"><h2>Head</h2><div class="body"><p>{}</div></div>',
        '<div class="x"><div class="title"><h1>Head</h1></div><div class="body"><p>{}</div></div><div>other</div>',
        '<div class="layout has-sidebar"><article><h2>Head</h2><p>{}</article><div class="sidebar">other</div></div>',
        f'<div class="with-sidebar"><article><h1>Head</h1><p>{{}}</article><aside>{LONG_TEXT}</aside></div>',
        f'<article class="tag-cookies category-social"><h1>Head</h1><p>{{}}</article><div id="comments">{LONG_TEXT}</div>',
        '<main><section class="a"><h2>Head</h2></section><section class="b"><p>{}</section></main>',
        '<div><section id="first"><h2>Head</h2></section><section id="second"><p>{}</section></div>',
        '<div id="left">other</div><div id="content"><h1>Head</h1><p>{}</div><div id="bottom">other</div>',
        '<article><h1>Head</h1><p>{}<div id="disqus_thread">other</div><section class="responses">other</section>',
        '<table><tr><td id="l"><a>one</a><br><a>two</a><br><a>three</a><td id="c"><h1>Head</h1><p>{}</table>',
        '<div><div class="top"><h1>Site</h1></div><article><h2>Head</h2><p>{}</article><div>other</div></div>',
    ],
)
@pytest.mark.parametrize("body", ["A short text.", LONG_TEXT], ids=["short", "long"])
def test_extracts_headline_and_body_from_common_templates(template, body):
    assert extract_single_page(template.format(body)) == f"Head\n{body}"


def test_parses_deeply_nested_long_and_unclosed_markup():
    assert extract_single_page("<div>" * 20_000 + "deep") == "deep"
    assert extract_single_page("<article>" + "<p><b>line" * 50_000) == "\n".join(
        ["line"] * 50_000
    )
    assert extract_single_page("text" + '<a href="' * 50_000) == "text"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ /> <p> </p> <div> </div> <a> <li> <nav> <svg> <td> <!-- & = " x'.split()
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_single_page("".join(fragments)).splitlines()
    )


def test_host_consensus_overrides_per_page_ranking(spark, as_if_huge):
    def make_article_html(page_id: int, length: int) -> str:
        main = f'<div class="post-{page_id} x"><p>{prose(page_id, length)}</div>'
        return f'<div><div>{main}</div></div><div class="y"><div><div><p>{prose(99, 10)}</div></div></div>'

    rows = [
        (n, f"https://News.example:80/{n}", make_article_html(n, 3 if n < 4 else 20))
        for n in range(30)
    ]
    rows += [
        (n, f"http://news.example/{n}", f"<main><p>{prose(n, 20)}</main>")
        for n in range(30, 35)
    ]
    rows += [
        (35, "http://news.example/odd", f"<p>{prose(35, 20)}"),
        (36, "http://other.example/", make_article_html(36, 3)),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2)
    paths = find_consensus_paths(pages)
    assert dict(paths.collect()) == {
        "news.example": [["div", "div", "div.post-#.x"], ["main"]]
    }
    expected = [(n, prose(n, 3 if n < 4 else 20), n < 35) for n in range(36)] + [
        (36, prose(99, 10), False)
    ]
    assert row_multiset(
        extract_main_text(pages, paths), "page_id", "text", "by_consensus"
    ) == Counter(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "<p>😀 é"),
        (2, "http://a/", None),
        (3, "no url", ""),
        *[(None, "http://a/", "<p>twice")] * 2,
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        dict.fromkeys(["host", "paths", "text", "main"], lit(0))
    )
    expected = [(1, None, "😀 é", 3), (2, "http://a/", "", 0), (3, "no url", "", 0)]
    expected += [(None, "http://a/", "twice", 5)] * 2
    assert row_multiset(
        extract_main_text(pages.coalesce(2)), "page_id", "url", "text", "n_chars"
    ) == Counter(expected)


def test_extracts_articles_from_example_pages(spark, example_tables):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", markup, re.S)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    sf_dir = str(example_tables / "sf0.01")
    expected = Counter(
        (page.page_id, extract_article_text(page.html))
        for page in read_table(spark, sf_dir, "pages").collect()
    )
    assert row_multiset(page_main_texts(spark, sf_dir), "page_id", "text") == expected
