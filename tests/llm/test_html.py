"""Tests for main text extraction on synthetic sites with known article text."""

import html
import re

import pytest
from pyspark.sql.functions import lit

from larder.llm import jobs
from larder.llm.html_pages import Page
from larder.llm.html_text import extract_main_text
from tests.llm.corpus import in_order, prose, sample, split_words
from tests.support import data_dir, table, collect_sorted_tuples


def create_pages_df(spark, rows):
    return table(
        spark, "page_id long, url string, html string", list(rows)
    ).repartition(3)


def article(n):
    return [
        f"Title {n}",
        *(prose(100 * n + i, 60) for i in range(1 + n % 4 if n else 0)),
    ]


def build_non_semantic_html(n):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    title, *paragraphs = article(n)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    sale_banner = "<blockquote>Everything must go this week</blockquote>" * (n % 2)
    return (
        f"<div><a href=/>Home</a> <a href=/{n}>Next {n}</a></div><div>Teaser {prose(n, 25)}</div>"
        f"<div><h1>{title}</h1>{sale_banner}{body}<p>Tell your friends about us</p></div>"
        f"<div>{prose(999, 400)}</div>"
    )


def build_semantic_html(n):
    title, *paragraphs = article(n)
    body = "".join(
        f"<p>{paragraph}<span class=ad>buy {n}</span>" for paragraph in paragraphs
    )
    return (
        f"<form><div class='page has-sidebar'><header><h1>Site</h1></header><main><article>"
        f"<header><h2>{title}</h2></header><div class=text>{body}</div><aside>box {n}</aside>"
        f"<section id=comments><article>first {n}</article></section><form>Mail {n}</form>"
        f"</article></main><div class=cookieNotice>no</div><p hidden>no</div></form>"
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("a <B>b</b>c<br>d\n\te", ["a bc d e"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &nosuch; 1 < 2",
            ["<b> &amp; é😀 &nosuch; 1 < 2"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</SCRIPT >a<style>p{}</style><!-- <p>y -->b",
            ["ab"],
        ),
        (
            "<p title='a>b' x=y>one<p><b>two<ul><li>3<li>4</ul>5</i>",
            ["one", "two", "3", "4", "5"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("a<button>go</button><svg><text>x</text></svg>b<!-- never closed", ["ab"]),
        ("a<div class='never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(8),
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in Page(markup, host=0).blocks] == blocks


def test_templates_extract_articles_from_each_layout(spark):
    rows = [(n, f"http://one.test/{n}", build_non_semantic_html(n)) for n in range(14)]
    rows += [(n, f"http://two.test/{n}", build_semantic_html(n)) for n in range(20, 30)]
    rows += [
        (40, "http://ONE.test/other-layout", build_semantic_html(40)),
        (41, None, build_semantic_html(41)),
    ]
    rows += [(3, "http://one.test/copy", build_non_semantic_html(3))] * 30
    actual = collect_sorted_tuples(
        extract_main_text(create_pages_df(spark, rows)), "page_id", "text"
    )
    assert actual == in_order((n, "\n\n".join(article(n))) for n, *_ in rows)


def test_shared_text_in_inconsistent_order_is_kept_as_content(spark):
    def build_lines(n):
        return [f"own {n}", *["first motto", "second motto"][:: 1 if n % 2 else -1]]

    rows = [
        (n, "http://a.test/", "<p>" + "<p>".join(build_lines(n))) for n in range(10)
    ]
    actual = collect_sorted_tuples(
        extract_main_text(create_pages_df(spark, rows)), "page_id", "text"
    )
    assert actual == [(n, "\n\n".join(build_lines(n))) for n in range(10)]


def test_extracts_full_text_from_edge_case_rows(spark):
    long_text = prose(1, 400_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<p> </p>", ""),
        ("bare 😀", "bare 😀"),
        (f"<p>{long_text}", long_text),
    ]
    cases += [
        ("<div>" * 3000 + "deep", "deep"),
        ("<p>a" * 20_000, "\n\n".join("a" * 20_000)),
    ]
    rows = [(*page, markup) for markup, _ in cases for page in [(None, None), (1, "x")]]
    pages_df = create_pages_df(spark, rows).withColumns(
        {name: lit(7) for name in ("text", "host", "page")}
    )
    actual = collect_sorted_tuples(
        extract_main_text(pages_df), "page_id", "text", "n_chars", "host"
    )
    assert actual == in_order(
        (n, text, len(text), 7) for _, text in cases for n in (None, 1)
    )


def test_job_output_matches_sample_articles(spark):
    def extract_article_text(markup):
        article_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            split_words(html.unescape(block))
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    expected = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in sample("pages", "sf0.1")
    ]
    assert (
        collect_sorted_tuples(
            jobs.main_texts(spark, data_dir("sf0.1")), "page_id", "text"
        )
        == expected
    )
