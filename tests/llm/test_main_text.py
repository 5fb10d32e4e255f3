"""Tests for main text extraction from HTML. All web pages in this file are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from buyerlens.llm import queries
from buyerlens.llm.main_text import extract_main_text, extract_text_from_html
from tests.llm.corpus import create_documents_df, generate_text, sample
from tests.support import assert_same_rows, get_data_folder, rows

PAGE_SCHEMA = "page_id long, url string, html string"
PARAGRAPHS = [
    f"{generate_text(i, 20)}, {generate_text(i + 9, 15)}. {generate_text(i + 19, 25)}."
    for i in range(4)
]
BODY_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE_TEXT = " ".join(PARAGRAPHS)
MENU_HTML = "<ul>" + "<li><a href='/x?a>b'>Section</a>" * 8 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{MENU_HTML}</div><div class=q>We use biscuits.</div><div class=z><h1>Title</h1>{BODY_HTML}</div><div>© Us</div>",
        f"<div class=w><h1>Title</h1><div class=z>{BODY_HTML}</div><div class=y><p>Buy this, now.</p></div></div>",
        f"<header><h1>Site</h1></header><main><h1>Title</h1>{BODY_HTML}<div id=readerComments>{BODY_HTML * 3}</div></main>",
        f"<div class=y>{BODY_HTML * 2}</div><article><header><h1>Title</h1></header>{BODY_HTML}<footer>Tags</footer></article>",
        f"<form><div class='has-sidebar'><main><h1>Title</h1>{BODY_HTML}</main><aside>{BODY_HTML}</aside></div></form>",
        f"<form><header><h1>Site</h1>{MENU_HTML}</header><div><h1>Title</h1>{BODY_HTML}</div><form><p>Join us.</p></form></form>",
        f"<div class=sidebar-left><div class=sidebar><p>Hi, all.</p></div><div><h1>Title</h1>{BODY_HTML}</div></div>",
        f"<article class='post comments-open'><h1>Title</h1>{BODY_HTML}<div class=comments>{BODY_HTML * 3}</div></article>",
        f"<div><h1>Title</h1>{BODY_HTML}</div><div class=comments><h1>Replies</h1>{BODY_HTML * 3}</div>",
        f"<div><h1>Title</h1>{BODY_HTML}</div><section><article><p>Nice, thanks.</p></article></section>",
        f"<main><article><h1>Title</h1>{BODY_HTML}</article><article><h2>Next</h2><p>A teaser.</p></article></main>",
        f"<article><h1>Title</h1>{BODY_HTML}<section><article><p>Nice, thanks.</p></article></section></article>",
        f"<article><h1>Title</h1><section>{BODY_HTML}</section><section><h2>3 Comments</h2>{BODY_HTML * 3}</section></article>",
        f"<h1>Title</h1>{BODY_HTML}<h3>Leave a reply</h3>{BODY_HTML}",
        f"<article><h1>Title</h1>{BODY_HTML}<ins class=adsbygoogle>Buy</ins><ol class=commentlist><li>Hi</ol></article>",
        f"<article><h1>Title<a aria-hidden=true>#</a></h1>{BODY_HTML}<div role=search>Search</div></article>",
        f"<div><div class=entry-header><h1>Title</h1></div><div class=entry-content>{BODY_HTML}</div></div>",
        f"<main><header><h1>Title</h1></header>{BODY_HTML}</main>",
        f"<main><header><h1>Site</h1></header><article><h1>Title</h1>{BODY_HTML}</article></main>",
        f"<title>Tab</title><H1>Title</H1>{BODY_HTML}<script>a='</p><p>'</script><p hidden>x<div style='display: none'>y",
    ],
)
def test_extracts_article_from_different_layouts(page):
    assert extract_text_from_html(page) == f"Title {ARTICLE_TEXT}"


def test_preserves_all_article_content():
    page = f"""<article><h2><a href=#>Part</a></h2>{BODY_HTML}<p>un<b>bro</b>ken &amp;lt; 1 < 2&#33;<br>next
        <span class=ad>Buy</span>line<!-- <p>no</p> --><ul><li>one<li>two</ul><table><tr><td>a<td>b</table>
        <div><div><pre> x\n y </pre></div></div></article>"""
    assert (
        extract_text_from_html(page)
        == f"Part {ARTICLE_TEXT} unbroken &lt; 1 < 2! next line one two a b x y"
    )


def test_keeps_sibling_posts_and_article_section_titled_comments():
    assert extract_text_from_html(
        f"<article><h2>Post</h2>{BODY_HTML}</article>" * 5
    ) == " ".join([f"Post {ARTICLE_TEXT}"] * 5)
    assert (
        extract_text_from_html(
            f"<article>{BODY_HTML}<h2>Comments</h2>{BODY_HTML}</article>"
        )
        == f"{ARTICLE_TEXT} Comments {ARTICLE_TEXT}"
    )
    page_with_teaser = f"<article>{BODY_HTML}<div><h3>Related stories</h3><p>A teaser.</p></div>{BODY_HTML}</article>"
    assert extract_text_from_html(page_with_teaser) == f"{ARTICLE_TEXT} {ARTICLE_TEXT}"


HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<a ",
    "</a>",
    "<b>",
    "</b>",
    "<nav>",
    "</svg>",
    "<svg>",
    "<li>",
    "<!--",
]
HTML_FRAGMENTS += ["<h2>3 comments", "</h2>", "<main>", "</article>"]


@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, "<article>", "<script>", ">", '="', "&#", "x. "]
        )
        | st.text(max_size=3)
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_text_from_html("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, "u", f"<nav>{MENU_HTML}</nav>", ""),
        (3, None, "plain \U0001f600", "plain \U0001f600"),
        (3, None, "plain \U0001f600", "plain \U0001f600"),
        (4, "u", "<div><b>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        (5, "u", BODY_HTML * 500, " ".join([ARTICLE_TEXT] * 500)),
        (
            6,
            "u",
            f"&#{'9' * 5000};&#{'0' * 5000}65;<a b=\"" + "<a " * 50_000,
            "\ufffdA",
        ),
    ]
    actual = extract_main_text(
        create_documents_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    assert_same_rows(actual, [(i, url, text, len(text)) for i, url, _, text in cases])
    assert rows(extract_main_text(create_documents_df(spark, [], PAGE_SCHEMA))) == []


def test_query_extracts_article_text_from_sample_pages(spark):
    expected = []
    for page in sample("pages", "sf0.1"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_articles(spark, get_data_folder("sf0.1")), expected)
