"""Tests for main-text extraction across page layouts. All pages and reader comments are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, table
from venuescout.llm import queries
from venuescout.llm.html_tokens import BODY, LINK, WORDS
from venuescout.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    extract_page_text,
    build_weak_labels,
    weights_from_counts,
)

PAGES_SCHEMA = "page_id long, url string, html string"
LABELLED_SCHEMA = "html string, content_start long, content_end long"

UNTRAINED_WEIGHTS = weights_from_counts({})
FIRST, SECOND, ASIDE = (
    " ".join(generate_text(seed, n_words).split())
    for seed, n_words in ((1, 70), (2, 50), (3, 25))
)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"A title\n\n{FIRST}\n\n{SECOND}\n\nEnd."
MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(6)
    )
    + "</ul>"
)
HTML_FRAGMENTS = "< > / = \" ' <!-- --> <p> </p> <a <h1> </div> <div> <td> <br> <script> &# x nav".split()

LAYOUTS = {
    "named elements": f"""
        <header><h1>Site</h1><p>{ASIDE}</p></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{ASIDE * 9}</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><form><label>Mail</label><input><button>Send</button></form>
        <footer>{ASIDE}</footer>
    """,
    "named classes": f"""
        <body class="has-sidebar"><div id="cookieNotice">{ASIDE}</div><div class="top-menu">{MENU_HTML}</div>
        <div class="page with-comments"><div class="post tag-ads">{ARTICLE_HTML}</div>
        <div class="comment-list"><p>{ASIDE * 9}</p></div></div><div role="complementary">{ASIDE}</div>
    """,
    "no names": f"""
        <div><div>{MENU_HTML}</div></div><div><div>{ASIDE}</div><div>{ARTICLE_HTML}</div>
        <div><div><a href="/u">A reader</a><p>{ASIDE}</p></div></div></div><div>{MENU_HTML}<p>All rights reserved</p></div>
    """,
    "a table": f"""
        <table><tr><td>{MENU_HTML}<td><h1>A title</h1>{FIRST}<br> <br>{SECOND}<br><br>End.</td><td>{ASIDE}</table>
    """,
    "inserts": f"""
        <article><header><h1>A title</h1></header><div class="share">{MENU_HTML}</div><p>{FIRST}<p class="ad">{ASIDE}
        <p>{SECOND}</p><aside>{MENU_HTML * 3}</aside><p hidden>{ASIDE}</p><p>End.</p>
        <footer>{ASIDE}</footer></article>{ASIDE}
    """,
    "inserts without an article": f"""
        <div><h1>A title</h1><div class="advert">{MENU_HTML}</div><p>{FIRST}</p><p>{SECOND}</p>
        <div class="newsletter"><form>{ASIDE}</form></div><p>End.</p></div>
    """,
    "a page in a form": f"<form>{MENU_HTML}<article>{ARTICLE_HTML}</article>{ASIDE}</form>",
    "a page in a form, without an article": f"""
        <form id="page"><div class="menu">{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div class="comments">{ASIDE * 9}</div></form>
    """,
    "wrappers named after their neighbours": f"""
        <div class="sticky-header"><header><h1>Site</h1><p>{ASIDE}</p></header><div class="content-sidebar-wrap">
        <article>{ARTICLE_HTML}</article><div class="sidebar">{ASIDE}</div></div><footer>{ASIDE}</footer></div>
    """,
    "a story in a widget": f"""
        <div><h1>Site</h1><p>A motto</p></div><div class="widget Blog"><div>{ARTICLE_HTML}</div></div>
        <div class="widget Profile"><h1>About</h1><p>{ASIDE}</p></div>
    """,
    "a menu that is never closed": f"<nav>{MENU_HTML}<article>{ARTICLE_HTML}</article><footer>{ASIDE}</footer>",
}


def plain_article(page: str | None) -> str:
    """Extract the expected article text from a sample page, relying on the sample's fixed layout."""
    article = re.search(
        "<article>(.*)</article>", page or "<article></article>", re.DOTALL
    )[1]
    blocks = (
        html.unescape(re.sub("<[^>]*>", " ", block)).split()
        for block in re.split("</?(?:p|h1)>", article)
    )
    return "\n\n".join(" ".join(words) for words in blocks if words)


@pytest.fixture(scope="module")
def trained(spark, sample):
    return fit_weights(
        build_weak_labels(queries.read_table(spark, sample.folder, "pages"))
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    subarrays = (
        scores[a:b] for a in range(len(scores) + 1) for b in range(a, len(scores) + 1)
    )
    assert sum(scores[start:end]) == max(map(sum, subarrays))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(trained, layout):
    assert extract_page_text(LAYOUTS[layout], UNTRAINED_WEIGHTS) == ARTICLE_TEXT
    assert extract_page_text(LAYOUTS[layout], trained) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P>caf&eacute; &amp;lt; &#x1F3A8;&nbsp;\n un<b>broken</b><br>line",
            "café &lt; 🎨 unbroken line",
        ),
        (
            '<p title="a > b">1 < 2<!-- <p>no</p> --> is<script>"</p><p>no"</SCRIPT > true<style>p{}',
            "1 < 2 is true",
        ),
        (
            "<p>Buy:</p><ul><li>milk<li>eggs</ul><table><tr><td>a<td>b</table>",
            "Buy:\n\nmilk\n\neggs\n\na\n\nb",
        ),
        (
            '<p>For more on this see <a href="/a">that</a> <a href="/b">page</a>',
            "For more on this see that page",
        ),
        ("<article>one two</article><article>three four</article>", "one two"),
        (f"<title>Site</title><nav>{MENU_HTML}</nav><footer>{ASIDE}</footer>", ""),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A �"),
        ("<p>Read <button><div>Share</div></button>on</p>", "Read\n\non"),
        ('plain text <a href="never closed', "plain text"),
    ],
)
def test_html_parsing_matches_browser_behavior(trained, page, text):
    assert extract_page_text(page, trained) == text


@pytest.mark.parametrize(
    "tag",
    ["header", "aside", "footer", "div hidden", "div class=comments", "div id=cookies"],
)
def test_excludes_boilerplate_with_heading(tag):
    boilerplate = f"<{tag}>{ARTICLE_HTML}</{tag.split()[0]}>"
    assert extract_page_text(boilerplate, UNTRAINED_WEIGHTS) == ""
    assert (
        extract_page_text(f"{boilerplate}<p>A short note.</p>", UNTRAINED_WEIGHTS)
        == "A short note."
    )


def test_prefers_short_article_over_long_sidebar_with_heading():
    page = f'<div class="sidebar">{ARTICLE_HTML}</div><article>A short note.</article>'
    assert extract_page_text(page, UNTRAINED_WEIGHTS) == "A short note."


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(max_examples=500, deadline=None)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments), UNTRAINED_WEIGHTS).split(
            "\n\n"
        )
    )


def test_word_weights_are_positive_and_tag_weights_negative(trained):
    assert all(
        (weight > 0) == (kind == WORDS) and weight
        for (kind, _), weight in trained.items()
    )
    assert (
        trained["p", BODY] > UNTRAINED_WEIGHTS["p", BODY]
        and trained["article", BODY] < UNTRAINED_WEIGHTS["article", BODY]
    )


def test_learns_to_extract_link_list_labelled_as_content(spark):
    prefix = "<div><div>Site</div></div>"
    content = f"<p>{ASIDE}</p>{MENU_HTML}"
    page = f"{prefix}{content}<div><div>Imprint</div></div>"
    rows = [(page, len(prefix), len(prefix + content))] * 50 + [
        (None, 0, 5),
        (page, None, 9),
        (page, 9, 9),
    ]
    weights = fit_weights(table(spark, LABELLED_SCHEMA, rows))
    assert weights[WORDS, LINK] == pytest.approx(
        0.25 * 0.3 + 0.75 * (600 + 20 * 0.3) / 620
    )
    assert extract_page_text(page, UNTRAINED_WEIGHTS) == ASIDE
    assert extract_page_text(page, weights) == "\n\n".join(
        [ASIDE, *(f"Section {number}" for number in range(6))]
    )


def test_weak_labels_require_exactly_one_article_element(spark):
    pages = [
        "🎨<ARTICLE id=a>\nx</article >",
        "<article>x</article>" * 2,
        "<articles>x",
        "<article>",
        None,
    ]
    labelled_df = build_weak_labels(
        table(spark, PAGES_SCHEMA, [(1, "", page) for page in pages])
    )
    assert collect_sorted_rows(labelled_df) == [(pages[0], 2, 17)]


def test_handles_edge_case_rows(spark):
    paragraphs = [f"Paragraph {number}." for number in range(50_000)]
    long_page = (
        "<div>" * 50_000 + "<p><b>".join(paragraphs) + "</i>" * 50_000 + "<a " * 50_000
    )
    cases = [(1, None, None, ""), (2, "", "", ""), (None, "u", " <p>\t</p>", "")]
    cases += [(4, "u", long_page, "\n\n".join(paragraphs))]
    cases += [(5, "u", "<article>🎨 \x00</article>", "🎨 \x00")] * 2
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    pages_df = pages_df.withColumnsRenamed(
        {"spans": "text", "ids": "n_chars", "size": "content_start"}
    )
    assert_same_rows(
        extract_main_text(pages_df, fit_weights(build_weak_labels(pages_df))),
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )
    empty_df = table(spark, PAGES_SCHEMA, [])
    assert (
        fit_weights(build_weak_labels(empty_df)) == UNTRAINED_WEIGHTS
        and extract_main_text(empty_df, UNTRAINED_WEIGHTS).isEmpty()
    )


def test_held_out_pages_are_extracted_exactly(trained, data_dir):
    pages = [page for page, in read_sample_rows(data_dir / "sf0.1", "pages", "html")]
    assert [extract_page_text(page, trained) for page in pages] == list(
        map(plain_article, pages)
    )


def test_main_texts_query_extracts_every_article(spark, sample):
    rows = read_sample_rows(sample.folder, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, plain_article(page), len(plain_article(page)))
        for page_id, url, page in rows
    ]
    assert_same_rows(queries.main_texts(spark, sample.folder), expected)
