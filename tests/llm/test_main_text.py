"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.main_text import (
    extract_main_text,
    gaussian_smooth,
    extract_page_text,
    upper_cluster_mask,
)
from kerbline.llm.queries import page_texts
from kerbline.sources.inputs import create_local_dataframe
from tests.comparison import sort_rows, collect_sorted
from tests.llm.samples import (
    get_executed_plan,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)

BLOCKS = [
    "A title",
    generate_prose(1, 60),
    "So.",
    generate_prose(2, 90),
    "A subheading",
    generate_prose(3, 40),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
FIRST_SECTION = "".join(f"<p>{block}</p>\n" for block in BLOCKS[1:4])
SECOND_SECTION = f"<h2>{BLOCKS[4]}</h2><blockquote><p>{BLOCKS[5]}</blockquote><ul><li>{BLOCKS[6]}</ul>"
ARTICLE = TITLE + FIRST_SECTION + SECOND_SECTION
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
NOTICE = f"<p>{generate_prose(4, 25)}</p>"
COMMENTS = "".join(
    f'<div class="c7"><div><a href="/u">Reader {n}</a></div><p>{generate_prose(n, 70)}</p></div>'
    for n in range(5, 11)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{NOTICE}</header><nav>{MENU}</nav><main><article>{ARTICLE}"
    f"<footer>{NOTICE}</footer></article><aside>{NOTICE}</aside></main><footer>{NOTICE}</footer>",
    "named boxes": f'<div id="topNav">{MENU}</div><div class="cookie-bar">{NOTICE}</div>'
    f"<div>{TITLE}"
    f'{FIRST_SECTION}<div class="ad">{NOTICE}</div>{SECOND_SECTION}<div id="comments">{COMMENTS}</div></div>',
    "nameless boxes": f"<div><div>{NOTICE}</div><div>{MENU}</div><div><div>{ARTICLE}</div>"
    f"<div><h3>Replies</h3>{COMMENTS}</div></div><div>{MENU}{NOTICE}</div></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{NOTICE}{MENU}<tr><td>{NOTICE}</table>",
    "no boxes": f"{MENU}{ARTICLE}{MENU}",
    "sections": f"<div>{MENU}</div><div>{TITLE}<section>{FIRST_SECTION}</section><div>{MENU}</div>"
    f"<section>{SECOND_SECTION}</section></div><div>{MENU}{NOTICE}</div>",
    "a box per block": f"<div>{MENU}</div><div>{''.join(f'<div>{b}</div>' for b in BLOCKS)}</div>"
    f"<div>{MENU}{NOTICE}</div>",
    "title apart": f"<div>{MENU}</div><div>{TITLE}</div><div>{FIRST_SECTION}{SECOND_SECTION}</div><div>{MENU}",
    "article with header": f"<article><header>{TITLE}</header><div>{FIRST_SECTION}</div>{SECOND_SECTION}</article>",
    "page in a form": f"<form><nav>{MENU}</nav><div>{ARTICLE}</div><footer>{NOTICE}</footer></form>",
    "misleading wrapper": f'<div class="has-sidebar"><div>{ARTICLE}</div><aside>{NOTICE}</aside>',
    "hidden things": f"<div>{TITLE}<script>var p = '<p>x</p>';</script>{FIRST_SECTION}<!-- <p>x</p> -->"
    f'<p hidden>x<div style="display: none">{NOTICE}</div><form>{NOTICE}<input></form>{SECOND_SECTION}',
    "inline adverts": f'<article>{TITLE}<span class="ad">Buy</span>{FIRST_SECTION}<ins class="advert">Buy'
    f'</ins> <ins class="ad">it</ins>{SECOND_SECTION}<div aria-label="Advertisement">Buy</div></article>',
    "custom elements": f"<cookie-banner>{NOTICE}</cookie-banner><my-story>{ARTICLE}</my-story>",
    "field outside a form": f"<article>{ARTICLE}<div><label>Your name</label><input></div></article>",
    "comments as articles": f"<article>{ARTICLE}<section><h2>3 responses</h2>"
    f"{f'<article><b>Reader</b>{NOTICE}</article>' * 3}</section></article>",
    "article in an article": f"<article><nav>{NOTICE}</nav><article>{ARTICLE}</article></article>",
    "loose boxes": f"<div>Accept our terms.</div>{MENU}{ARTICLE}<div>All rights reserved.</div>",
    "post with header": f"{MENU}<div><header>{TITLE}</header>{FIRST_SECTION}{SECOND_SECTION}</div>",
    "post in two boxes": f'{MENU}<div><div class="post-header">{TITLE}</div><div>{FIRST_SECTION}{SECOND_SECTION}',
    "lesser title apart": f"{MENU}<div><h2>{BLOCKS[0]}</h2><div>{FIRST_SECTION}{SECOND_SECTION}</div></div>",
    "lesser title in a form": f"<form>{MENU}<div><h2>{BLOCKS[0]}</h2>{FIRST_SECTION}{SECOND_SECTION}</div></form>",
    "describing classes": f'<div class="has-sidebar">{MENU}<div class="tag-ads"><h2>{BLOCKS[0]}'
    f"</h2>{FIRST_SECTION}{SECOND_SECTION}</div></div><div>All rights reserved.</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = (
        "<!DOCTYPE html><head><title>Site</title><style>p{}</style></head>"
        + LAYOUTS[layout]
    )
    assert extract_page_text(page).split("\n") == BLOCKS


def test_prefers_short_article_under_title_to_longer_comment():
    page = f"<div>{MENU}</div><div><div>{TITLE}<p>{generate_prose(1, 30)}</div><div>{COMMENTS}</div></div>"
    assert extract_page_text(page).split("\n") == [BLOCKS[0], generate_prose(1, 30)]


@pytest.mark.parametrize("top", ["<header>", '<div id="masthead">', "<div>"])
def test_site_name_is_not_treated_as_title(top):
    page = f"<div>{top}<h1>Site</h1>{MENU}</div></div><div>{FIRST_SECTION}</div><div id=comments>{COMMENTS}"
    assert extract_page_text(page).split("\n") == BLOCKS[1:4]


def test_decodes_entities_and_splits_only_at_block_boundaries():
    page = (
        "<article><p> caf&eacute;\n &amp;&#x20;&lt;b&gt; un<b>broken</b>\t<a href=/>link</a> </i>"
        "<p><b>open<br>next<pre>a\n  b</pre><table><tr><td>1<td>2</table></article>"
    )
    assert extract_page_text(page) == "café & <b> unbroken link\nopen\nnext\na b\n1\n2"


def test_ignores_boilerplate_class_names_inside_prose_and_code():
    page = '<p>A <span class="social">kind</span> word<pre><span class="comment"># one</span></pre>'
    assert extract_page_text(page) == "A kind word\n# one"


def test_smoothing_and_clustering():
    assert np.allclose(gaussian_smooth(np.full(2, 5.0), 2.0), 5)
    smoothed = gaussian_smooth(np.eye(15)[7], 1.0)
    assert smoothed[8] / smoothed[7] == pytest.approx(np.exp(-0.5))
    assert upper_cluster_mask(np.array([0, 9, 1, 7, 2, 0.5])).tolist() == [
        0,
        1,
        0,
        1,
        0,
        0,
    ]
    assert upper_cluster_mask(np.ones(3)).all()


FRAGMENTS = "<p> </p> <div> </div> <td> <nav> <article> <h1> <script> <![ <!-- &# < > <br/>".split()
FRAGMENTS += "<h2> </h2> <form> <label> <header> </header> <ad-box>".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, " ", "<a href=x>", "a word"]) | st.text(max_size=3)
    )
)
def test_arbitrary_markup_returns_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_returns_one_row_per_edge_case_page(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{NOTICE}</footer>", ""),
        ("bare 🙂", "bare 🙂"),
        ("<p>x&#" + "9" * 5000 + ";", "x\ufffd"),
        ("<div>" * 30_000 + "deep", "deep"),
        ("<p>line" * 30_000, "\n".join(["line"] * 30_000)),
    ]
    rows = [*enumerate(cases), (3, cases[3]), (None, cases[3])]
    schema = {"page_id": "bigint", "url": "string", "html": "string"}
    pages = create_local_dataframe(
        spark, [(n, None, page) for n, (page, _) in rows], schema
    )
    actual = extract_main_text(
        with_conflicting_columns(pages).withColumn("text", pages.url)
    )
    assert (
        "Exchange" not in get_executed_plan(actual)
        and get_executed_plan(actual).count("EvalPython") == 1
    )
    assert collect_sorted(actual) == sort_rows(
        (n, None, text, len(text)) for n, (_, text) in rows
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, large_dir):
    expected = []
    for page_id, page in read_table_rows(large_dir, "pages", "page_id", "html"):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        expected.append((page_id, "\n".join(filter(None, lines))))
    assert collect_sorted(
        page_texts(spark, large_dir).select("page_id", "text")
    ) == sorted(expected)
