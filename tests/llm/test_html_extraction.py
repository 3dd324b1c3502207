"""Tests for main text extraction per page and by host consensus. Pages are synthetic, some deliberately malformed."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm.html_extraction import extract_main_text, select_consensus_paths
from orderloom.llm.html_page import Page
from tests.llm.corpus import collect_by_id, make_pages, random_text

STORY = random_text(40, 1)
MORE = random_text(30, 2)
NOISE = random_text(300, 3)


def main_text(html):
    page = Page.parse(html)
    return page.text_of(page.best())


def make_site_page(article_text, box="About us", number=1):
    return f'<div id="page"><div class="text post-{number} body"><p>{article_text}</div><div class="box"><p>{box}</div></div>'


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("", []),
        ("just text, 1 < 2", ["just text, 1 < 2"]),
        (
            "<p> a &amp;amp;\n b&#33; <b>bo</b>ld<br>on&eacute;</p><p> </p>",
            ["a &amp; b! bold oné"],
        ),
        (
            "<article><h1>T</h1><p><b>open<br><p>next<ul><li>x<li>y</ul>z",
            ["T", "open", "next", "x", "y", "z"],
        ),
        (
            '<p>a<span class="ad">Buy</span> <code><i class="comment">b</i></code>',
            ["a b"],
        ),
        (f'<nav>Menu</nav><article class="social-story"><p>{STORY}</article>', [STORY]),
        (
            '<title>T</title><style>p{}</style><script>t="</p>x"</script><!-- <p>c</p> --><p>kept',
            ["kept"],
        ),
        (
            f"<nav>{NOISE}</nav><header>{NOISE}</header><p>{STORY}<aside>{NOISE}</aside><footer>{NOISE}",
            [STORY],
        ),
        (
            f'<article><p>{STORY}<div class="adSlot">{NOISE}</div><form>Join</form><p hidden>x<p>{MORE}',
            [STORY, MORE],
        ),
        (
            f'<div><p>{STORY}</div><section id="comments"><article><p>{NOISE}</article></section>',
            [STORY],
        ),
        (
            f'<form><div class="has-sidebar"><p>{STORY}<div class="sidebar">{NOISE}</div></div></form>',
            [STORY],
        ),
        (
            f'<div><ul><li><a href="/">Home</a></ul><p>{STORY} <a href="/">link</a></div>',
            [f"{STORY} link"],
        ),
        (
            f"<article><header><h1>Title</h1></header><div><p>{STORY}</div></article><div>Bye</div>",
            ["Title", STORY],
        ),
        (f"<table><tr><td>Index<td><p>{STORY}<p>{MORE}</table>", [STORY, MORE]),
        (
            '<nav>Menu</nav><article></article><div class="cookie-notice">Accept</div>',
            [],
        ),
        (
            f'<a name="top"><div><h1>T</h1><div>{STORY}</div><ul><li>one</ul></div>',
            ["T", STORY, "one"],
        ),
        (
            f'<div>Skip to the content</div><div class="content-sidebar-wrap"><main><p>{STORY}</main>{NOISE}',
            [STORY],
        ),
        (
            f'<div>Skip to the content</div><form><div role="main" class="sidebar-left"><p>{STORY}</div>Send',
            [STORY],
        ),
        (
            f'<article><h2 id="social-impact">Impact</h2><p>{STORY}<h2 id="comments">2 replies</h2>',
            ["Impact", STORY],
        ),
        (
            f'<article><p>{STORY}<div itemprop="comment"><p>{NOISE}</div></article>',
            [STORY],
        ),
        (
            f'<article><p>{STORY}<table><tr class="ad"><td>Buy<tr><td>one</br>cell</table>',
            [STORY, "one cell"],
        ),
        (
            f'<div class="header">Site</div><article><header class="entry-header"><h1>T</header>{STORY}',
            ["T", STORY],
        ),
        (
            f'<div>Skip to the content</div><div class="content-sidebar"><article><h1>T</h1>{STORY}',
            ["T", STORY],
        ),
        (
            f'<div>{STORY}</div><div id="comments"><article class="comment"><h1>Re</h1>{NOISE}</article>',
            [STORY],
        ),
        (
            f'<div class="topbar">{NOISE}</div><p>{STORY}<ol class="commentlist"><li>{NOISE}</ol>',
            [STORY],
        ),
        (
            '<p style="Visibility:\thidden">x<p style="display : none">y<p style="backface-visibility:hidden">z',
            ["z"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<p>same</p>" * 20_000, ["same"] * 20_000),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_main_text_from_single_page(html, blocks):
    assert main_text(html) == "\n\n".join(blocks)


@given(
    st.lists(
        st.sampled_from(
            [" ", *'< > </ <! <![ <? -- ]]> &# & ; = " / p div td a script'.split()]
        )
    ).map("".join)
)
def test_handles_arbitrary_markup_without_error(html):
    assert main_text(html) == main_text(html).strip()


def test_host_consensus_overrides_incorrect_page_level_selection(spark, no_broadcasts):
    misleading_html = make_site_page("Short.", box=NOISE)
    rows = [
        (page_id, f"http://News.test/{page_id}", make_site_page(STORY, number=page_id))
        for page_id in range(6)
    ]
    rows += [
        (page_id, f"http://news.test/{page_id}", f"<main><p>{MORE}</main>")
        for page_id in range(6, 9)
    ]
    rows += [
        (9, "http://news.test/short", misleading_html),
        (10, "http://news.test/other-template", f"<section>{MORE}</section>"),
        (11, "http://alone.test/", misleading_html),
        (12, None, misleading_html),
    ]
    pages = make_pages(spark, rows)
    assert select_consensus_paths(pages).collect() == [
        ("news.test", ["body>div.page>div.body.text", "body>main"])
    ]
    result = collect_by_id(extract_main_text(pages))
    expected = (
        [(STORY, True)] * 6
        + [(MORE, True)] * 3
        + [("Short.", True), (MORE, False)]
        + [(NOISE, False)] * 2
    )
    assert [
        (result[page_id].text, result[page_id].by_consensus) for page_id in range(13)
    ] == expected


def test_extracts_full_article_split_across_matching_containers():
    page = Page.parse(
        f'<div class="part">{STORY}</div><div class="box">x</div><div class="part">End.</div>'
    )
    assert page.text_of(page.best(["body>div.part"])) == f"{STORY}\n\nEnd."


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "http://a.test/", None),
        (1, "http://a.test/", None),
        (None, "", "<p>a"),
        (2, None, ""),
    ]
    assert sorted(
        (row[:3] for row in extract_main_text(make_pages(spark, rows)).collect()),
        key=str,
    ) == [
        (1, "http://a.test/", ""),
        (1, "http://a.test/", ""),
        (2, None, ""),
        (None, "", "a"),
    ]
    assert extract_main_text(make_pages(spark, [])).collect() == []
