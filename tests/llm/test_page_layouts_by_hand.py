"""Articles in common page layouts. The pages are written by hand for this test, apart from the practice pages."""

import time

import pytest

from tickerlake.llm import page_text

PARAGRAPHS = [
    "The harbour reopened on Monday after nine days of repairs, and the first ferries left before sunrise.",
    "Engineers had found cracks in two of the older piers. Nobody was hurt, but the east side stayed closed.",
    "Shop owners near the quay said that they had lost most of a week's trade, and asked the council for help.",
    "A spokesman for the port promised new inspections every spring; the report will be public, he added.",
    "Fishing boats were allowed back at noon. By the evening all forty berths were taken again.",
    "The next storm is expected on Friday, though forecasters say that it should pass well to the north.",
]
TITLE = "Harbour open again"
BODY = f"<h1>{TITLE}</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
NAV = '<nav><a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport</a></nav>'
SIDE = '<div class="sidebar"><h3>Most read</h3><ul><li><a href="/a">Bridge closed</a></li><li><a href="/b">New mayor</a></li></ul></div>'
FOOT = '<footer>&copy; 2024 The Daily Quay. <a href="/terms">Terms</a></footer>'
NOTE = '<div class="comments"><h3>Comments</h3><div class="comment"><b>Ann</b><p>About time, the detour was awful.</p></div></div>'
PAGES = {
    "plain": BODY,
    "side by side": f'<div class="has-sidebar">{BODY}</div>',
    "with header": f'<div class="page-with-header">{BODY}</div>',
    "top": f'<div class="top">{BODY}</div>',
    "form around the article": f"<form action=/>{BODY}</form>",
    "form around the page": f'<form id="aspnetForm">{NAV}<div id="content">{BODY}</div>{FOOT}</form>',
    "proper article in a named frame": f'<div class="has-sidebar"><article>{BODY}</article>{SIDE}</div>',
    "article below top": f'<div id="top">{NAV}<article>{BODY}</article></div>{FOOT}',
    "random names": f'<div class="css-1x2y"><div class="a9f3">{BODY}</div></div>{FOOT}',
    "desktop": f'<div class="desktop-only">{NAV}<main>{BODY}</main></div>',
    "open comments": f'<div class="comments-open"><div class="post">{BODY}</div>{NOTE}</div>',
    "no ads": f'<section class="no-ads"><div>{BODY}</div></section>{SIDE}',
    "sticky header": f'<body class="sticky-header">{NAV}<div class="entry">{BODY}</div>{FOOT}</body>',
    "footer below": f'<div class="above-footer"><div class="story">{BODY}</div></div>{FOOT}',
    "two columns": f'<div class="row"><div class="col-8">{BODY}</div><div class="col-4">{SIDE}</div></div>',
    "menu open": f'<div class="menu-open layout">{NAV}<div class="main">{BODY}</div></div>',
    "unclosed button": f'<div class="search"><button>Find</div><article>{BODY}</article>{FOOT}',
    "unclosed button and a later one": f"<button>Menu<main>{BODY}</main><button>Send</button>",
    "cookies accepted": f'<div class="cookies-accepted"><article>{BODY}</article></div>',
    "deep frames": f'<div class="site"><div class="with-sidebar"><div class="inner"><div class="content">{BODY}</div>{SIDE}</div></div></div>{FOOT}',
    "comments below": f'<article>{BODY}</article>{NOTE}{FOOT}',
    "logged in": f'<div class="logged-in social-enabled">{NAV}<div class="post-body">{BODY}</div></div>',
}


@pytest.fixture(scope="module")
def trees():
    return page_text.train()


def _text(source, trees):
    page = page_text.Page(source)
    return page_text.main_text(page, trees.log_odds(page_text.node_features([page])))


@pytest.mark.parametrize("name", PAGES)
def test_article_is_kept_and_nothing_else(trees, name):
    assert _text(f"<html><head><title>Quay</title></head>{PAGES[name]}</html>", trees) == "\n\n".join([TITLE, *PARAGRAPHS])


def test_time_grows_with_the_page(trees):
    def seconds(count):
        start = time.process_time()
        page_text.Page("<p>one</b> <font>word</i>" * count)
        return time.process_time() - start

    seconds(1000)
    assert seconds(32_000) < 12 * max(seconds(8000), 0.05)
