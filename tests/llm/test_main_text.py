import itertools
import random
import time

import pytest

from mediascope.llm.main_text import extract_main_text, main_text, minimum_cut

PAGES = {
    "": "",
    "Just &lt;text&gt; &amp;amp; more,\tbut a whole sentence all the same.": "Just <text> &amp; more, but a whole sentence all the same.",
    """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body class="page search"><nav><ul>
     <li><a href="/a">One</a></li><li><a href="/b">Two words</a></li></ul></nav><!-- ad <p>x</p> --><div class="ad">Buy this now, it is good.</div>
     <article><header><h1>Head&shy;line</h1></header><p><b>Short.<br><p>A  longer\n paragraph&nbsp;with <a href="x">links</a> in it.</p><p>42</p>
     <aside>Did you know that this is a sidebar?</aside><div class="cookie-notice"><p>We use cookies. Do you agree?</p></div>
     <form><p>Your name, please.</p><input value="<p>"></form><ul><li>first<li>second</ul>
     <section id="comments"><article class="comment"><p>I was here first, said a reader of this page.</p></article></section>
     </article><footer>&copy; example &middot; All rights.</footer></body></html>""":
        "Head­line\nShort.\nA longer paragraph with links in it.\n42\nfirst\nsecond",
    """<body><div id=top-menu><a href=1>Home</a></div><div class='content'><h2>Title</h2><p>It was a long day for everyone in the small town.</p>
     <p>Yes.</p></div><div class="sidebar"><p>Popular stories of the week are listed here.</p></div><p hidden>Not to be seen by anybody at all.</p>""":
        "Title\nIt was a long day for everyone in the small town.\nYes.",
    """<article><h1>Cut off</h1><p>The page ends amid a tag and a <a href="/unfinished""": "Cut off\nThe page ends amid a tag and a",
    "<article><p>a < b and c > d</p><script>never closed <p>x</p>": "a < b and c > d",
    "<nav>Only a menu</nav>": "",
}


@pytest.mark.parametrize("page", PAGES)
def test_written_pages(page):
    assert main_text(page) == PAGES[page]


STORY = "<h1>Title</h1><p>It was a long day for everyone in the small town, and it was not over yet.</p><p>Yes.</p>"
SIDE = "<div class='sidebar'><article><p>Popular stories of the week.</p></article></div>"
COMMENTS = "<section class='comments'><article><p>I was here first, said a reader.</p></article></section>"


@pytest.mark.parametrize("page", [
    f"<body class='overflow-hidden' style='overflow:hidden' aria-hidden='false'><article>{STORY}</article></body>",
    f"<div class='overflow-hidden' data-hidden='x' title='hidden'><article>{STORY}</article></div><p aria-hidden=true>Nobody is to read this line of text.</p>",
    f"<div class='content-sidebar-wrap'><main>{STORY}{COMMENTS}</main>{SIDE}</div>",
    f"<div class='has-sidebar'><main><div class='no-comments'><article>{STORY}</article></div></main></div>{SIDE}",
    f"<main class='with-sidebar'>{STORY}</main>{COMMENTS}",
    f"<form id='page' action='/'><div class='menu-open'><div class='entry-content'>{STORY}</div>{SIDE}</div></form>",
    f"<article>{STORY}</article>{COMMENTS}{SIDE}",
])
def test_frames_named_after_a_part_of_the_page(page):
    assert main_text(page) == "Title\nIt was a long day for everyone in the small town, and it was not over yet.\nYes."


@pytest.mark.parametrize("page", [
    f"<article><svg class='i'/>{STORY}</article>",
    f"<article><svg><path d='M0'/></svg><math display=block />{STORY}</article>",
    f"<article><p title=it's></p>{STORY}</article><p title=it's></p>",
    f"<article title='a > b' data-x=a='b>{STORY}</article>",
    f"<article><datalist><option value=1><option value=2></datalist>{STORY}</article>",
    f"<article><div class='side-by-side'>{STORY}</div></article>",
    f"<main><div class='builder-widget text-share'>{STORY}<div class='related'><p>Read this long story about the same small town next, too.</p></div></div></main>",
    f"<article>{STORY}<div class='share'><p>Share this story with your friends.</p><a href='/x'>Send</a></div></article>",
])
def test_markup_that_hides_no_text(page):
    assert main_text(page) == "Title\nIt was a long day for everyone in the small town, and it was not over yet.\nYes."


def test_long_page_takes_seconds():
    rng = random.Random(5)
    lines = [" ".join(["word"] * rng.choice((1, 3, 12, 30))) + rng.choice(("", ".")) for _ in range(50_000)]
    page = "".join(f"<div><p>{x}</p>" + "</div>" * rng.randint(0, 2) for x in lines)
    start = time.monotonic()
    assert main_text(page)
    assert time.monotonic() - start < 30


def test_minimum_cut_is_the_cheapest():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randint(1, 7)
        source, sink = ([rng.randint(0, 9) for _ in range(n)] for _ in range(2))
        edges = [(a, b, rng.randint(0, 6)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def price(kept):
            return sum(b if k else a for a, b, k in zip(source, sink, kept)) + sum(c for a, b, c in edges if kept[a] != kept[b])

        assert price(minimum_cut(source, sink, edges)) == min(map(price, itertools.product((True, False), repeat=n)))


def test_rows(spark):
    rows = [(1, "u", "<article>One line here.</article>", "old"), (1, None, None, None), (None, "u", "", "old")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {(r.page_id, r.url, r.text) for r in extract_main_text(pages).collect()}
    assert found == {(1, "u", "One line here."), (1, None, ""), (None, "u", "")}
    assert extract_main_text(pages.limit(0)).collect() == []
