import time

import pytest

from claimwise.llm.html_text import extract, main_text

#: A made-up page with every part that is not main text.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/a">One</a></li><li><a>Two</a></li></ul></nav>
<div class="cookie-notice">We use cookies. Accept, please.</div><div id="ad">Buy now, and save.</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b> para&shy;graph,
 with   spaces.<p>Second one&nbsp;here; it is longer, and has more words.<br>New line</p><!-- hidden > -->
<form>Your mail <input name="x"></form><ul><li>Item one<li>Item two</ul>
<section class="comments"><p>Nice article, thanks a lot for it!</p></section></article>
<aside>Most read</aside><footer>&copy; 2024. All rights reserved.</footer></body></html>"""


def test_only_the_article_is_left():
    expected = "A & B First bold para­graph, with spaces. Second one here; it is longer, and has more words. New line Item one Item two"
    assert main_text(PAGE) == expected


def test_page_without_article_element():
    body = "".join(f"<p>Sentence number {i}, which goes on for a while, as text does.</p>" for i in range(5))
    links = "".join(f"<li><a href='/{i}'>Go {i}</a></li>" for i in range(20))
    assert main_text(f"<body><ul>{links}</ul><div>{body}</div></body>").startswith("Sentence number 0")
    assert "Go" not in main_text(f"<body><ul>{links}</ul><div>{body}</div></body>")


def test_links_and_headings_in_text_without_article_element():
    """A made-up page: the links and bold words of its sentences and its headings stay, the menu and the list of other pages go."""
    text = "Rivers carry sand, gravel and silt over long ways; where they slow down, <a href='/d'>a delta</a> forms, <b>grain</b> by grain."
    menu = "".join(f"<li><a href='/{i}'>Go {i}</a></li>" for i in range(9))
    body = f"<h1>Rivers</h1><p>{text}</p><p>{text}</p><h2>The <i>delta</i></h2><p>{text}</p>"
    page = f"<body><h3>Menu</h3><ul>{menu}</ul><div>{body}</div><h3>Most read</h3><ul>{menu}</ul></body>"
    plain = "Rivers carry sand, gravel and silt over long ways; where they slow down, a delta forms, grain by grain."
    assert main_text(page) == f"Rivers {plain} {plain} The delta {plain}"


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "content-sidebar-wrap", "with-comments"])
def test_article_in_a_layout_wrapper(name):
    """Made-up pages: the wrapper's class names a part that stands beside the article."""
    text = "Rivers carry sand, gravel and silt over long ways."
    beside = '<div class="sidebar"><article>Another text, which is a teaser.</article></div>'
    comments = '<div id="comments"><article>Nice article, thanks a lot for it!</article></div>'
    assert main_text(f'<div class="{name}"><article><p>{text}</p></article>{beside}{comments}</div>') == text
    assert main_text(f'<main><div class="{name}"><article><p>{text}</p></article>{beside}</div></main>{comments}') == text


def test_an_article_stays_whole():
    """A made-up article with short cells, a definition list and parts whose names only sound like page parts."""
    text = "<p>" + "Rivers carry sand, gravel and silt over long ways; where they slow down, it sinks. " * 20 + "</p>"
    table = "<table><tr><th>km<td>7</table><dl><dt>Silt<dd>fine</dl><ul><li><a href='/x'>x</a></ul>"
    named = '<section id="related-work"><p>Earlier</p></section><div class="share-price">12</div><div class="search-engine">Ask</div>'
    gone = '<div class="related-posts">Next</div><div class="share">Send</div><ul class="social-icons"><li>f</ul><div class="post-comments">No!</div>'
    found = main_text(f"<body><nav>Menu</nav><article>{text}{table}{named}{gone}</article></body>")
    assert found.endswith("it sinks. km 7 Silt fine x Earlier 12 Ask")


@pytest.mark.parametrize("piece", ["<div>", "<a ", "<span>x", "<p><b>", "<!", "<li>", "<script ", "<a href='", "</div", "<td>x", "<ul><li>x", "&", '<i class="'])
def test_broken_pages_take_linear_time(piece):
    """A megabyte of one broken piece."""
    html = "<body>Text, here." + piece * (1_000_000 // len(piece))
    began = time.monotonic()
    main_text(html)
    assert time.monotonic() - began < 20


def test_comments_are_not_the_article():
    """A made-up page whose only article elements are its comments."""
    text = "Rivers carry sand, gravel and silt over long ways."
    assert main_text(f'<div><p>{text}</p></div><div id="comments"><article>Nice article, thanks!</article></div>') == text


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain text"), (4, "u", "<p>open <b>tags"), (5, "u", "<script>x"), (None, "u", "a < b")]
    got = extract(spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, text int")).collect()
    assert [(r.page_id, r.text) for r in got] == [(1, ""), (2, ""), (3, "plain text"), (4, "open tags"), (5, ""), (None, "a < b")]
    assert all(r.n_chars == len(r.text) for r in got)


def test_very_long_page():
    text = "Word, and word. " * 200_000
    assert main_text(f"<article><p>{text}</p></article>") == text.strip()
