"""Finding a page's main text. All pages are made up."""

import pytest

from sharecast.llm.html_text import MAX_DEPTH, main_text, with_main_text

LONG = "A long paragraph, with commas, that tells a story about nothing at all."


def page(body, head="<title>Site</title><style>p{}</style><script>var a='</p><p>x';</script>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


@pytest.mark.parametrize("html, text", [
    (page(f"<nav><a href='/'>Home</a></nav><div class='ad'>Buy!</div><article><h1>Title</h1><p>{LONG}</p><p>Short.</p>"
          "</article><footer>&copy; us</footer>"), f"Title {LONG} Short."),
    # unclosed elements, a line break within a block and inline markup that parts no word
    (page(f"<article><p><b>Bold start<br>next   line<p>{LONG}<p>in<i>line</i></article>"), f"Bold start next line {LONG} inline"),
    # no article element: the container that scores best, without comments and sidebars
    (page(f"<div id='top' class='site-header'>Brand</div><div class='page has-sidebar'><div class='x1'><h2>Head</h2><p>{LONG}</p>"
          f"<ul><li>one</li><li>two</li></ul><p>{LONG}</p></div><div class='sidebar-left'><p>{LONG}</p></div>"
          f"<div id='comments'><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div></div>"), f"Head {LONG} one two {LONG}"),
    # a list of links loses against text, whatever its length
    (page("<div>" + f"<p><a href='/x'>{LONG}</a></p>" * 9 + f"</div><div><p>{LONG}</p></div>"), LONG),
    # parts of one text in neighbouring sections belong together
    (page(f"<div><section><p>{LONG}</p></section><section><p>{LONG}</p></section></div>"), f"{LONG} {LONG}"),
    (page(f"<article><header><h1>Its own title</h1></header><form>Name <input></form><p>{LONG}</p>"
          "<aside>See also</aside><div class='cookie-notice'>We use cookies</div></article>"), f"Its own title {LONG}"),
    ("<article><p>&lt;b&gt; &amp;amp; caf&eacute; &#8364;&nbsp;5 &amp <!-- gone --> end</p></article>", "<b> &amp; café € 5 & end"),
    ("just text, no markup: 1 < 2 and 3 > 2", "just text, no markup: 1 < 2 and 3 > 2"),
    ("<p>cut off in a tag <a href='http://x", "cut off in a tag"),
    ("<script>never closed <p>text</p>", ""),
    (page("<nav>only a menu</nav>"), ""),
    (None, ""), ("", ""), ("</p></div>", ""),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_very_long_and_very_deep_pages_are_kept_whole():
    assert main_text(f"<article>{f'<p>{LONG}</p>' * 5000}</article>") == " ".join([LONG] * 5000)
    deep = MAX_DEPTH * 20
    assert main_text("<div>" * deep + LONG + "</div>" * deep + "<p>" + LONG) == f"{LONG} {LONG}"


def test_other_columns_stay_and_a_text_column_is_replaced(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (2, None, "old")], "page_id long, html string, text string")
    assert [tuple(r) for r in with_main_text(pages).orderBy("page_id").collect()] == [(1, "<p>a", "a"), (2, None, "")]
    assert with_main_text(pages.limit(0)).count() == 0
