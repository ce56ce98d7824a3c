"""The main text of web pages, found by scoring their element tree.

Every paragraph earns points for its length and its commas and passes them to the elements
around it, less to those further out. Points count for less the more of an element's text
lies in links. The best element holds the article; what belongs to it beside that element is
kept too. Menus, adverts and the like are cut out first, by element and by class or id.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from sharecast.sources.tables import read_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*> | </?[a-zA-Z][^<>]*\Z
                        | </?([a-zA-Z][^\s/<>]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>""", re.DOTALL | re.VERBOSE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is text for a program, not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var".split())
PARAGRAPHS = frozenset("p pre td blockquote li dd".split())
# An element that starts ends an open one of these, unless one of the others lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
        "option": ({"option"}, {"select"})}
MAX_DEPTH = 500  # deeper elements become part of the one around them, as in browsers

NOISE_TAGS = frozenset("nav footer aside form button select dialog noscript template svg math object audio video canvas "
                       "head menu".split()) | RAW
# First or last words of the class names, ids and roles of what is not part of an article.
NOISE_NAMES = frozenset("nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar footer "
                        "colophon contentinfo sidebar aside complementary widget related ad ads adbox advert adverts "
                        "advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
                        "notification popup modal overlay dialog alert newsletter subscribe subscription signup login search "
                        "form comment comments commentlist disqus discussion replies respond".split())
NOT_ABOUT_ITSELF = frozenset("has with no without show hide".split())  # as in "has-sidebar"
KEEPERS = frozenset("html body main".split())


class Element:
    __slots__ = ("tag", "names", "parent", "children", "score")

    def __init__(self, tag: str, names: str, parent: Element | None):
        self.tag, self.names, self.parent = tag, names, parent
        self.children: list[Element | str] = []
        self.score = 0.0


def parse(html: str) -> Element:
    """The element tree of a page. Missing and misplaced end tags are mended as browsers do it,
    as far as the text's order and place depend on it."""
    root = node = Element("html", "", None)
    depth, at = 0, 0
    while found := MARKUP.search(html, at):
        if found.start() > at:
            node.children.append(unescape(html[at:found.start()]))
        at = found.end()
        if not found[1]:
            continue
        tag = found[1].lower()
        if html[found.start() + 1] == "/":
            up, steps = node, 0
            while up and up.tag != tag and (tag not in INLINE or up.tag in INLINE):
                up, steps = up.parent, steps + 1
            if up and up.tag == tag and up.parent:
                node, depth = up.parent, depth - steps - 1
            continue
        if tag not in INLINE and tag not in VOID or tag == "hr":
            closes, stops = ENDS.get(tag, ({"p"}, ()))
            up, steps = node, 0
            while up and up.tag not in closes and up.tag not in stops and (tag in ENDS or up.tag in INLINE):
                up, steps = up.parent, steps + 1
            if up and up.tag in closes:
                node, depth = up.parent, depth - steps - 1
        child = Element(tag, found[2], node)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        node.children.append(child)
        if tag not in VOID and tag not in RAW and depth < MAX_DEPTH:
            node, depth = child, depth + 1
    node.children.append(unescape(html[at:]))
    return root


def is_noise(element: Element, in_article: bool) -> bool:
    """Whether an element is known not to be part of an article. An article's own header is."""
    if element.tag in KEEPERS:
        return False
    if element.tag in NOISE_TAGS or element.tag == "header" and not in_article:
        return True
    for values in NAMES.findall(element.names):
        for name in "".join(values).split():
            words = [w.lower() for w in WORDS.findall(name)]
            if words and words[0] not in NOT_ABOUT_ITSELF and not NOISE_NAMES.isdisjoint((words[0], words[-1])) \
                    and not (in_article and words[-1] == "header"):
                return True
    return False


def without_noise(root: Element) -> list[Element]:
    """Cut out all elements that are not part of an article; the others, outer ones first."""
    kept, todo = [], [(root, False)]
    while todo:
        element, in_article = todo.pop()
        kept.append(element)
        in_article |= element.tag == "article"
        element.children = [c for c in element.children if isinstance(c, str) or not is_noise(c, in_article)]
        todo += [(c, in_article) for c in element.children if not isinstance(c, str)]
    return kept


def text_of(elements: list[Element]) -> str:
    """Their text in page order. Blocks and line breaks part words; other elements don't."""
    out, todo = [], list(reversed(elements))
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        elif part.tag in INLINE:
            todo += reversed(part.children)
        else:
            out.append(" ")
            todo += [" ", *reversed(part.children)]
    return " ".join("".join(out).split())


def score(elements: list[Element]) -> None:
    """Give every element the points of the paragraphs in it, discounted by its share of links.

    A text that lies in a container of paragraphs without one of its own counts as one."""
    length: dict[Element, int] = {}
    linked: dict[Element, int] = {}
    commas: dict[Element, int] = {}
    for element in reversed(elements):  # inner ones first
        texts = [c for c in element.children if isinstance(c, str)]
        inner = [c for c in element.children if not isinstance(c, str)]
        loose = [c for c in inner if c.tag in INLINE]
        own = sum(len(t.strip()) for t in texts)
        length[element] = own + sum(length[c] for c in inner)
        linked[element] = length[element] if element.tag == "a" else sum(linked[c] for c in inner)
        commas[element] = sum(t.count(c) for t in texts for c in ",،，、") + sum(commas[c] for c in loose)
        size = own + sum(length[c] for c in loose)
        if element.tag in INLINE or size < 25:
            continue
        points = 1 + commas[element] + size / 100
        up, share = element if element.tag not in PARAGRAPHS else element.parent, 1
        while up:
            up.score += points / (share if share < 3 else 3 * (share - 1))
            up, share = up.parent, share + 1
    for element in elements:
        element.score *= 1 - linked[element] / max(1, length[element])


def main_text(html: str | None) -> str:
    """A page's article as one line of text; empty if there is none.

    White space is one space, blocks are joined by one, and character references are decoded."""
    elements = without_noise(parse(html or ""))
    score(elements)
    best = max(elements, key=lambda e: e.score)  # the outermost of equals
    if not best.score:
        return text_of(elements[:1])
    around = best
    while around and around.tag != "article":
        around = around.parent
    if around:
        return text_of([around])
    if not best.parent:
        return text_of([best])
    siblings = [c for c in best.parent.children if not isinstance(c, str)]
    return text_of([c for c in siblings if c is best or c.score >= 0.2 * best.score or c.tag in PARAGRAPHS
                    or re.fullmatch("h[1-6]", c.tag)])


@pandas_udf(StringType())
def extracted(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None).astype("object")


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page as column ``name``, which replaces one of that name.

    Null, empty and unreadable pages have an empty text."""
    return pages.withColumn(name, extracted(html))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
