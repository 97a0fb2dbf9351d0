"""Main text of web pages by site style trees.

Pages of one host share templates. Their element trees are merged into a style
tree, whose nodes are elements with the same tags and classes above them. A
node matters if it looks or reads differently from page to page: its importance
is the entropy of its layouts (which elements it holds) and of its contents
over the pages that have it. Where importance is low, the contents that most
pages share are template and are removed; a page with other content there keeps
it. Removed are also elements that say what they are, such as menus, adverts or
reader comments, of which a single page is enough to tell.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firewatch.llm.htmltree import HIDDEN, Element, PageReader, chain_since, chained
from firewatch.plans.workspace import Rounds

#: Elements that are not part of an article by their meaning.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog"} | HIDDEN

#: Words in a class, id or role that mark an element as not part of an article.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}

#: Words that say nothing of their own beside one of those, as in "comment-list".
FRAME_WORDS = {
    "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "icons", "inline",
    "inner", "item", "items", "links", "list", "media", "posts", "section", "signup", "slot", "thread", "top", "unit", "wrapper",
}

#: Those of them that readers' comments have, and articles that are comments.
COMMENT_NAMES = {"comment", "comments"}

#: Elements that hold a page's main text where there are any.
MAIN_TAGS = {"article", "main"}

#: Elements that the style tree judges. Others are text or frames around all of it.
JUDGED_TAGS = {"div", "section", "header", "ul", "ol", "dl", "table", "fieldset", "center", "details", "figure"}


def is_named(element: Element, names: set[str], in_main: bool) -> bool:
    """Whether a class, id or role of the element is one of these names.

    One word of it is enough around an article. Within one, all its words must
    fit: "share-buttons" does, but "share-prices" may be what the article is about.
    """
    if not element.names:
        return False
    if in_main:
        return any(names.intersection(words) and (names | FRAME_WORDS).issuperset(words) for words in element.names)
    return any(names.intersection(words) for words in element.names)


def is_aside(element: Element, in_main: bool) -> bool:
    """Whether an element says that it isn't part of the article."""
    if element.tag in {"html", "body"}:
        return False
    if element.tag in MAIN_TAGS:
        return is_named(element, COMMENT_NAMES, False)
    return element.tag in ASIDE_TAGS or is_named(element, ASIDE_NAMES, in_main) or element.tag == "header" and not in_main


def text_code(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace"))


class _Styles(PageReader):
    """Collects (style, layout, content) of the judged elements of a page."""

    def __init__(self) -> None:
        super().__init__()
        self.found: list[tuple[int, int, int]] = []
        #: (code, length) of all elements and of all blocks so far
        self._elements = self._blocks = (0, 0)

    def opened(self, element: Element) -> None:
        self._elements = chained(self._elements[0], zlib.crc32(element.tag.encode("utf-8", "replace"))), self._elements[1] + 1
        element.state = self._elements, self._blocks

    def closed(self, element: Element) -> None:
        if element.tag in JUDGED_TAGS:
            now = zip((self._elements, self._blocks), element.state)
            self.found.append((element.style, *(chain_since(code, n - old_n, old) for (code, n), (old, old_n) in now)))

    def block(self, text: str) -> None:
        self._blocks = chained(self._blocks[0], text_code(text)), self._blocks[1] + 1


class Aside:
    """An open element that isn't part of the article around it, and the next such one around that."""

    __slots__ = ("element", "above", "is_comment", "in_comment")

    def __init__(self, element: Element, above: Aside | None):
        self.element, self.above, self.is_comment = element, above, is_named(element, COMMENT_NAMES, False)
        self.in_comment = above is not None and (above.is_comment or above.in_comment)


class _MainText(PageReader):
    """Collects text blocks, each with the asides around it.

    Names mislead: a frame around the whole page may be called after the
    sidebar in it. So the page's article is found first, as the article or main
    element with the most text of its own, and what encloses it is no aside.
    """

    def __init__(self, template: dict[int, set[int]]) -> None:
        super().__init__()
        self._template, self._hidden = template, 0
        #: Code and number of all blocks read, and of the blocks kept.
        self._read, self._n_read = 0, 0
        self._aside: Aside | None = None
        self._mains: list[Element] = []
        #: (text, innermost article or main element, innermost aside)
        self._blocks: list[tuple[str, Element | None, Aside | None]] = []

    def opened(self, element: Element) -> None:
        self._hidden += element.tag in HIDDEN
        if aside := is_aside(element, bool(self._mains)):
            self._aside = Aside(element, self._aside)
        if element.tag in MAIN_TAGS:
            self._mains.append(element)
        element.state = aside, self._aside, self._read, self._n_read, len(self._blocks)

    def closed(self, element: Element) -> None:
        self._hidden -= element.tag in HIDDEN
        aside, _, read, n_read, first = element.state
        shared = self._template.get(element.style)
        if shared and chain_since(self._read, self._n_read - n_read, read) in shared:
            del self._blocks[first:]
        if aside:
            self._aside = self._aside.above
        if element.tag in MAIN_TAGS:
            self._mains.pop()

    def block(self, text: str) -> None:
        self._read, self._n_read = chained(self._read, text_code(text)), self._n_read + 1
        if not self._hidden:
            self._blocks.append((text, self._mains[-1] if self._mains else None, self._aside))

    def _around_article(self) -> set[Aside | None]:
        """The asides that enclose the page's article; none if most text is outside such elements."""
        sizes: dict[Element | None, int] = {}
        for text, main, aside in self._blocks:
            # A comment may be an article of its own within the comments.
            is_comment = main and main.state[0] and aside.in_comment
            if not is_comment and aside is (main.state[1] if main else None):  # else it is in an aside within
                sizes[main] = sizes.get(main, 0) + len(text)
        article = max(sizes, key=sizes.get, default=None)
        around, aside = {None}, article.state[1] if article else None
        while aside:
            around.add(aside)
            aside = aside.above
        return around

    def text(self) -> str:
        around = self._around_article()
        shown = [(text, main) for text, main, aside in self._blocks if aside in around]
        return "\n".join([text for text, main in shown if main] or [text for text, _ in shown])


def main_text(html: str | None, template: dict[int, set[int]] | None = None) -> str:
    """The article's blocks, one per line; empty if there are none.

    ``template`` has the contents to remove by the style of their branch. A page
    without an article or main element gives all its text outside the removed
    branches.
    """
    page = _MainText(template or {})
    page.read(html or "")
    return page.text()


def template_branches(pages: DataFrame, least_importance: float = 0.3, least_pages: int = 5) -> DataFrame:
    """(host, branches): the style and content of each host's template branches.

    A node's importance is the greater of its layout and content entropy,
    relative to the most there could be. Copies of a page count once. A node
    on fewer than ``least_pages`` different pages is never judged.

    Entropy is the mean surprise of the contents. So in a node of low importance
    those contents are template whose own surprise, relative to the same most,
    is low too. What few of its pages have isn't.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(*(c.to_pylist() for c in batch.columns)):
                page, code = _Styles(), zlib.crc32((html or "").encode("utf-8", "replace"))
                page.read(html or "")
                rows += [(host, style, kind, value, code) for style, *both in page.found for kind, value in enumerate(both)]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["host", "style", "kind", "value", "page"]
    nodes = pages.select("host", "html").mapInArrow(collect, "host string, style long, kind int, value long, page long")
    counts = nodes.distinct().groupBy("host", "style", "kind", "value").agg(F.count("*").alias("n"))
    rounds = Rounds(pages.sparkSession, "styles")
    counts = rounds.keep(counts)
    total, n = F.sum("n"), F.col("n")
    entropy = F.log(total) - F.sum(n * F.log(n)) / total
    judged = counts.groupBy("host", "style", "kind").agg(total.alias("pages"), (entropy / F.log(total)).alias("importance"))
    low = judged.where(F.col("pages") >= least_pages).groupBy("host", "style").agg(
        F.max("importance").alias("importance"), F.max(F.when(F.col("kind") == 1, F.col("pages"))).alias("pages"))
    low = rounds.keep(low.where(F.col("importance") < least_importance).select("host", "style", "pages"))
    # No content on fewer pages can pass, which leaves few rows to join.
    shared = counts.where((F.col("kind") == 1) & (n > least_pages ** (1 - least_importance)))
    template = shared.join(low, ["host", "style"]).where(1 - F.log(n) / F.log("pages") < least_importance)
    return rounds.keep(template.groupBy("host").agg(F.collect_list(F.struct("style", F.col("value").alias("content"))).alias("branches")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page; null html or url is allowed."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, branches in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                template: dict[int, set[int]] = {}
                for branch in branches or ():
                    template.setdefault(branch["style"], set()).add(branch["content"])
                texts.append(main_text(html, template))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    # Stored first, the branches have a known size: while they are few, pages stay where they are read.
    known = pages.join(template_branches(pages.where("host != ''")), "host", "left")
    return known.select("page_id", "url", "html", "branches").mapInArrow(extract, "page_id long, url string, text string")
