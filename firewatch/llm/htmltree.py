"""A small view of HTML pages as a stream of elements and text blocks."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser

#: Sequences have codes modulo a prime, so that a part's code follows from those before and after it.
CHAIN_SIZE, CHAIN_FACTOR = 2**61 - 1, 1_000_003_000_017

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Elements whose text stays on the line it stands in.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}

#: Elements that never hold readable text.
HIDDEN = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object"}

#: Elements that a head can hold. Any other one begins the body, and so does text.
HEAD_TAGS = {"html", "head", "title", "base", "link", "meta", "style", "script", "noscript", "template"}

#: What ends where an element begins that leaves the end tag out: (elements that end, elements they end within).
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
}

#: Elements that end an open paragraph, unless one of PARAGRAPH_FRAMES lies between.
ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main",
    "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul",
}
PARAGRAPH_FRAMES = {"button", "caption", "object", "table", "td", "template", "th"}


def words_of(value: str) -> list[str]:
    """The lower-case words of a class, id or role."""
    return [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value)]


@lru_cache(maxsize=10_000)
def _described(tag: str, class_: str | None, id_: str | None, role: str | None) -> tuple[list[list[str]], int]:
    """The words of each of an element's names and its own part of the style; sites repeat most of them."""
    names = [words_of(name) for value in (class_, id_, role) if value for name in value.split()]
    return names, zlib.crc32(f"{tag}.{' '.join(sorted((class_ or id_ or '').split()))}".encode("utf-8", "replace"))


def chained(code: int, item: int) -> int:
    """The code of a sequence after one more item."""
    return (code * CHAIN_FACTOR + item + 1) % CHAIN_SIZE


def chain_since(code: int, length: int, before: int) -> int:
    """The code of the last ``length`` items of a sequence, from its code now and before them."""
    return (code - before * pow(CHAIN_FACTOR, length, CHAIN_SIZE)) % CHAIN_SIZE


class Element:
    """An open element: its tag, the words of each class, id and role, and its
    style, a code of its tag and class and those of all elements around it."""

    __slots__ = ("tag", "names", "style", "state")

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: Element | None):
        self.tag, self.state = tag, None
        self.names, own = _described(tag, *map(attributes.get, ("class", "id", "role")))
        self.style = chained(parent.style if parent else 0, own)


class PageReader(HTMLParser):
    """Calls ``opened``, ``closed`` and ``block`` in page order.

    Character references are decoded. A block is the text between two tags that
    aren't inline, with white space as single spaces; empty ones are skipped.
    Unclosed elements end with their parent or where HTML lets their end tag be
    left out, and an unclosed head where the body begins. The time is in
    proportion to the page, however deep its elements lie.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []

    def opened(self, element: Element) -> None: ...

    def closed(self, element: Element) -> None: ...

    def block(self, text: str) -> None: ...

    def read(self, html: str) -> None:
        self.feed(html)
        self.close()
        self._end(0)

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers, which the base class counts here, aren't used

    def _flush(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.block(text)
            self._text.clear()

    def _end(self, depth: int) -> None:
        """Closes the open elements from ``depth`` on."""
        self._flush()
        while len(self.open) > depth:
            element = self.open.pop()
            self._depths[element.tag].pop()
            self.closed(element)

    def _innermost(self, tags: set[str]) -> int:
        """The depth of the innermost open element of these, or -1."""
        return max([self._depths[tag][-1] for tag in tags if self._depths.get(tag)], default=-1)

    def _end_implied(self, tags: set[str], within: set[str]) -> None:
        depth = self._innermost(tags)
        if depth >= 0 and depth > self._innermost(within):
            self._end(depth)

    def _end_head(self) -> None:
        if self.open and self.open[-1].tag == "head":
            self._end(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.handle_endtag("head")
        elif tag not in HEAD_TAGS:
            self._end_head()
        if tag in INLINE:
            self._text.append(" " if tag == "br" else "")
            return
        self._flush()
        if self._depths["p"] and tag in ENDS_PARAGRAPH:
            self._end_implied({"p"}, PARAGRAPH_FRAMES)
        if tag in VOID:
            return
        if tag in IMPLIED_ENDS:
            self._end_implied(*IMPLIED_ENDS[tag])
        self._depths[tag].append(len(self.open))
        self.open.append(Element(tag, dict(attrs), self.open[-1] if self.open else None))
        self.opened(self.open[-1])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        self._flush()
        if depths := self._depths.get(tag):
            self._end(depths[-1])

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if not self.open or self.open[-1].tag not in HIDDEN:
            self._text.append(data)
