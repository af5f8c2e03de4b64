"""A small HTML reader for stored portal pages.

Spark's XML functions reject ordinary HTML, so pages of the HTML portal are
read in Python with the standard library's ``html.parser``.  This module only
builds an element tree and answers the few questions the extractors ask
(elements by tag and class, their text, own text and attributes); every
value it returns is a raw string, and all normalisation happens in Spark.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
# Tags that end an open paragraph.
BLOCK_TAGS = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2",
              "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
_SPACE = re.compile(r"\s+")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "start", "end")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None", start: int):
        self.tag, self.attrs, self.parent, self.start = tag, attrs, parent, start
        self.children: list = []
        self.end = start

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def iter(self):
        """Descendants in document order."""
        open_ = [iter(self.children)]
        while open_:
            child = next(open_[-1], None)
            if child is None:
                open_.pop()
            elif isinstance(child, Element):
                yield child
                open_.append(iter(child.children))

    def select(self, tag: str | None = None, cls: str | None = None) -> list["Element"]:
        return [e for e in self.iter()
                if (tag is None or e.tag == tag) and (cls is None or e.has_class(cls))]

    def first(self, tag: str | None = None, cls: str | None = None) -> "Element | None":
        for e in self.iter():
            if (tag is None or e.tag == tag) and (cls is None or e.has_class(cls)):
                return e
        return None

    def child_elements(self, tag: str | None = None) -> list["Element"]:
        return [c for c in self.children if isinstance(c, Element) and (tag is None or c.tag == tag)]

    def _texts(self):
        open_ = [iter(self.children)]
        while open_:
            child = next(open_[-1], None)
            if child is None:
                open_.pop()
            elif isinstance(child, Element):
                open_.append(iter(child.children))
            else:
                yield child

    def text(self) -> str:
        """All descendant text with white space collapsed and trimmed."""
        return _SPACE.sub(" ", "".join(self._texts())).strip()

    def own_text(self) -> str:
        """Direct text children only, white space collapsed and trimmed."""
        return _SPACE.sub(" ", "".join(c for c in self.children if isinstance(c, str))).strip()


class _TreeBuilder(HTMLParser):
    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.line_starts = [0] + [m.end() for m in re.finditer("\n", source)]
        self.root = Element("#document", {}, None, 0)
        self.root.end = len(source)
        self.current = self.root

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _end_open(self, tag: str, scopes: set[str], start: int) -> None:
        """End an element of this tag that is still open within the current scope."""
        node = self.current
        while node is not self.root and node.tag != tag and node.tag not in scopes:
            node = node.parent
        if node is not self.root and node.tag == tag:
            walk = self.current
            while walk is not node.parent:
                walk.end = start
                walk = walk.parent
            self.current = node.parent

    def handle_starttag(self, tag, attrs):
        start = self._offset()
        if tag in BLOCK_TAGS:
            self._end_open("p", BLOCK_TAGS - {"p"}, start)
        if tag == "li":
            self._end_open("li", {"ul", "ol"}, start)
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current, start)
        self.current.children.append(node)
        if tag in VOID_TAGS:
            node.end = start + len(self.get_starttag_text() or "")
        else:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        start = self._offset()
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current, start)
        node.end = start + len(self.get_starttag_text() or "")
        self.current.children.append(node)

    def handle_endtag(self, tag):
        node = self.current
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is self.root:
            return
        start = self._offset()
        close = self.source.find(">", start)
        end = close + 1 if close >= 0 else len(self.source)
        walk = self.current
        while walk is not node:
            walk.end = start
            walk = walk.parent
        node.end = end
        self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse(source: str) -> Element:
    """The element tree of an HTML document; unclosed elements end where the document ends."""
    builder = _TreeBuilder(source)
    builder.feed(source)
    builder.close()
    node = builder.current
    while node is not builder.root:
        node.end = len(source)
        node = node.parent
    return builder.root


def outermost(root: Element, tag: str, cls: str) -> list[Element]:
    """Matching elements that are not inside another matching element, in document order."""
    out = []

    open_ = [iter(root.child_elements())]
    while open_:
        child = next(open_[-1], None)
        if child is None:
            open_.pop()
        elif child.tag == tag and child.has_class(cls):
            out.append(child)
        else:
            open_.append(iter(child.child_elements()))
    return out


def card_fields(source: str, card: Element) -> dict:
    """Raw fields of one listing card, as the card holds them."""
    link = card.first("a")
    price = card.first("p", "card__price")
    currencies = price.select(cls="card__currency") if price is not None else []
    titles = card.select(cls="card__title--primary")
    address = card.first(cls="card__address")
    expenses = card.first(cls="card__expenses")
    features = []
    for holder in card.select(cls="card__main-features"):
        for item in holder.child_elements("li"):
            icon = item.first("i")
            features.append({"cls": icon.attrs.get("class", "") if icon is not None else None,
                             "text": item.text()})
    return {
        "html": source[card.start:card.end],
        "has_link": link is not None,
        "href": link.attrs.get("href", "") if link is not None else None,
        "has_price": price is not None,
        "noprice": price is not None and price.first(cls="card__noprice") is not None,
        "currency": currencies[0].text() if currencies else None,
        "price_text": price.own_text() if price is not None else None,
        "address": address.text() if address is not None else None,
        "title": titles[-1].text() if titles else None,
        "expenses": expenses.text() if expenses is not None else None,
        "features": features,
    }


def listing_cards(source: str) -> list[dict]:
    """Raw fields of every outermost ``div.listing__item`` of a result page."""
    root = parse(source)
    return [card_fields(source, c) for c in outermost(root, "div", "listing__item")]


def seed_fields(source: str) -> dict:
    """Text of the first ``h1`` and of every ``a`` directly inside a ``.pagination__page``."""
    root = parse(source)
    h1 = root.first("h1")
    links = [a.text() for holder in root.select(cls="pagination__page")
             for a in holder.child_elements("a")]
    # Document order across holders: holders are visited in document order already.
    return {"h1": h1.text() if h1 is not None else None, "links": links}
