"""The main text of web pages, found by text density."""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .columns import id_as_text

TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*+(?:>|\Z)"""
                 r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements without content, those that hold no markup, and those whose text is never shown as page text.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
DRAWN = {"svg", "math"}
SILENT = DRAWN | set("head button select option noscript template object audio video canvas".split())
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
             "tfoot th thead tr ul".split())
#: Elements that an opening tag ends, unless another scope began since; any block ends a paragraph.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "html", "article", "section", "div"}
#: Elements around the article; the second group also wraps whole pages.
ASIDE = set("nav footer aside menu dialog".split())
WRAPPING = {"form", "header"}
#: Words in class, id or role of page parts around the article.
AROUND = set("banner breadcrumb breadcrumbs consent cookie cookies disclaimer footer gdpr login masthead menu modal nav "
             "navbar navigation newsletter notice notices pagination popup promo promoted recommended related share sharing "
             "sidebar signup social sponsor sponsored subscribe toolbar widget widgets complementary contentinfo search".split())
#: Those of advertisements and reader comments, which may be longer than a short article.
APART = set("ad ads advert adverts advertisement advertising comment comments disqus replies respond".split())
#: Words that say nothing about what an element holds: a share-box is for sharing, a share-price is a price.
HOLDERS = set("area bar block body box button buttons column container content form icons inner item items link links list "
              "outer panel post posts row section slot text thread title unit wrap wrapper zone".split())
#: Elements that hold this share of a page's unlinked text, alone or with others of the same name, may be the article.
LARGE_SHARE = 0.5


def around_names(attributes: str) -> tuple[set[str], bool]:
    """What an element's names say about parts around the article, and whether one of them is just that.

    The last telling word of a name decides; listed words before it are only a hint.
    """
    sure, hints = set(), False
    if "=" in attributes:
        for name in " ".join("".join(m) for m in NAMES.findall(attributes)).split():
            words = re.findall(r"[a-z]{2,}", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
            while len(words) > 1 and words[-1] in HOLDERS:
                words.pop()
            if words and words[-1] in AROUND | APART:
                sure.add(words[-1])
            hints = hints or not (AROUND | APART).isdisjoint(words)
    return sure, hints


class Page:
    """The elements of a page in page order, with the text and the tags of each.

    Every step costs the same however deep the elements are nested.
    """

    def __init__(self, source: str):
        self.names, self.parents = ["html"], [0]
        self.chars, self.links, self.link_tags, self.tags = [0], [0], [0], [0]
        self.texts: list[tuple[int, str]] = []
        #: Whether an element is in a link, holds no page text, is in an article, and has an end tag.
        self.linked, self.silent, self.in_article, self.ended = [False], [False], [False], [False]
        #: Elements that tag or names put around the article, by what says so, and those with a mere hint.
        self.around: dict[int, set[str]] = {}
        self.hinted: set[int] = set()
        self.stack, self.depths = [0], {"html": [0]}
        self.scopes = [0]
        at = 0
        while at < len(source):
            found = TAG.search(source, at)
            end = found.start() if found else len(source)
            if end > at:
                self._text(source[at:end])
            if not found:
                break
            at = found.end()
            name = (found[2] or "").lower()
            if found[1]:
                if self.depths.get(name):
                    self.ended[self.stack[self.depths[name][-1]]] = True
                    self._pop(self.depths[name][-1])
            elif name in RAW:
                close = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(source, at)
                at = close.end() if close else len(source)
            elif name:
                self._start(name, found[3])

    def _pop(self, depth: int) -> None:
        """End the open elements from this depth on; the root stays."""
        depth, block = max(depth, 1), False
        while len(self.stack) > depth:
            node = self.stack.pop()
            name = self.names[node]
            self.depths[name].pop()
            block = block or name in BLOCKS
            if name in SCOPES:
                self.scopes.pop()
        if block:
            self.texts.append((self.stack[-1], "\n"))

    def _start(self, name: str, attributes: str) -> None:
        if self.silent[self.stack[-1]] and name in BLOCKS:
            # Page text ends a drawing or the head, and an article any element that was left open.
            for outer in SILENT if name in ("article", "main", "body") else DRAWN | {"head"}:
                if self.depths.get(outer):
                    self._pop(self.depths[outer][0])
        for other in CLOSES.get(name, set()) | ({"p"} if name in BLOCKS else set()):
            if self.depths.get(other) and self.depths[other][-1] > self.scopes[-1]:
                self._pop(self.depths[other][-1])
        parent, node = self.stack[-1], len(self.names)
        self.names.append(name)
        self.parents.append(parent)
        for column, value in ((self.chars, 0), (self.links, 0), (self.link_tags, int(name == "a")), (self.tags, 1),
                              (self.linked, self.linked[parent] or name == "a"), (self.ended, False),
                              (self.silent, self.silent[parent] or name in SILENT),
                              (self.in_article, self.in_article[parent] or name in ("article", "main"))):
            column.append(value)
        self.texts.append((node, "\n" if name in BLOCKS else " " if name == "br" else ""))
        if name in EMPTY or self.silent[node] and attributes.endswith("/"):
            return
        if name not in ("html", "body"):
            sure, hints = around_names(attributes)
            if name in ASIDE or name in WRAPPING and not (name == "header" and self.in_article[parent]):
                sure.add(name)
            if sure:
                self.around[node] = sure
            elif hints:
                self.hinted.add(node)
        self.depths.setdefault(name, []).append(len(self.stack))
        if name in SCOPES:
            self.scopes.append(len(self.stack))
        self.stack.append(node)

    def _text(self, text: str) -> None:
        node = self.stack[-1]
        if self.silent[node]:
            return
        text = html.unescape(text) if "&" in text else text
        size = len(text) - text.count(" ")
        self.chars[node] += size
        if self.linked[node]:
            self.links[node] += size
        self.texts.append((node, text.replace("\n", " ").replace("\r", " ")))

    def _below(self, roots: set[int]) -> list[bool]:
        """Whether each element is one of these or inside one."""
        found = [False] * len(self.names)
        for k in range(1, len(found)):
            found[k] = k in roots or found[self.parents[k]]
        return found

    def surroundings(self) -> set[int]:
        """The elements that are certainly around the article.

        Names and tags can mislead: a form may wrap the page, a ``nav`` may lack
        its end tag, and every paragraph may be a ``widget``.  So an element is
        spared if it holds an article or main element, or, on pages without
        one, a large share of the unlinked text, alone or with others of its
        kind.  The latter never spares advertisements and comments.
        """
        apart = {k for k, kinds in self.around.items() if kinds & APART}
        below = self._below(apart)
        plain = [0 if out else a - b for a, b, out in zip(self.chars, self.links, below, strict=True)]
        holds = [name in ("article", "main") and k not in self.around for k, name in enumerate(self.names)]
        for k in range(len(plain) - 1, 0, -1):
            plain[self.parents[k]] += plain[k]
            holds[self.parents[k]] |= holds[k]
        large = max(1.0, LARGE_SHARE * plain[0])
        sums: dict[str, int] = {}
        above: list[set[str]] = [set()] * len(plain)
        for k in range(1, len(plain)):
            above[k] = above[self.parents[k]]
            if kinds := self.around.get(k, set()) - above[k]:
                for kind in kinds:
                    sums[kind] = sums.get(kind, 0) + plain[k]
                above[k] = above[k] | kinds
        certain = set()
        for k, kinds in self.around.items():
            whole = self.names[k] in ASIDE and self.ended[k]
            share = plain[k] >= large or all(sums[kind] >= large for kind in kinds)
            if self.names[k] in ("article", "main") or not holds[k] and (holds[0] or k in apart or whole or not share):
                certain.add(k)
        return certain

    def densities(self) -> list[float]:
        """Characters per tag of each element, lower the more of its text are links."""
        last = range(len(self.names) - 1, 0, -1)
        for column in (self.chars, self.links, self.link_tags, self.tags):
            for k in last:
                column[self.parents[k]] += column[k]
        share = self.links[0] / max(1, self.chars[0])
        found = []
        for chars, links, link_tags, tags in zip(self.chars, self.links, self.link_tags, self.tags, strict=True):
            tags = max(1, tags)
            plain = max(1, chars - links)
            base = math.log(chars / plain * links + share * chars + math.e) + 1
            ratio = chars / max(1, links) * tags / max(1, link_tags)
            found.append(chars / tags * math.log(ratio + 1) / math.log(base))
        return found

    def main_text(self) -> str:
        """Blocks of the densest subtree, one a line.

        The element whose children have the largest sum of densities is the
        core of the article.  From there the way up to the body is followed as
        long as elements are at least as dense as the body, or to the article
        element that holds the core, so headings and short paragraphs beside
        the core belong to the text.  Elements beside the core that only might
        be surroundings are left out if they are mostly links.
        """
        certain = self.surroundings() if self.around else set()
        gone, density = self._below(certain), self.densities()
        sums = [0.0] * len(density)
        for k in range(1, len(density)):
            if not gone[k]:
                sums[self.parents[k]] += density[k]
        core = max((k for k in range(len(sums)) if not gone[k]), key=lambda k: (sums[k], -k))
        path = [core]
        while path[-1]:
            path.append(self.parents[path[-1]])
        body = next((k for k in path if self.names[k] == "body"), 0)
        articles = [k for k in path if self.names[k] in ("article", "main")]
        top = articles[-1] if articles else next(
            (k for k in reversed(path[:path.index(body)]) if density[k] >= density[body]), body)
        on_path, spared = set(path), self.around.keys() - certain
        inside = [False] * len(density)
        inside[top] = True
        for k in range(top + 1, len(density)):
            doubtful = k in self.hinted or k in spared or self.parents[k] in spared & on_path
            inside[k] = inside[self.parents[k]] and k not in certain and not (
                doubtful and k not in on_path and 2 * self.links[k] > self.chars[k])
        # A line break stays where an element is left out.
        joined = "".join(text if inside[k] else "\n" for k, text in self.texts if inside[k] or inside[self.parents[k]])
        return "\n".join(x for x in (" ".join(line.split()) for line in joined.split("\n")) if x)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; pages without text or html get an empty text."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [Page(x).main_text() if x else "" for x in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts,
                                "n_chars": [len(x) for x in texts]})

    return (pages.select(id_as_text("page_id"), "url", "html")
            .mapInPandas(run, "page_id string, url string, text string, n_chars long")
            .withColumn("page_id", F.col("page_id").cast("long")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main texts of the stored pages."""
    return extract_main_text(read_table(spark, root, "pages"))
