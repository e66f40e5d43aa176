"""Main text of web pages by tree scoring.

A page is read into a tree of its block elements. Every paragraph passes
points for its length and commas up to its ancestors, fully to the parent
and less to those above. A container's points are discounted by the share of
its text that stands in links. The best container is kept, with those of its
siblings that look like a part of the same article. Navigation, adverts,
forms, notices, reader comments and the like are cut from the tree first.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from docsift.llm.common import prepare, slices

#: Elements whose content is no page text.
SILENT = frozenset("script style noscript template textarea select option datalist title iframe object svg math "
                   "canvas audio video head".split())

#: Elements that hold page furniture.
FURNITURE = frozenset("nav footer aside form button menu dialog fieldset label input".split())

#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())

#: Elements that have no end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Blocks that score as paragraphs.
PARAGRAPHS = frozenset("p pre blockquote td li dd div section article".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Words in class, id or role that mark furniture.
FURNITURE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|commentlist|complementary|consent|"
    r"contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|"
    r"pagination|popup|promo|promoted|promotion|recommended|related|replies|respond|search|share|sharing|sidebar|"
    r"social|sponsor|sponsored|subscribe|subscription|toolbar|widget)(?:$|[\s_-]|\d)", re.I)

_OPENING = re.compile(r"<(?:(!--)|(!\[CDATA\[)|([!?])|(/?)([a-zA-Z][^\s/>]*))")
#: In a tag, a quote opens a value directly after an equals sign only.
_TAG_STOP = re.compile(r">|=\s*([\"'])")
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
#: The end tags of silent elements. Their content isn't markup: in ``i<n`` no tag begins.
_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in SILENT}
#: An open element on the left is closed by the start of one on the right.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
              "th": {"td", "th", "tr"}, "option": {"option"}}


class Node:
    """A block element, or the root. ``parts`` holds text blocks and child nodes in order."""

    __slots__ = ("tag", "parent", "parts", "cut", "main", "points", "size", "linked")

    def __init__(self, tag: str, parent: Node | None, cut: bool = False, main: bool = False):
        self.tag, self.parent, self.cut, self.main = tag, parent, cut, main
        self.parts: list[str | Node] = []
        self.points = 0.0
        self.size = self.linked = 0


def _attributes(raw: str) -> dict[str, str]:
    if "=" not in raw and "hidden" not in raw:
        return {}
    return {k.lower(): v.strip("\"'") for k, v in reversed(_ATTRIBUTE.findall(raw))}  # the first of equal names counts


class Markup:
    """The markup of a page, read forward in time that grows with its length, closed or not."""

    def __init__(self, page: str):
        self.page, self.at = page, 0
        self.absent: set[str] = set()
        self.quotes = True

    def after(self, mark: str, at: int) -> int:
        """Where the next ``mark`` ends, 0 if none is left."""
        found = -1 if mark in self.absent else self.page.find(mark, at)
        if found < 0:
            self.absent.add(mark)
            return 0
        return found + len(mark)

    def _tag_end(self, start: int) -> int:
        at = start
        while self.quotes and (m := _TAG_STOP.search(self.page, at)):
            if not m[1]:
                return m.end()
            at = self.after(m[1], m.end()) or m.end()
        self.quotes = False  # a value is never closed: from here on tags end at the next bracket
        return self.after(">", start)

    def __iter__(self) -> Iterator[tuple[int, str | None, bool, str, str]]:
        """Start, literal text, whether the tag closes, its name and attributes; ``at`` is where to go on."""
        search = self.at
        while m := _OPENING.search(self.page, search):
            comment, literal, other, closing, tag = m.groups()
            said = None
            if comment:
                end = self.after("-->", m.start() + 2) or len(self.page)
            elif literal and (end := self.after("]]>", m.end())):
                said = self.page[m.end():end - 3]
            else:
                end = self._tag_end(m.end()) if tag else self.after(">", m.end())
            if not end:  # no markup after all
                search = m.end()
                continue
            self.at = end
            yield m.start(), said, bool(closing), (tag or "").lower(), self.page[m.end():end - 1] if tag else ""
            search = self.at


def _is_furniture(tag: str, marks: dict[str, str], parent: Node) -> bool:
    if tag in FURNITURE or "hidden" in marks or marks.get("aria-hidden") == "true":
        return True
    if "display:none" in marks.get("style", "").replace(" ", "").lower():
        return True
    if tag in ("body", "html", "article", "main"):
        return bool(re.search(r"comment|reply", f"{marks.get('class', '')} {marks.get('id', '')}", re.I)) \
            and tag == "article"
    if tag == "header":  # an article's own header holds its title
        while parent and parent.tag not in ("article", "main"):
            parent = parent.parent
        return parent is None
    return any(FURNITURE_WORDS.search(marks[k]) for k in ("class", "id", "role") if k in marks)


def parse(page: str) -> Node:
    """The tree of the page's blocks; unclosed and misplaced tags are tolerated."""
    root = node = Node("root", None)
    line: list[str] = []  # text of the block being read
    links = linked = at = 0

    def end_block() -> None:
        nonlocal linked
        if line:
            text = " ".join(html.unescape("".join(line)).split())
            if text:
                node.parts.append(text)
                node.size += len(text)
                node.linked += min(linked, len(text))
            line.clear()
        linked = 0

    markup = Markup(page)
    for start, said, closing, tag, raw in markup:
        if start > at:
            line.append(text := page[at:start])
            linked += len(text) if links else 0
        at = markup.at
        if said is not None:
            line.append(html.escape(said))
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = max(0, links + (-1 if closing else 1))
            elif tag == "br":
                line.append(" ")
            continue
        end_block()
        links = 0
        if closing:
            up = node
            while up.parent and up.tag != tag:
                up = up.parent
            if up.parent:
                node = up.parent
        elif tag in SILENT and tag != "head":
            if not raw.endswith("/"):
                end = _ENDS[tag].search(page, at)
                at = markup.at = end and markup.after(">", end.end()) or len(page)
        elif tag not in EMPTY:
            if node.tag == "p" or tag in _CLOSED_BY.get(node.tag, ()):
                node = node.parent
            marks = _attributes(raw)
            main = tag in ("article", "main") or marks.get("role") == "main" or marks.get("itemprop") == "articleBody"
            child = Node(tag, node, _is_furniture(tag, marks, node), main)
            node.parts.append(child)
            if not raw.endswith("/"):
                node = child
    if at < len(page):
        line.append(page[at:])
    end_block()
    return root


def _walk(root: Node) -> Iterator[Node]:
    """The nodes that are not cut, parents first."""
    stack = [root]
    while stack:
        node = stack.pop()
        if not node.cut:
            yield node
            stack += [p for p in reversed(node.parts) if isinstance(p, Node)]


def _blocks(top: Node, everything: bool = False) -> Iterator[str]:
    """Text blocks below ``top`` in page order, those of cut elements only with ``everything``."""
    stack: list[str | Node] = [top]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            yield part
        elif everything or not part.cut:
            stack += reversed(part.parts)


def whole_text(page: str) -> str:
    """All text blocks of the page, menus and adverts too, one to a line."""
    return "\n".join(_blocks(parse(page), everything=True))


def main_text(page: str | None) -> str:
    """The article's text blocks, one to a line; empty for a null or textless page."""
    if not page:
        return ""
    nodes = list(_walk(parse(page)))
    for node in nodes:
        text = [p for p in node.parts if isinstance(p, str)]
        if not text or node.tag not in PARAGRAPHS:
            continue
        size = sum(map(len, text))
        points = 1 + sum(t.count(",") for t in text) + min(size / 100, 3)
        points *= 1 - node.linked / size
        up, share = (node if node.tag in ("div", "section", "article", "td") else node.parent), 1.0
        while up and share > 0.1:
            up.points += points * share
            up, share = up.parent, share / 2 if share == 1 else share * 2 / 3
    for node in reversed(nodes):  # children before parents
        for part in node.parts:
            if isinstance(part, Node) and not part.cut:
                node.size += part.size
                node.linked += part.linked
    fair = {id(n): n.points * (1 - n.linked / n.size) if n.size else 0.0 for n in nodes}
    best = max(nodes, key=lambda n: (fair[id(n)], n.size))  # the outermost of equals
    up = best
    while up:
        if up.main:
            best = up
        up = up.parent
    kept = [best]
    if best.parent and not best.main:
        least = max(2.0, 0.2 * fair[id(best)])
        kept = [n for n in best.parent.parts if isinstance(n, Node) and not n.cut and (
            n is best or fair[id(n)] >= least or n.tag in HEADINGS
            or n.tag == "p" and n.size and n.linked < 0.25 * n.size)]
    elif best.main and best.parent:  # an article may be told in several parts
        kept = [n for n in best.parent.parts if n is best or isinstance(n, Node) and n.main and not n.cut
                and n.tag == best.tag]
    return "\n".join(block for n in kept for block in _blocks(n))


def extract_main_text(pages: DataFrame, key: str = "page_id", page: str = "html",
                      keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """One row for each page: ``key``, the ``keep`` columns and ``text``.

    A null or empty page gives an empty text. Repeated rows give repeated
    results. Other columns of ``pages`` are not read.
    """
    prepare(pages.sparkSession)
    rows = pages.select(key, *keep, pages[page].alias("_page"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]] + ["text string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_page"):
            text = pa.array([main_text(p) for p in batch.column("_page").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], text], [*batch.schema.names[:-1], "text"])

    return rows.mapInArrow(run, schema)
