"""Visible text of web pages, laid out as a reader sees it.

``parse`` builds the tree of a page: elements that HTML lets authors leave
open are closed where the next one implies it.  ``render`` walks the tree,
skips what a browser does not show, and writes blocks on lines of their own,
paragraphs with an empty line around them, list items with their marks, and
tables with their cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.words import pieces
from loglens.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head title script style template noscript iframe object audio video canvas datalist annotation annotation-xml".split())
HIDDEN_IN_SVG = set("desc metadata defs symbol clippath mask pattern marker".split())
HEAD_CONTENT = set("base basefont bgsound link meta title noscript noframes style script template".split())
LITERAL = {"pre", "textarea"}
SPACED_BLOCKS = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr fieldset".split())
BLOCKS = SPACED_BLOCKS | set(
    "html body div section article aside header footer main nav address form details summary dialog hgroup search "
    "li dt dd tr caption thead tbody tfoot figcaption legend center menu dir optgroup option text".split())
# An opening tag closes these elements if they are open inside the nearest of the fences.
_ROWS, _CELLS = {"thead", "tbody", "tfoot"}, {"td", "th"}
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (_CELLS, {"table", "tr"}), "th": (_CELLS, {"table", "tr"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    **dict.fromkeys(_ROWS, (_ROWS | {"caption", "colgroup"}, {"table"})),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option"}, {"select", "datalist"}), "body": ({"head"}, {"html"}),
}
_CLOSES_P = (BLOCKS | {"hr"}) - {"html", "body", "tr", "thead", "tbody", "tfoot", "caption", "option", "optgroup", "text"}
_P_FENCES = {"button", "td", "th", "caption", "object", "li", "div", "article", "section"}
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
WIDEST, FARTHEST = 80, 240  # longest cell line that widens its column, and where the last aligned column begins
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    """An element: its tag, attributes and children (elements and strings)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    @property
    def visible(self) -> bool:
        given = self.attributes
        return self.tag not in HIDDEN and "hidden" not in given and not _UNSEEN.search(given.get("style") or "")

    @property
    def shown(self) -> list[Node | str]:
        """The children, or of a menu that shows one option only what that option holds."""
        size = self.attributes.get("size") or ""
        if self.tag != "select" or "multiple" in self.attributes or re.fullmatch(r"\s*0*([2-9]|[1-9]\d+)\s*", size):
            return self.children
        options, todo = [], self.children[::-1]
        while todo:
            node = todo.pop()
            if isinstance(node, Node):
                if node.tag == "option":
                    options.append(node)
                else:
                    todo += reversed(node.children)
        chosen = [o for o in options if "selected" in o.attributes][-1:] or [o for o in options if "disabled" not in o.attributes][:1]
        return chosen[0].children if chosen else []


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Node("", {})]
        self.places: dict[str, list[int]] = defaultdict(list)  # where the open elements of each tag stand in ``open``
        self.begun = False  # whether a head can no longer begin

    def _close_from(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def _leave_head(self) -> None:
        if self.open[-1].tag == "head":
            self._close_from(len(self.open) - 1)

    def _innermost(self, tags: set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def _close(self, tags: set[str], fences: set[str]) -> None:
        """Close the innermost element of ``tags``, unless a fence is open inside it."""
        place = self._innermost(tags)
        if place and place >= self._innermost(fences):
            self._close_from(place)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "head" and self.begun:
            return
        self.begun |= tag != "html"
        if tag not in HEAD_CONTENT:
            self._leave_head()
        if tag in _CLOSES_P:
            self._close({"p"}, _P_FENCES)
        if tag in IMPLIED_END:
            self._close(*IMPLIED_END[tag])
        node = Node(tag, dict(attributes))
        if tag in HIDDEN_IN_SVG and self.places.get("svg"):
            node.attributes["hidden"] = None
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close({tag}, {"table"} if tag not in {"table", "html", "body"} else set())

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.begun = True
            self._leave_head()
        self.open[-1].children.append(data)


def parse(html: str) -> Node:
    """The root of the page's tree; any text gives a tree."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


class _Lines:
    """Text under way: white space collapses, blocks end lines, paragraphs leave one empty."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = self.fresh = True  # whether the text so far ends in white space, or in an empty line
        self.mark = ""

    def add(self, text: str, literal: bool = False) -> None:
        if literal:
            first, *more = text.split("\n")
            self.line.append(first)
            for part in more:
                self.end(True)
                self.line.append(part)
            self.gap = False
            return
        text = _SPACE.sub(" ", text)
        if self.gap:
            text = text.lstrip(" ")
        if text:
            self.line.append(self.mark + text)
            self.mark, self.gap = "", text.endswith(" ")

    def end(self, always: bool = False) -> None:
        line = "".join(self.line).rstrip(" ")
        if line or always:
            self.lines.append(line)
            self.fresh = False
        self.line, self.gap = [], True

    def space(self) -> None:
        self.end()
        if self.lines and not self.fresh:
            self.lines.append("")
        self.fresh = True

    def text(self) -> str:
        self.end()
        return "\n".join(self.lines).strip("\n")


def _aligned(rows: list[list[str]]) -> list[str]:
    """Rows of cells as lines whose columns begin at the same place.

    Cell lines of over ``WIDEST`` characters do not widen their column, and columns
    are aligned up to ``FARTHEST`` characters from the left.  So one long cell
    does not pad all other rows.
    """
    split = [[cell.split("\n") for cell in row] for row in rows]
    width = [0] * max(map(len, split), default=0)
    for row in split:
        for i, cell in enumerate(row):
            width[i] = max(width[i], *(len(line) for line in cell if len(line) <= WIDEST), 0)
    starts = [min(start, FARTHEST) for start in accumulate((w + 2 for w in width), initial=0)]
    lines = []
    for row in split:
        cells, k = list(zip(starts, row)), 0
        while cells:
            line, length = [], 0
            for start, cell in cells:
                if cell[k]:
                    line.append(" " * max(start - length, 2 if length else 0) + cell[k])
                    length += len(line[-1])
            lines.append("".join(line).rstrip())
            k += 1
            cells = [(start, cell) for start, cell in cells if len(cell) > k]
    return lines


def render(root: Node) -> str:
    """The text that the tree shows."""
    out, tables = [_Lines()], []
    lists: list[list] = []
    literal = 0
    todo: list[tuple[Node | str, bool]] = [(root, False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            if not (tables and len(out) == tables[-1][1] and not node.strip()):
                out[-1].add(node, bool(literal))
            continue
        tag = node.tag
        if not leaving:
            if not node.visible:
                continue
            if tag == "br":
                out[-1].end(True)
                continue
            if tag in SPACED_BLOCKS and not (tag in {"ul", "ol"} and lists):
                out[-1].space()
            elif tag in BLOCKS:
                out[-1].end()
            if tag in {"ul", "ol", "menu"}:
                start = node.attributes.get("start") or ""
                lists.append([tag == "ol", int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1])
            elif tag == "li":
                numbered = lists and lists[-1][0]
                out[-1].mark = "  " * (len(lists) - 1) + (f"{lists[-1][1]}. " if numbered else "- ")
                if numbered:
                    lists[-1][1] += 1
            elif tag in LITERAL:
                literal += 1
            elif tag == "table":
                tables.append(([], len(out)))
            elif tag == "tr" and tables:
                tables[-1][0].append([])
            elif tag in _CELLS and tables:
                out.append(_Lines())
            todo.append((node, True))
            todo += [(child, False) for child in reversed(node.shown)]
            continue
        if tag in _CELLS and tables and len(out) > tables[-1][1]:
            rows = tables[-1][0]
            if not rows:
                rows.append([])
            rows[-1].append(out.pop().text())
        elif tag == "table":
            for line in _aligned(tables.pop()[0]):
                out[-1].line = [line]
                out[-1].end(True)
        elif tag in {"ul", "ol", "menu"}:
            lists.pop()
        elif tag in LITERAL:
            literal -= 1
        if tag == "li":
            out[-1].mark = ""
        if tag in SPACED_BLOCKS and not (tag in {"ul", "ol"} and lists):
            out[-1].space()
        elif tag in BLOCKS:
            out[-1].end()
    return out[0].text()


def visible_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with its column ``html`` replaced by the visible text, as ``text``.

    Other columns stay (an earlier ``text`` does not); a null page has a null text.
    """
    pages = pages.select(*(c for c in pages.columns if c not in {html, "text"}), F.col(html).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            text = [None if page is None else render(parse(page)) for page in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*piece.columns[:-1], pa.array(text, pa.string())], piece.schema.names)

    return pages.mapInArrow(run, pages.schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url and visible text of every row of ``pages``."""
    return visible_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
