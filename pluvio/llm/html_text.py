"""Render web pages as plain text, laid out as a reader would see them.

A tree builder closes the tags that HTML lets authors leave open. Everything
visible is then written out: blocks on lines of their own, list items
with their marks, and table cells aligned in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from textwrap import wrap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_rows, text_or_empty

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title datalist iframe object "
                   "audio video canvas".split())
#: Parts of drawings and formulas that describe them or are only used by other parts.
UNSEEN_IN = {"svg": frozenset("defs metadata desc symbol clippath mask marker pattern".split()),
             "math": frozenset("annotation annotation-xml mphantom".split())}
#: Blocks with a blank line around them, and those that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = SPACED | frozenset("html body div section article aside main nav header footer address form "
                            "fieldset legend li dt dd tr caption figcaption details summary "
                            "thead tbody tfoot center".split())
#: These start a new line too, but may stand in a paragraph: choices, and the labels of a drawing.
LINES = BLOCKS | {"option", "optgroup", "text"}
#: An opening tag ends the open elements named first, up to the nearest one named second.
IMPLIED_ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
    "tr": ("tr td th caption", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
    "thead": ("thead tbody tfoot tr td th caption", "table"),
    "tbody": ("thead tbody tfoot tr td th caption", "table"),
    "tfoot": ("thead tbody tfoot tr td th caption", "table"),
    "option": ("option", "select"), "optgroup": ("option optgroup", "select"), "body": ("head", "html"),
}
IMPLIED_ENDS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in IMPLIED_ENDS.items()}
#: What may stand in a head. Any other tag, and any text that isn't blank, ends it.
HEAD_ONLY = frozenset("title meta link style script base noscript template noframes".split())
#: Text outside these doesn't end an open paragraph.
_PARAGRAPH_SCOPE = frozenset("table td th button object".split())
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SPACES = re.compile(r"[ \t\n\r\f]+")


#: Lists and tables in each other are set further and further in up to this depth. Deeper
#: items keep their marks and deeper rows their lines, but start where the text around them does.
DEEPEST = 40
#: Lines of a cell are wrapped between words at this length, unless it stands at its table's right edge.
CELL_LINE = 80
#: Cells line up within so many letters of a line; further right, two spaces part them.
ALIGNED = 400
#: The most columns and rows that a cell may span, as in browsers.
SPANS = {"colspan": 1000, "rowspan": 65534}


class Element:
    """A node of the page: its tag, whether it shows, and its children in order."""

    __slots__ = ("tag", "shown", "start", "label", "spans", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag = tag
        self.shown = not (tag in UNSEEN or "hidden" in attributes
                          or _HIDDEN.search(attributes.get("style") or ""))
        self.start = attributes.get("start")
        self.label = attributes.get("label") if tag in ("option", "optgroup") else None
        self.spans = (_span(attributes, "colspan"), _span(attributes, "rowspan")) if tag in ("td", "th") else (1, 1)
        self.children: list[Element | str] = []


def _span(attributes: dict[str, str | None], name: str) -> int:
    """How many columns or rows a cell takes; rowspan=0 means all that follow."""
    number = re.match(r"[ \t\n\r\f]*\+?([0-9]{1,9})", attributes.get(name) or "1")
    wanted = int(number[1]) if number else 1
    return min(wanted, SPANS[name]) or (SPANS[name] if name == "rowspan" else 1)


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, with the end tags that authors may leave out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("html", {})]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "textarea":  # browsers show tags in it as they are written
            self.open[-1].children.append(self.get_starttag_text())
            return
        if tag == "html":
            return
        if tag not in HEAD_ONLY:
            self._end_head()
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            self._close({"p"}, _PARAGRAPH_SCOPE)
        element = Element(tag, dict(attributes))
        for outer, unseen in UNSEEN_IN.items():
            if tag in unseen and any(e.tag == outer for e in self.open):
                element.shown = False
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def _close(self, ended: frozenset[str] | set[str], scope: frozenset[str]) -> None:
        """End the outermost open element in ``ended`` that is inside ``scope``."""
        found = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in scope:
                break
            if self.open[i].tag in ended:
                found = i
        if found:
            del self.open[found:]

    def _end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.open.pop()

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        written = self.open[-1].tag == "textarea"
        self.handle_starttag(tag, attributes)
        if not written:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.open[-1].tag == "textarea" and tag != "textarea":
            self.open[-1].children.append(f"</{tag}>")
            return
        if tag == "br":  # browsers read </br> as a line break
            self._end_head()
            self.open[-1].children.append(Element("br", {}))
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in ("td", "th") and tag not in ("tr", "table", "tbody", "thead", "tfoot"):
                return  # a stray end tag doesn't leave its cell

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        self.open[-1].children.append(data)


class Page:
    """Lines of text that grow as elements are written to them."""

    def __init__(self):
        self.lines: list[str] = []
        self.line = ""
        self.blank = False  # whether a blank line is due before the next text

    def text(self, text: str, kept: bool) -> None:
        if kept:
            first, *rest = text.split("\n")
            self._add(first)
            for line in rest:
                self.lines.append(self.line)
                self.line = line
            return
        text = _SPACES.sub(" ", text)
        if not self.line or self.line.endswith(" "):
            text = text.removeprefix(" ")
        self._add(text)

    def _add(self, text: str) -> None:
        if text and self.blank:
            if self.lines:
                self.lines.append("")
            self.blank = False
        self.line += text

    def end_line(self, blank: bool = False) -> None:
        if self.line.strip():
            self.lines.append(self.line.rstrip())
        self.line = ""
        self.blank = self.blank or blank

    def finish(self) -> list[str]:
        self.end_line()
        return self.lines


def render(root: Element, depth: int = 0) -> list[str]:
    """The lines of an element.

    Only lists and tables recurse, down to ``DEEPEST``.
    """
    page = Page()
    work: list[tuple[Element | str | None, str, bool]] = [(c, "", False) for c in reversed(root.children)]
    while work:
        node, after, kept = work.pop()
        if node is None:
            page.end_line(after in SPACED)
        elif isinstance(node, str):
            page.text(node, kept)
        elif not node.shown:
            continue
        elif node.tag == "br":
            page.lines.append(page.line.rstrip())
            page.line = ""
        elif node.tag in ("ul", "ol", "table") and depth < DEEPEST:
            page.end_line(True)
            lines = (table if node.tag == "table" else items)(node, depth + 1)
            if lines:
                page._add(lines[0])
                page.lines += [page.line, *lines[1:-1]] if len(lines) > 1 else []
                page.line = lines[-1]
            page.end_line(True)
        else:
            if node.tag in LINES:
                page.end_line(node.tag in SPACED)
                work.append((None, node.tag, False))
            kept = kept or node.tag in ("pre", "textarea")
            children = node.children
            if node.label:  # shown instead of a choice's text, or above a group of choices
                children = [node.label] if node.tag == "option" else [node.label, *children]
            elif node.tag in ("ul", "ol"):
                children = [_with_mark(child, mark) for mark, child in marked(node)]
            elif node.tag in ("td", "th"):
                children = [" ", *children]
            work += [(child, "", kept) for child in reversed(children)]
    return page.finish()


def marked(element: Element) -> Iterator[tuple[str, Element | str]]:
    """The children of a list, items with their marks."""
    start = element.start or ""
    number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
    for child in element.children:
        if isinstance(child, str) or child.tag != "li":
            yield "", child
        elif child.shown:
            yield f"{number}. " if element.tag == "ol" else "- ", child
            number += 1


def _with_mark(child: Element | str, mark: str) -> Element | str:
    if not mark:
        return child
    item = Element("li", {})
    item.children = [mark, *child.children]
    return item


def items(element: Element, depth: int) -> list[str]:
    """A list: each item after its mark, further lines indented to match."""
    lines: list[str] = []
    for mark, child in marked(element):
        if isinstance(child, str):
            lines += [child.strip()] if child.strip() else []
            continue
        if not child.shown:
            continue
        holder = Element("div", {})
        holder.children = child.children if mark else [child]
        for i, line in enumerate(render(holder, depth)):
            lines.append(((" " * len(mark) if i else mark) + line).rstrip())
    return lines


def table(element: Element, depth: int) -> list[str]:
    """A table: cells of a column start at the same place; other content stands above."""
    above: list[str] = []
    rows: list[list[tuple[int, int, list[str]]]] = []  # cells: first column, the one after it, lines
    covered: dict[int, tuple[int, int]] = {}  # where cells from above reach down: last row, next column
    work = list(reversed(element.children))
    while work:
        node = work.pop()
        if isinstance(node, str):
            above += [node.strip()] if node.strip() else []
        elif not node.shown:
            continue
        elif node.tag in ("thead", "tbody", "tfoot"):
            work += reversed(node.children)
        elif node.tag == "tr":
            column, row = 0, []
            for child in node.children:
                if isinstance(child, str):
                    above += [child.strip()] if child.strip() else []
                elif child.tag not in ("td", "th"):
                    work.append(child)
                elif child.shown:
                    while covered.get(column, (-1, 0))[0] >= len(rows):
                        column = covered[column][1]
                    wide, tall = child.spans
                    if tall > 1:
                        covered[column] = len(rows) + tall - 1, column + wide
                    row.append((column, column + wide, render(child, depth) or [""]))
                    column += wide
            rows.append(row)
        else:
            holder = Element("div", {})
            holder.children = [node]
            above += render(holder, depth)
    return above + aligned(rows)


def aligned(rows: list[list[tuple[int, int, list[str]]]]) -> list[str]:
    """Lay out the cells of a table, each given by its first column, the one after it and its lines."""
    columns = sorted({first for row in rows for first, _, _ in row})
    edges: list[list[tuple[int, int]]] = [[] for _ in range(len(columns) + 1)]  # cells that end there
    placed = []
    for row in rows:
        placed.append([])
        for first, after, lines in row:
            first, after = bisect_left(columns, first), bisect_left(columns, after)
            if after < len(columns):
                lines = [part for line in lines for part in _wrapped(line)]
            edges[after].append((first, min(max(map(len, lines)), CELL_LINE)))
            placed[-1].append((first, lines))
    starts = [0]
    for ended in edges[1:-1]:
        starts.append(max([starts[-1], *(starts[first] + width + 2 for first, width in ended)]))
    found = []
    for row in placed:
        height = max((len(lines) for _, lines in row), default=0)
        parts: list[list[str]] = [[] for _ in range(height)]
        ends = [0] * height
        for first, lines in row:
            for i, line in enumerate(lines):
                if line:
                    indented = len(line) - len(line.lstrip(" "))
                    gap = max(min(starts[first], ALIGNED - indented) - ends[i], 2 if ends[i] else 0)
                    parts[i] += " " * gap, line
                    ends[i] += gap + len(line)
        found += ["".join(line).rstrip() for line in parts]
    return found


def _wrapped(line: str) -> list[str]:
    """A line cut between words where it grows too long; longer words stay whole."""
    if len(line) <= CELL_LINE:
        return [line]
    return wrap(line, CELL_LINE, expand_tabs=False, replace_whitespace=False, break_long_words=False,
                break_on_hyphens=False)


def page_text(html: str) -> str:
    """All visible text of a page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(render(builder.open[0])).strip("\n")


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The visible text of every page.

    Returns page_id and text. Null and empty pages give an empty text, and an empty table an empty
    result; broken markup is read as far as it can be; repeated rows are rendered each. Very long pages
    are rendered whole, in memory in proportion to their length. Other columns are ignored, whatever their names.
    """
    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for page_id, html in rows:
            yield page_id, page_text(html)

    return map_rows(pages, {"id": F.col(id_col).cast("bigint"), "html": text_or_empty(html_col)},
                    "page_id bigint, text string", run)
