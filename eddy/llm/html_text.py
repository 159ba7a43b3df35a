"""Visible text of web pages, laid out as a browser would show it.

A tree builder follows the rules by which HTML closes elements that authors
leave open.  A walk over the tree skips what is hidden and gives blocks,
list items and table cells their places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.words import table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head script style template noscript title iframe noembed noframes object datalist select audio video canvas".split())
#: Parts of drawings and formulas that are not painted where they stand.
UNPAINTED = {"svg": frozenset("defs desc metadata symbol".split()), "math": frozenset("annotation annotation-xml mphantom".split())}
#: Inside these, a drawing or formula holds ordinary page elements.
ORDINARY_INSIDE = frozenset("annotation-xml foreignobject desc mi mo mn ms mtext".split())
#: Opening one of these ends a drawing or formula that was left open.
ENDS_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol"
    " p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tr ul".split()
)
#: Blocks with an empty line before and after them.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: What may stand in a page's head; other elements and text end it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Opening one of these ends an open paragraph.
ENDS_PARAGRAPH = BLOCKS - frozenset("body html legend li tr dd dt".split())
#: Element that a new one closes -> where the search for it stops.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, {"html"}),
}
#: A closing tag does not reach out of a cell or a table.
FENCES = frozenset(("table", "td", "th", "caption"))
#: Elements nested deeper become siblings, as in browsers; no text is lost.
MAX_DEPTH = 150
#: Cells are padded up to this width; wider ones keep their text.
MAX_PADDING = 40

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
ATTRIBUTE = re.compile(r"""([^\s/=][^\s/=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'][^\s]*))?""")
#: Only attributes with one of these words can hide or show an element.
MAY_HIDE = re.compile("hidden|none|visib", re.I)
#: Elements with other attributes that change how they are laid out.
MEASURED = frozenset(("td", "th", "ol", "li", "dialog"))
#: Most columns and rows that browsers let a cell span.
MAX_SPANS = {"colspan": 1000, "rowspan": 65534}
SPACES = re.compile(r"[ \t\n\r\f]+")


class Node:
    """An element.  ``hidden`` ones are left out with all they contain;
    inside ``veiled`` ones only elements that are made visible again show."""

    __slots__ = ("attributes", "children", "hidden", "tag", "veiled")

    def __init__(self, tag: str, hidden: bool = False, veiled: bool = False, attributes: dict[str, str] | None = None):
        self.tag, self.hidden, self.veiled, self.attributes, self.children = tag, hidden, veiled, attributes or {}, []

    def number(self, name: str, default: int) -> int:
        found = re.match(r"\s*([+-]?\d{1,9})", self.attributes.get(name, ""))
        return int(found[1]) if found else default


def read_attributes(text: str) -> dict[str, str]:
    values: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(text):
        values.setdefault(name.lower(), unescape(value.strip(value[0]) if value[:1] in ("'", '"') else value))
    return values


def hides(values: dict[str, str], veiled: bool) -> tuple[bool, bool]:
    """Whether an element with these attributes is hidden, and whether it is
    veiled inside a parent that is or isn't.  A ``display`` in the style
    outweighs the attribute ``hidden``."""
    style = {}
    for declaration in values.get("style", "").lower().split(";"):
        name, _, value = declaration.partition(":")
        style[name.strip()] = value.partition("!")[0].strip()
    hidden = style["display"] == "none" if style.get("display") else "hidden" in values
    visibility = style.get("visibility")
    return hidden, visibility != "visible" if visibility in ("hidden", "collapse", "visible") else veiled


def build_tree(html: str) -> Node:
    """Tree of elements and text pieces.  Comments and declarations are left
    out; a tag that the page's end cuts off is dropped."""
    root = Node("#root")
    stack = [root]
    at, size, drawings = 0, len(html), False

    def close(tags: set[str], fences: set[str] | frozenset[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                del stack[depth:]
                if not tags - {"p", "li"}:
                    return
                return close(tags, fences)
            if stack[depth].tag in fences:
                return

    def drawing() -> str:
        """``svg`` or ``math`` if the open element belongs to one."""
        for node in reversed(stack):
            if node.tag in UNPAINTED:
                return node.tag
            if node.tag in ORDINARY_INSIDE:
                break
        return ""

    def add(child: Node | str) -> None:
        if stack[-1].tag == "head" and (child.strip(" \t\n\r\f") if isinstance(child, str) else child.tag not in IN_HEAD):
            stack.pop()
        if not (stack[-1].veiled and isinstance(child, str)):
            stack[-1].children.append(child)

    while at < size:
        start = html.find("<", at)
        if start < 0:
            start = size
        if start > at:
            add(unescape(html[at:start]))
        if start == size:
            break
        follows = html[start + 1 : start + 2]
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = size if end < 0 else end + 3
            continue
        if follows in ("!", "?"):
            end = html.find(">", start)
            at = size if end < 0 else end + 1
            continue
        if not (follows.isalpha() or follows == "/"):
            add("<")
            at = start + 1
            continue
        match = TAG.match(html, start)
        if not match:
            end = html.find(">", start)
            at = size if end < 0 else end + 1
            continue
        at = match.end()
        closing, tag, attributes = match[1], match[2].lower(), match[3]
        if closing:
            if tag == "br":
                add(Node("br", stack[-1].veiled))
            elif tag not in VOID:
                fences = FENCES - {tag} if tag not in ("tr", "tbody", "thead", "tfoot", "table") else {"table"} - {tag}
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].tag == tag:
                        del stack[depth:]
                        break
                    if stack[depth].tag in fences:
                        break
            continue
        inside = drawing() if drawings else ""
        if inside and tag in ENDS_DRAWING:
            while drawing():
                stack.pop()
            inside = ""
        if tag in ENDS_PARAGRAPH:
            close({"p"}, FENCES | {"button"})
        if tag in CLOSES:
            close(*CLOSES[tag])
        values = read_attributes(attributes) if attributes and (tag in MEASURED or MAY_HIDE.search(attributes)) else {}
        hidden, veiled = hides(values, stack[-1].veiled) if values else (False, stack[-1].veiled)
        hidden = hidden or tag in HIDDEN or tag == "input" or bool(inside and tag in UNPAINTED[inside])
        hidden = hidden or (tag == "dialog" and "open" not in values) or (tag == "br" and veiled)
        node = Node(tag, hidden, veiled, values)
        add(node)
        if tag in VOID:
            continue
        if tag in UNPAINTED:
            drawings = True
        if (inside or tag in UNPAINTED) and ATTRIBUTE.sub("", attributes).endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
            raw = html[at : end.start() if end else size]
            if not veiled:
                node.children.append(raw if tag in ("script", "style", "xmp") else unescape(raw))
            at = size if not end else (html.find(">", end.end()) + 1 or size)
        elif len(stack) < MAX_DEPTH:
            stack.append(node)
    return root


class _Page:
    """Lines written so far; spaces collapse as in a browser."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = False
        self.gap = False

    def text(self, text: str) -> None:
        flat = SPACES.sub(" ", text)
        if flat == " " or not flat:
            self.space = self.space or bool(flat)
            return
        if self.line and (self.space or flat[0] == " "):
            self.line.append(" ")
        self.line.append(flat.strip(" "))
        self.space = flat[-1] == " "

    def raw(self, text: str) -> None:
        first, *rest = text.split("\n")
        self.line.append(first)
        for line in rest:
            self.end_line(True)
            self.line.append(line)

    def end_line(self, always: bool = False) -> None:
        if self.line or always:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines.append("".join(self.line))
        self.line, self.space = [], False

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.gap = self.gap or spaced


def _cells(node: Node) -> list[list[Node]]:
    """Rows of a table, without those of tables inside its cells."""
    rows: list[list[Node]] = []
    for child in node.children:
        if isinstance(child, str) or child.hidden:
            continue
        if child.tag == "tr":
            rows.append([c for c in child.children if isinstance(c, Node) and not c.hidden and c.tag in ("td", "th")])
        elif child.tag in ("thead", "tbody", "tfoot"):
            rows += _cells(child)
    return rows


def _loose(node: Node) -> list:
    """What a table holds outside its cells, such as the caption."""
    out = []
    for child in node.children:
        if isinstance(child, str) or child.tag not in ("thead", "tbody", "tfoot", "tr"):
            out.append(child)
        elif not child.hidden:
            out += [c for c in _loose(child) if isinstance(c, str) or c.tag not in ("td", "th")]
    return out


def _grid(rows: list[list[Node]]) -> list[list[tuple[int, int, list[str]]]]:
    """(first column, columns, lines) of the cells that begin in each row; a
    cell that spans rows keeps its columns free in the rows below."""
    taken: dict[int, int] = {}  # column -> rows below for which it is taken
    out = []
    for row in rows:
        column, placed, started = 0, [], {}
        for cell in row:
            while taken.get(column):
                column += 1
            columns, down = (min(max(cell.number(k, 1), k == "colspan"), most) for k, most in MAX_SPANS.items())
            placed.append((column, columns, _lines(cell)))
            started |= dict.fromkeys(range(column, column + columns), (down or len(rows)) - 1)
            column += columns
        taken = {k: n - 1 for k, n in taken.items() if n > 1} | {k: n for k, n in started.items() if n}
        out.append(placed)
    return out


def _table(node: Node, page: _Page) -> None:
    for child in _loose(node):
        _walk(child, page)
    page.end_line()
    rows = _grid(_cells(node))
    widths: dict[int, int] = {}
    # Cells of one column first; wider ones then widen the last column they span.
    for column, columns, cell in sorted((c for row in rows for c in row), key=lambda c: c[1]):
        width = min(MAX_PADDING, max(map(len, cell), default=0))
        before = sum(widths.setdefault(k, 0) + 2 for k in range(column, column + columns - 1))
        widths[column + columns - 1] = max(widths.get(column + columns - 1, 0), width - before)
    begins, at = {}, 0
    for column in range(max(widths, default=-1) + 1):
        begins[column] = at
        at += widths.get(column, 0) + 2
    for row in rows:
        for k in range(max((len(cell) for *_, cell in row), default=0)):
            line = ""
            for column, _, cell in row:
                if k < len(cell):
                    line = (line + "  " if line else line).ljust(begins[column]) + cell[k]
            page.line.append(line.rstrip())
            page.end_line()


def _lines(node: Node) -> list[str]:
    page = _Page()
    for child in node.children:
        _walk(child, page)
    page.end_line()
    return page.lines


def _walk(node: Node | str, page: _Page, item: int | None = None, pre: bool = False) -> None:
    if isinstance(node, str):
        return page.raw(node) if pre else page.text(node)
    if node.hidden:
        return None
    tag = node.tag
    if tag == "br":
        return page.end_line(True)
    if tag == "table":
        page.block(True)
        _table(node, page)
        return page.block(True)
    if tag == "text":
        page.space = True
    block, spaced = tag in BLOCKS, tag in SPACED
    if block:
        page.block(spaced)
    if tag in ("li", "dd", "ul", "ol"):
        inner = _Page() if tag in ("li", "dd") else page
        number = node.number("start", 1) - 1
        for child in node.children:
            if isinstance(child, Node) and child.tag == "li" and not child.hidden:
                number = child.number("value", number + 1)
            _walk(child, inner, number if tag == "ol" else None, pre)
        if inner is not page:
            inner.end_line()
            mark = "  " if tag == "dd" else "- " if item is None else f"{item}. "
            for k, line in enumerate(x for x in inner.lines if x):
                page.line.append((mark if not k else " " * len(mark)) + line)
                page.end_line()
    else:
        for child in node.children:
            _walk(child, page, None, pre or tag == "pre")
    if tag in ("td", "th", "text"):
        page.space = True
    if block:
        page.block(spaced)
    return None


def render(html: str | None) -> str:
    """All visible text of a page; empty for null and empty pages.

    Blocks stand on lines of their own, paragraphs and lists between empty
    lines, list items behind ``-`` or their number, table cells in columns.
    """
    return "\n".join(line.rstrip() for line in _lines(build_tree(html or ""))).strip("\n")


def visible_text(html: Column) -> Column:
    @F.pandas_udf("string")
    def rendered(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(render, na_action=None).astype(object)

    return rendered(html)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Visible text of every crawled page."""
    return table(spark, base, "pages").select("page_id", "url", visible_text(F.col("html")).alias("text"))
