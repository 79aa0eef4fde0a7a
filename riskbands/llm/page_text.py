"""Render web pages to plain text the way a browser lays them out.

A tree is built from the page's tags, with the end tags that HTML lets
authors leave out.  Everything a reader would see is then written: blocks
stand on lines of their own, paragraphs and headings between blank lines,
list items behind marks and indented by level, and the cells of a table in
aligned columns.  Scripts, styles, the page head, and elements hidden by
attribute or inline style are left out.  Formulas and the labels of drawings
are text too; their annotations, titles and definitions aren't shown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbands.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title meta link datalist iframe object audio video canvas".split())
METADATA = frozenset("title meta link base style script noscript noframes template".split())  # all else ends the page head
#: Parts of drawings and formulas that aren't shown where they stand.
UNDRAWN = frozenset("defs desc metadata symbol clippath mask pattern marker annotation annotation-xml mphantom".split())
#: Parts of drawings and formulas that hold HTML.
HOLDS_HTML = frozenset("foreignobject desc title annotation-xml mi mn mo ms mtext".split())
#: Tags that can't lie in a drawing or formula, and so end an open one.
LEAVES_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol"
    " p pre ruby s small span strong strike sub sup table tt u ul var".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4"
    " h5 h6 header hr html legend li main menu nav ol p pre section summary table ul".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 menu ol p pre table ul".split())
#: Tags whose start ends an open element, and the elements in which that one must lie.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
HOLDS_P = frozenset({"td", "th", "table", "button", "li", "dd", "div", "body"})  # an open p outside of these stays open
HIDING = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
SPACES = re.compile(r"[ \t\n\f\r]+")
ALIGNED_WIDTH = 40  # longer cells don't widen their column
MOST_COLUMNS, MOST_ROWS = 1000, 65534  # that one cell may span in HTML


@dataclass
class Element:
    tag: str
    attrs: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    drawn: bool = False  # part of an SVG drawing or a MathML formula
    holds: str = "html"  # or "svg", where text isn't shown, "label", where it is, or "math"

    def hidden(self) -> bool:
        """Whether neither the element nor anything in it is shown."""
        if self.drawn and (self.tag in UNDRAWN or self.attrs.get("display") == "none"):
            return True
        return (self.tag in UNSEEN or "katex-mathml" in (self.attrs.get("class") or "")  # repeats a formula for screen readers
                or "hidden" in self.attrs or bool(HIDING.search(self.attrs.get("style") or ""))
                or (self.tag == "input" and (self.attrs.get("type") or "").lower() == "hidden"))

    def visible(self, around: bool) -> bool:
        """Whether text directly in the element is seen; elements within may decide otherwise."""
        own = VISIBILITY.search(self.attrs.get("style") or "")
        value = own[1].lower() if own else self.attrs.get("visibility") if self.drawn else None
        return value == "visible" if value in ("visible", "hidden", "collapse") else around


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing what its author left open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def end(self, tags: set[str], within: frozenset[str] | set[str]) -> None:
        """Close the innermost open element of these tags, unless one of ``within`` lies between."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in tags:
                del self.open[depth:]
                return
            if tag in within:
                return

    def end_head(self) -> None:
        while self.open[-1].tag == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]], closed: bool = False) -> None:
        if tag == "html":
            return
        if tag not in METADATA:
            self.end_head()
        if tag in LEAVES_DRAWING:
            while self.open[-1].holds != "html":
                self.open.pop()
        if tag in BLOCKS:
            self.end({"p"}, HOLDS_P)
        if tag in ENDS:
            self.end(*ENDS[tag])
        holds = self.open[-1].holds
        element = Element(tag, dict(attrs), drawn=holds != "html" or tag in ("svg", "math"))
        if element.drawn:
            element.holds = (tag if tag in ("svg", "math") else "html" if tag in HOLDS_HTML
                             else "label" if tag == "text" and holds == "svg" else holds)
        self.open[-1].children.append(element)
        if tag not in VOID and not (closed and element.drawn):
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs, closed=True)  # outside of drawings and formulas the slash means nothing

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID and tag != "html":
            self.end({tag}, {"table"} if tag not in ("table", "body") else set())

    def handle_data(self, data: str) -> None:
        blank = not data.strip(" \t\n\f\r")
        if not blank:
            self.end_head()
        holds = self.open[-1].holds
        if holds != "svg" and not (blank and holds == "math"):
            self.open[-1].children.append(data)

    def unknown_decl(self, data: str) -> None:
        if data.startswith("CDATA[") and self.open[-1].drawn:
            self.handle_data(data[6:])


class Flow:
    """Lines of text as blocks and inline text arrive."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = False  # a blank that counts only if more text follows on the line
        self.gap = 0  # blank lines due before the next text

    def text(self, data: str, exact: bool) -> None:
        if exact:
            head, *rest = data.split("\n")
            self.put(head)
            for line in rest:
                self.feed()
                self.put(line)
            return
        words = SPACES.sub(" ", data)
        if words.startswith(" "):
            self.space = bool(self.line)
        if body := words.strip(" "):
            self.put(" " * self.space + body)
            self.space = words.endswith(" ")

    def put(self, text: str) -> None:
        if text:
            if self.gap and self.lines and not self.line:
                self.lines += [""] * self.gap
            self.gap = 0
            self.line.append(text)

    def feed(self) -> None:
        """End the line, also an empty one."""
        if not self.line and self.gap and self.lines:
            self.lines += [""] * self.gap
        self.gap = 0
        self.lines.append("".join(self.line).rstrip())
        self.line, self.space = [], False

    def block(self, gap: int = 0) -> None:
        """Begin a new block, ``gap`` blank lines after the last one."""
        if self.line:
            self.feed()
        self.space = False
        self.gap = max(self.gap, gap)

    def add(self, lines: list[str], gap: int = 0) -> None:
        self.block(gap)
        for line in lines:
            self.put(line)
            self.feed()
        self.gap = max(self.gap, gap)

    def done(self) -> list[str]:
        self.block()
        lines = self.lines
        while lines and not lines[-1]:
            lines.pop()
        return lines


Cell = tuple[int, int, list[str]]  # columns, rows, lines


def placed_cells(rows: list[list[Cell] | None]) -> Iterator[list[Cell]]:
    """Each row's cells as ``(first column, columns, lines)``, beside the cells that reach down from rows above."""
    covered: dict[int, int] = {}  # rows that a column is still taken for
    for row in rows:
        if row is None:  # no cell reaches into another part of the table
            covered = {}
            continue
        at, cells, below = 0, [], {c: n - 1 for c, n in covered.items() if n > 1}
        for columns, deep, lines in row:
            while at in covered:
                at += 1
            cells.append((at, columns, lines))
            if deep > 1:
                below |= dict.fromkeys(range(at, at + columns), deep - 1)
            at += columns
        covered = below
        yield cells


def table_lines(rows: list[list[Cell] | None]) -> list[str]:
    """Rows of cells in columns two blanks apart; None stands between the parts of a table."""
    placed, widths = list(placed_cells(rows)), {}
    for at, columns, lines in (cell for row in placed for cell in row):
        if columns == 1:
            widths[at] = max([widths.get(at, 0), *(len(x) for x in lines if len(x) <= ALIGNED_WIDTH)])
    last = max((at for row in placed for at, _, _ in row), default=0)
    starts = list(accumulate((widths.get(c, 0) + 2 for c in range(last)), initial=0))
    out = []
    for row in placed:
        for i in range(max((len(lines) for _, _, lines in row), default=0)):
            line = ""
            for at, _, lines in row:
                if i < len(lines) and lines[i]:
                    line = (line.ljust(starts[at]) if len(line) <= starts[at] - 2 or not line else line + "  ") + lines[i]
            out.append(line.rstrip())
    return out


def span(value: str | None, most: int) -> int:
    """Number of columns or rows that an attribute gives a cell."""
    return min(most, int(value)) if value and value.isascii() and value.isdigit() and len(value) < 9 else 1


def stands_apart(node: Element) -> bool:
    """Whether a part of a drawing or formula has a place of its own, so that its text doesn't join the text before."""
    return node.drawn and (node.tag in ("svg", "text", "foreignobject", "mtd")
                           or node.tag in ("tspan", "textpath") and ("x" in node.attrs or "y" in node.attrs))


def drawn_children(node: Element) -> list[Element | str]:
    """What is shown of a part of a drawing or formula: one choice of a switch, and fractions with a slash."""
    parts = [c for c in node.children if isinstance(c, Element)]
    if node.tag == "switch":
        return sorted(parts, key=lambda c: "systemlanguage" in c.attrs)[:1]
    if node.tag == "mfrac" and len(parts) == 2:
        above, below = (["(", c, ")"] if c.tag == "mrow" and len(c.children) > 1 else [c] for c in parts)
        return [*above, "/", *below]
    return node.children


def render(root: Element) -> str:
    """Visible text of a tree.  Works through a list instead of recursion, so nesting may be deep."""
    page = Flow()
    flows, tables, counters, exact = [page], [], [], 0
    todo: list[tuple[Element | str, bool, bool]] = [(root, False, True)]
    while todo:
        node, leaving, seen = todo.pop()
        if isinstance(node, str):
            if seen:
                flows[-1].text(node, exact > 0)
            continue
        tag, flow = node.tag, flows[-1]
        if not leaving:
            if node.hidden():
                continue
            seen = node.visible(seen)
            if tag == "br":
                if seen:
                    flow.feed()
                continue
            if tag == "img" and seen and node.attrs.get("alt"):
                flow.text(node.attrs["alt"] or "", False)
            if tag in ("li", "td", "th", "blockquote"):
                flows.append(Flow())
            elif tag in BLOCKS:
                flow.block(int(tag in SPACED and not (counters and tag in ("ul", "ol", "menu"))))
            if tag in ("ul", "ol", "menu"):
                start = node.attrs.get("start") or "1"
                counters.append(int(start) if tag == "ol" and re.fullmatch(r"-?\d{1,9}", start) else 1 if tag == "ol" else None)
            elif tag == "table":
                tables.append([])
            elif tag in ("tr", "thead", "tbody", "tfoot") and tables:
                tables[-1].append([] if tag == "tr" else None)
            exact += tag in ("pre", "textarea")
            if stands_apart(node):
                flow.text(" ", False)
            todo.append((node, True, seen))
            shown = drawn_children(node) if node.drawn else node.children
            if tag == "details" and "open" not in node.attrs:
                shown = [c for c in shown if isinstance(c, Element) and c.tag == "summary"]
            todo += [(c, False, seen) for c in reversed(shown)]
            continue
        exact -= tag in ("pre", "textarea")
        if stands_apart(node):
            flow.text(" ", False)
        if tag in ("li", "td", "th", "blockquote"):
            lines = flows.pop().done()
            if tag == "li":
                mark = "- "
                if counters and counters[-1] is not None:
                    mark = f"{counters[-1]}. "
                    counters[-1] += 1
                flows[-1].add([(" " * len(mark) if i else mark) + x if x else "" for i, x in enumerate(lines)])
            elif tag == "blockquote":
                flows[-1].add(["  " + x if x else "" for x in lines], 1)
            elif tables:
                if not tables[-1] or tables[-1][-1] is None:
                    tables[-1].append([])
                deep = span(node.attrs.get("rowspan"), MOST_ROWS) or MOST_ROWS  # 0: all that follow
                tables[-1][-1].append((max(1, span(node.attrs.get("colspan"), MOST_COLUMNS)), deep, lines))
            else:
                flows[-1].add(lines)
        elif tag == "table":
            flow.add(table_lines(tables.pop()), 1)
        elif tag in BLOCKS:
            flow.block(int(tag in SPACED and not (len(counters) > 1 and tag in ("ul", "ol", "menu"))))
        if tag in ("ul", "ol", "menu"):
            counters.pop()
    return "\n".join(page.done())


def page_text(html: str | None) -> str:
    """Visible text of a page; empty for null."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return render(builder.root)


def render_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``html`` replaced by ``text``, the page as a reader sees it.

    Null and empty pages have an empty text.  Every row is rendered by itself.
    """
    return pages.withColumn("text", F.pandas_udf(_render_series, "string")(F.col(html))).drop(html)


def _render_series(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield batch.map(page_text, na_action=None)


def rendered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of each row of ``pages``."""
    return render_pages(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
