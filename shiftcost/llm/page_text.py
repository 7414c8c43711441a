"""The visible text of HTML pages, laid out as a reader would see it.

Pages are read as browsers do: missing end tags are implied, stray ones are
ignored, and hidden elements show nothing. Blocks become lines or paragraphs,
lists keep their bullets, numbers and depth, and table cells are aligned in
columns. Elements are laid out while they are closed, so nesting may be of any
depth and each page is read once.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)"                                                 # comments, also unclosed ones
    r"|<[!?][^>]*>?"                                                     # doctypes and instructions
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*+)>""",  # tags, with > allowed in quotes
    re.DOTALL)
UNFINISHED = re.compile(r"<[A-Za-z/!?]")
BLANKS = re.compile(r"[ \t\n\r\f]+")
ATTRIBUTE = re.compile(r"""([^ \t\n\r\f/>][^ \t\n\r\f/>=]*)(?:[ \t\n\r\f]*+=[ \t\n\r\f]*+("[^"]*"|'[^']*'|[^ \t\n\r\f>]*))?""")
CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|$)", re.DOTALL)
SHOWN_OR_NOT = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?\s*(?=;|$)", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template noscript title datalist iframe noembed noframes object audio video canvas svg".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body center dd details dialog dir div dt fieldset figcaption footer form header hgroup html "
    "li main menu nav option section summary tr caption thead tbody tfoot legend".split())
# Opening one of these closes the open elements named with it, up to the given ancestors.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "option": ({"option"}, {"select", "datalist"}),
}
HEAD_CONTENT = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
LISTS = frozenset({"ul", "ol", "menu"})
P_SCOPE = frozenset({"table", "td", "th", "caption", "button", "html"})
MAX_COLUMN_WIDTH = 40
# Cells that span more columns or rows than this are laid out as if they spanned so many.
MAX_SPAN = 100


def attribute_values(attributes: str) -> dict[str, str]:
    """A tag's attributes by lower-case name; of repeated ones the first counts."""
    values: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), value[1:-1] if value[:1] in ("'", '"') else value)
    return values


def number_in(attributes: str, name: str, default: int = 1) -> int:
    """A tag's attribute as a number, or ``default`` if it is missing or no number."""
    if name not in attributes.lower():
        return default
    value = attribute_values(attributes).get(name, "").strip()
    return int(value) if re.fullmatch(r"[0-9]{1,9}", value) else default


def hides(attributes: str) -> bool:
    """True if a tag's attributes hide its element: the attribute hidden, or a style that turns display or visibility off."""
    lower = attributes.lower()
    if "hidden" not in lower and "style" not in lower:
        return False
    values = attribute_values(attributes)
    if "hidden" in values and values["hidden"].strip().lower() != "until-found":
        return True
    style: dict[str, tuple[str, str]] = {}
    for name, value, important in SHOWN_OR_NOT.findall(CSS_COMMENT.sub("", html.unescape(values.get("style", "")))):
        if important or not style.get(name.lower(), ("", ""))[1]:  # the last one counts, important ones first
            style[name.lower()] = value.lower(), important
    return style.get("display", ("",))[0] == "none" or style.get("visibility", ("",))[0] == "hidden"


@dataclass
class Lines:
    """Text laid out so far: finished lines and the open one."""

    done: list[str] = field(default_factory=list)
    open: list[str] = field(default_factory=list)
    blank_due: bool = False
    verbatim: bool = False

    def write(self, text: str) -> None:
        if self.blank_due and self.done and self.done[-1]:
            self.done.append("")
        self.blank_due = False
        self.open.append(text)

    def end_line(self, blank: bool = False) -> None:
        line = "".join(self.open)
        line = line.rstrip() if self.verbatim else BLANKS.sub(" ", line).strip(" ")
        self.open.clear()
        if line:
            self.done.append(line)
        self.blank_due |= blank

    def add(self, lines: list[str]) -> None:
        """Finished lines as they are; the open line ends first."""
        self.end_line()
        if lines:
            self.write("")
            self.open.clear()
            self.done += lines

    def text(self) -> list[str]:
        self.end_line()
        return self.done


@dataclass
class Element:
    tag: str
    hidden: bool
    lines: Lines | None = None          # where this element's content goes, if apart from its parent's
    rows: list[list[str]] | None = None  # cells of a table
    number: int = 0                      # items so far of a list
    columns: int = 1                     # columns and rows that a cell spans
    height: int = 1
    reserved: list[int] = field(default_factory=list)  # per column of a table, rows that a cell above still fills

    def place(self, cell: Element, text: str) -> None:
        """Put a cell into the table's last row, behind columns that cells above it fill."""
        if not self.rows:
            self.rows.append([])
        row = self.rows[-1]
        self.fill(row)
        for text in [text, *[""] * (cell.columns - 1)]:
            if len(row) == len(self.reserved):
                self.reserved.append(0)
            self.reserved[len(row)] = cell.height - 1
            row.append(text)

    def fill(self, row: list[str]) -> None:
        while len(row) < len(self.reserved) and self.reserved[len(row)]:
            self.reserved[len(row)] -= 1
            row.append("")


def aligned(rows: list[list[str]]) -> list[str]:
    """Rows of cells as lines with aligned columns; very wide cells do not widen the others' columns."""
    n = max(map(len, rows), default=0)
    widths = [min(MAX_COLUMN_WIDTH, max((len(r[i]) for r in rows if i < len(r)), default=0)) for i in range(n)]
    return [" | ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip() for row in rows]


class Page:
    """Builds one page's text from its tags and character data."""

    def __init__(self) -> None:
        self.stack: list[Element] = []
        self.is_open: Counter[str] = Counter()
        self.targets = [Lines()]
        self.tables: list[Element] = []
        self.lists: list[Element] = []

    @property
    def lines(self) -> Lines:
        """Where text goes now: the innermost element that is laid out apart."""
        return self.targets[-1]

    def _push(self, element: Element) -> None:
        self.stack.append(element)
        self.is_open[element.tag] += 1
        if element.lines is not None:
            self.targets.append(element.lines)
        if element.rows is not None:
            self.tables.append(element)
        if element.tag in LISTS:
            self.lists.append(element)

    def _pop(self) -> None:
        element = self.stack.pop()
        self.is_open[element.tag] -= 1
        if element.lines is not None:
            self.targets.pop()
        if element.rows is not None:
            self.tables.pop()
        if element.tag in LISTS:
            self.lists.pop()
        self._finish(element)

    def _close_through(self, tags: set[str] | frozenset[str], stop: set[str] | frozenset[str]) -> None:
        """Close open elements up to the nearest of ``tags``, unless one of ``stop`` comes first."""
        if not any(self.is_open[tag] for tag in tags):
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag in tags:
                while len(self.stack) > i:
                    self._pop()
                return
            if self.stack[i].tag in stop:
                return

    def open(self, tag: str, attributes: str) -> None:
        if tag not in HEAD_CONTENT:
            self._end_head()
        if tag in CLOSES:
            self._close_through(*CLOSES[tag])
        elif tag in BLOCKS or tag == "hr":
            self._close_through({"p"}, P_SCOPE)
        hidden = bool(self.stack and self.stack[-1].hidden) or tag in UNSEEN or hides(attributes)
        if not hidden:
            if tag == "br":
                self.lines.end_line()
            elif tag == "hr":
                self.lines.add(["---"])
            elif tag in BLOCKS:
                self.lines.end_line(tag in PARAGRAPHS and not self.is_open["li"])
        if tag in VOID:
            return
        element = Element(tag, hidden)
        if not hidden:
            if tag in ("li", "td", "th", "pre", "blockquote"):
                element.lines = Lines(verbatim=tag == "pre")
                if tag in ("td", "th"):
                    element.columns, element.height = (min(max(number_in(attributes, name), 1), MAX_SPAN) for name in ("colspan", "rowspan"))
            elif tag == "ol":
                element.number = number_in(attributes, "start") - 1
            elif tag == "table":
                element.rows = []
            elif tag == "tr" and self.tables:
                self.tables[-1].rows.append([])
        self._push(element)

    def _end_head(self) -> None:
        """The body begins where something comes that no head may hold."""
        if self.stack and self.stack[-1].tag == "head":
            self._pop()

    def close(self, tag: str) -> None:
        self._close_through({tag}, {"table"} if tag in ("p", "li", "div", "span") else frozenset())

    def _finish(self, element: Element) -> None:
        """Lay out a closed element within what now surrounds it."""
        if element.hidden:
            return
        tag, outer = element.tag, self.lines
        if element.lines is not None:
            inner = element.lines.text()
            if tag == "li":
                mark = "- "
                if self.lists and self.lists[-1].tag == "ol":
                    self.lists[-1].number += 1
                    mark = f"{self.lists[-1].number}. "
                outer.add([(mark if i == 0 else " " * len(mark)) + line for i, line in enumerate(inner)])
            elif tag in ("td", "th") and self.tables:
                self.tables[-1].place(element, " ".join(line.strip() for line in inner if line))
            elif tag == "blockquote":
                outer.add(["> " + line for line in inner])
            else:
                outer.add(inner)
        elif element.rows is not None:
            outer.add(aligned([row for row in element.rows if row]))
        if tag in BLOCKS:
            outer.end_line(tag in PARAGRAPHS and not self.is_open["li"])

    def characters(self, text: str) -> None:
        if not text.isspace():
            self._end_head()
        if self.stack and self.stack[-1].hidden:
            return
        if "&" in text:
            text = html.unescape(text)
        if self.lines.verbatim:
            first, *rest = text.split("\n")
            lines = self.lines
            lines.write(first)
            for line in rest:
                lines.done.append("".join(lines.open).rstrip())
                lines.open[:] = [line]
        elif lines := self.lines:
            if lines.open or not text.isspace():
                lines.write(text)

    def text(self) -> str:
        while self.stack:
            self._pop()
        return "\n".join(self.lines.text()).strip("\n")


def visible_text(source: str | None) -> str:
    """All visible text of a page with its layout; a missing page gives an empty text."""
    page, at, source = Page(), 0, source or ""
    # No tag ends after the last >, so nothing beyond it is searched for one; a tag or comment begun there is dropped.
    last = source.rfind(">") + 1
    while found := MARKUP.search(source, at, last):
        if found.start() > at:
            page.characters(source[at:found.start()])
        at = found.end()
        if found[0].startswith("<!--") and not found[0].endswith("-->"):
            return page.text()
        if not (tag := (found[2] or "").lower()):
            continue
        if found[1]:
            page.close(tag)
            continue
        page.open(tag, found[3])
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(source, at)
            stop = end.start() if end else len(source)
            page.characters(source[at:stop])
            at = stop
    page.characters(UNFINISHED.split(source[at:], maxsplit=1)[0])
    return page.text()


def page_text(source: Column) -> Column:
    """``visible_text`` over a column of pages."""
    @F.pandas_udf("string")
    def visible(pages: pd.Series) -> pd.Series:
        return pd.Series([visible_text(p) for p in pages], dtype=object)

    return visible(source)


def render_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and the laid-out ``text`` of every row's html; null html gives an empty text."""
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text"))
