"""Visible text of web pages, laid out as a reader sees it.

The page is built into a tree, with the tags that HTML leaves implied, and the
tree is walked once: hidden parts are passed over, blocks are set apart, lists get
their markers and table cells are aligned in columns.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from floodlens.llm.texts import annotate
from floodlens.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title meta link object iframe audio video canvas svg datalist".split())
# Blocks that a blank line sets apart, and blocks that only take lines of their own.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
BLOCKS = SPACED | frozenset("address article aside body caption center dd details dialog div dt fieldset figcaption footer form "
                            "header hr html legend li main menu nav option optgroup section summary tr".split())
# An opening tag ends the open elements it can't be inside of, up to the listed limits.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "tbody": ({"tr", "thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
ENDS |= {"thead": ENDS["tbody"], "tfoot": ENDS["tbody"]}
CLOSES_P = BLOCKS - {"body", "html", "option", "optgroup", "tr", "caption", "legend", "summary"}
HIDING = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
ALIGNED_WIDTH = 60  # longer cells don't push later columns out


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Node | str] = []

    def hidden(self) -> bool:
        a = self.attributes
        return (self.tag in HIDDEN or "hidden" in a or self.tag == "input" or self.tag == "dialog" and "open" not in a
                or bool(a.get("style") and HIDING.search(a["style"])))


class TreeBuilder(HTMLParser):
    """Builds the tree of a page. Tags that are never closed, or closed in the
    wrong order, end where their parent does."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        self.count = {"html": 1}

    def pop_to(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.count[node.tag] -= 1
        del self.open[depth:]

    def end(self, tags: set[str], limits: set[str], innermost: bool = False) -> None:
        """Close the open elements of `tags` inside the nearest limit, or the last one."""
        if not any(self.count.get(t) for t in tags):
            return
        found = None
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in tags:
                found = depth
                if innermost:
                    break
            elif tag in limits:
                break
        if found:
            self.pop_to(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES_P:
            self.end({"p"}, {"td", "th", "table", "button", "object"})
        if tag in ENDS:
            self.end(*ENDS[tag])
        elif tag in BLOCKS and self.count.get("head"):
            self.end({"head"}, {"html"})
        if tag == "html":
            return
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.count[tag] = self.count.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.open[-1].children.append(Node("br", {}))
        elif tag not in ("html", "body"):
            self.end({tag}, set() if tag == "table" else {"table"} if tag in BLOCKS else {"td", "th", "table"}, innermost=True)

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


class Page:
    """Lines of text set so far, the line being filled and the gap due before it."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.gap = False
        self.marker = ""
        self.indent = 0

    def end_line(self, as_is: bool = False) -> None:
        """End the line being filled, if it shows anything. `as_is` keeps its spaces."""
        if as_is:
            text = "".join(self.inline).rstrip()
            self.inline.clear()
            if text:
                self.add(text)
            return
        text = SPACE.sub(" ", "".join(self.inline)).strip(" \t\n\r\f").replace("\xa0", " ")
        self.inline.clear()
        if text:
            self.add(text)

    def add(self, text: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        lead = "  " * max(0, self.indent - 1)
        self.lines.append(lead + (self.marker or "  " * (self.indent > 0)) + text)
        self.marker = ""

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


def set_table(rows: list[list[tuple[str, int]]]) -> list[str]:
    """Rows of (text, columns spanned) as lines with aligned columns."""
    widths: list[int] = []
    for row in rows:
        at = 0
        for text, span in row:
            widths += [0] * (at + span - len(widths))
            if span == 1:
                widths[at] = max(widths[at], min(ALIGNED_WIDTH, max(map(len, text.split("\n")))))
            at += span
    lines = []
    for row in rows:
        room, at = [], 0
        for _, span in row:
            room.append(sum(widths[at:at + span]) + 2 * (span - 1))
            at += span
        for parts in zip_longest(*(text.split("\n") for text, _ in row), fillvalue=""):
            lines.append("  ".join(p.ljust(w) for p, w in zip(parts, room)).rstrip())
    return [line for line in lines if line]


def visible_text(html: str | None) -> str:
    """All visible text of a page; empty for a null or empty page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    pages, tables, lists, pre = [Page()], [], [], 0
    steps: list[tuple[Node | str, bool]] = [(builder.root, True)]
    while steps:
        node, entering = steps.pop()
        page = pages[-1]
        if isinstance(node, str):
            if pre:
                *whole, rest = node.split("\n")
                for line in whole:
                    page.add("".join(page.inline) + line)
                    page.inline.clear()
                page.inline.append(rest)
            else:
                page.inline.append(node)
            continue
        tag = node.tag
        if entering:
            if node.hidden():
                continue
            if tag == "br" or tag in BLOCKS:
                page.end_line(pre > 0)
            if tag in BLOCKS:
                page.gap |= tag in SPACED and not (tag in ("ul", "ol") and lists)
            if tag in ("ul", "ol", "menu"):
                lists.append(0 if tag == "ol" else None)
                page.indent += 1
            elif tag == "li":
                if lists and lists[-1] is not None:
                    lists[-1] += 1
                page.marker = f"{lists[-1]}. " if lists and lists[-1] is not None else "- "
            elif tag == "pre":
                pre += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                pages.append(Page())
            steps.append((node, False))
            if tag == "details" and "open" not in node.attributes:
                steps += [(c, True) for c in node.children if isinstance(c, Node) and c.tag == "summary"][:1]
            else:
                steps += [(c, True) for c in reversed(node.children)]
            continue
        if tag in ("td", "th") and tables:
            text = pages.pop().text()
            span = node.attributes.get("colspan") or "1"
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append((text, min(1000, max(1, int(span))) if span.isdecimal() else 1))
            continue
        if tag in BLOCKS:
            page.end_line(pre > 0)
            page.gap |= tag in SPACED and not (tag in ("ul", "ol") and len(lists) > 1)
        if tag in ("ul", "ol", "menu"):
            lists.pop()
            page.indent -= 1
        elif tag == "li":
            page.marker = ""
        elif tag == "pre":
            pre -= 1
        elif tag == "table":
            for line in set_table([row for row in tables.pop() if row]):
                page.add(line)
            page.gap = True
    return pages[0].text()


def extract_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Visible text of every whole page in `html`. Returns `row` (the columns in
    `keep`) and `text`, empty for null or empty pages and those that show none."""
    def compute(pages: pa.Array) -> list:
        return [pa.array([visible_text(html) for html in pages.to_pylist()], pa.string())]

    return annotate(pages, "html", compute, "text string", keep)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"), ["page_id", "url"]).select("row.page_id", "row.url", "text")
