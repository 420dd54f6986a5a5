"""The visible text of web pages, laid out as a reader sees it.

A page is parsed into a tree, with the end tags that HTML lets authors leave out.  Rendering
skips what is not shown, puts blocks on lines of their own with blank lines around paragraphs
and headings, marks and indents list items, keeps preformatted text, and aligns table cells.
All visible text is kept, menus and footers included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm.tables import text_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|([^<]+|<)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
MAY_HIDE = re.compile("hidden|style", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object audio video canvas datalist".split())
UNDRAWN = frozenset("title desc metadata defs symbol clippath mask pattern marker".split())  # within svg
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
RAW = frozenset("script style title textarea noscript iframe".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
BLOCKS = SPACED | frozenset("html body div section article aside header footer nav main address form fieldset li dt dd figcaption "
                            "details summary tr thead tbody tfoot caption option legend".split())
ROWS = frozenset("tr thead tbody tfoot".split())
# An opening tag ends the open elements on the left, looking no further up than those on the right.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist"}), "body": ({"head"}, {"html"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
    **dict.fromkeys(BLOCKS - ROWS - {"li", "dt", "dd", "option", "caption", "html", "body"}, ({"p"}, {"table", "td", "th", "li", "div", "section", "article"})),
}
DEPTH = 150  # deeper elements become siblings


class Node:
    __slots__ = ("tag", "shown", "children")

    def __init__(self, tag: str, shown: bool = True):
        self.tag, self.shown, self.children = tag, shown, []


def hides(attributes: str) -> bool:
    """Whether an element with these attributes is not shown."""
    if not MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    style: dict[str, str] = {}
    for declaration in unescape(values.get("style", "")).lower().split(";"):
        name, _, value = declaration.partition(":")
        if "!" in value or "!" not in style.get(name.strip(), ""):  # important ones outweigh later ones
            style[name.strip()] = value
    look = {name: value.partition("!")[0].strip() for name, value in style.items()}
    return "hidden" in values or look.get("display") == "none" or look.get("visibility") == "hidden"


def parse(html: str) -> tuple[Node, str]:
    """The tree of a page and its title."""
    root, title, at = Node("html"), "", 0
    stack = [root]
    while found := TOKEN.match(html, at):
        at = found.end()
        closing, tag, attributes, text = found.groups()
        if stack[-1].tag == "head" and (text.strip(" \t\n\r\f") if text else tag and not closing and tag.lower() not in IN_HEAD):
            stack.pop()  # what cannot stand in a head ends it
        if text is not None:
            stack[-1].children.append(unescape(text))
        elif tag and closing:
            tag = tag.lower()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if stack[i].tag == "table" and tag != "table":
                    break
        elif tag:
            tag = tag.lower()
            ended, limits = ENDS.get(tag, ((), ()))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in limits:
                    break
                if stack[i].tag in ended:
                    del stack[i:]
            undrawn = tag in UNDRAWN and any(n.tag == "svg" for n in stack)
            node = Node(tag, tag not in UNSEEN and not undrawn and not hides(attributes))
            stack[-1].children.append(node)
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                raw, at = html[at:end.start() if end else len(html)], end.end() if end else len(html)
                if tag == "title":
                    title, node.shown = title or ("" if undrawn else BLANKS.sub(" ", unescape(raw)).strip()), False
                elif tag == "textarea":
                    node.children.append(unescape(raw))
            elif tag not in EMPTY and not attributes.endswith("/") and len(stack) < DEPTH:
                stack.append(node)
    return root, title


class Layout:
    """Text under construction: joins runs of blanks and remembers the line breaks due before the next text."""

    def __init__(self):
        self.parts: list[str] = []
        self.due, self.blank = 0, False

    def write(self, text: str) -> None:
        words = BLANKS.sub(" ", text)
        if not words.strip(" "):
            self.blank |= bool(words)
            return
        self.place(words.strip(" "), words[0] == " ")
        self.blank = words[-1] == " "

    def place(self, text: str, blank: bool = False) -> None:
        if self.parts:
            self.parts.append("\n" * self.due if self.due else " " if blank or self.blank else "")
        self.parts.append(text)
        self.due, self.blank = 0, False

    def block(self, text: str, lines: int) -> None:
        self.need(lines)
        if text:
            self.place(text)
            self.need(lines)

    def need(self, lines: int) -> None:
        self.due = max(self.due, lines)

    def text(self) -> str:
        return "".join(self.parts)


def laid_out(node: Node) -> str:
    out = Layout()
    render(node, out)
    return out.text()


def render(node: Node, out: Layout) -> None:
    number = 0
    for child in node.children:
        if isinstance(child, str):
            out.write(child)
        elif not child.shown:
            continue
        elif child.tag == "br":
            out.due += 1
        elif child.tag == "pre":
            out.block(source(child).strip("\n"), 2)
        elif child.tag == "li":
            number += 1
            mark = f"{number}. " if node.tag == "ol" else "- "
            item = laid_out(child)
            out.block(mark + re.sub(r"\n(?!\n)", "\n" + " " * len(mark), item) if item else "", 1)
        elif child.tag == "table":
            out.block(table(child), 2)
        elif child.tag in BLOCKS:
            out.need(lines := 2 if child.tag in SPACED and not (node.tag == "li" and child.tag in ("ul", "ol")) else 1)
            render(child, out)
            out.need(lines)
        else:
            out.blank |= child.tag == "text"  # a label in a drawing
            render(child, out)
            if child.tag in ("td", "th", "text"):  # cells outside a table, and labels
                out.blank = True


def source(node: Node) -> str:
    """Text as it stands, for preformatted parts."""
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else source(c) if c.shown else "" for c in node.children)


def table(node: Node) -> str:
    """Rows on lines of their own, cells padded to the width of their column; other content goes before them."""
    rows, around = [], Layout()

    def collect(part: Node) -> None:
        for child in part.children:
            if isinstance(child, str):
                around.write(child)
            elif child.shown and child.tag == "tr":
                cells = [c for c in child.children if isinstance(c, Node) and c.shown]
                around.write("".join(c for c in child.children if isinstance(c, str)))
                rows.append([BLANKS.sub(" ", laid_out(c)) for c in cells])
            elif child.shown and child.tag in ROWS:
                collect(child)
            elif child.shown and child.tag in ("td", "th"):  # a cell without a row
                rows.append([BLANKS.sub(" ", laid_out(child))])
            elif child.shown:
                around.block(laid_out(child), 1)

    collect(node)
    widths = [max(len(row[i]) for row in rows if i < len(row)) for i in range(max(map(len, rows), default=0))]
    lines = ["  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip() for row in rows]
    return "\n".join(x for x in (around.text(), *lines) if x)


def visible_text(pages: DataFrame, html: str = "html", result: str = "page") -> DataFrame:
    """``pages`` with a struct ``result`` of ``title`` and ``text``; null and empty pages have empty ones."""

    @F.arrow_udf("title string, text string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            trees = [parse(p or "") for p in pages.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([title for _, title in trees], pa.string()),
                                              pa.array([laid_out(root) for root, _ in trees], pa.string())], names=["title", "text"])

    return pages.withColumn(result, extract(F.col(html)))


def visible_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Title and visible text of every page."""
    pages = visible_text(text_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "page.title", "page.text")
