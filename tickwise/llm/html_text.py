"""Visible text of HTML pages, laid out as a browser would.

A tokenizer feeds a small tree builder that closes elements whose end tags may be left out. What a browser hides is
taken out of the tree: by element, by attribute, by the element's own style, and by rules of the page's style sheets for
elements, classes and ids (rules with other selectors hide nothing). The rest is rendered by rules for layout: blocks
stand on lines of their own with paragraphs set apart, list items have their bullet or number, and table cells are
aligned in columns, also those that span several.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
REFERENCES = frozenset("textarea title".split())          # their text has no tags, but character references
RAW = REFERENCES | frozenset("script style xmp iframe noembed noframes".split())
HIDDEN = frozenset("head script style template noscript iframe object audio video canvas datalist noembed noframes "
                   "param title desc metadata defs symbol annotation annotation-xml".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
BLOCK = APART | frozenset("html body address article aside center dd details dialog div dt fieldset figcaption footer form "
                          "header hgroup legend li main menu nav section summary tr caption option".split())
#: Start tag -> open elements that it ends, and the elements that shield those outside them.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
          "tr": ("tr td th caption", "table"), "td": ("td th", "table tr"), "th": ("td th", "table tr"),
          "tbody": ("thead tbody tfoot tr td th caption", "table"), "tfoot": ("thead tbody tfoot tr td th caption", "table"),
          "thead": ("thead tbody tfoot tr td th caption", "table"), "body": ("head", "html")}
CLOSES |= {tag: ("p", "td th li button table div") for tag in BLOCK - {"html", "body", "li", "dt", "dd", "tr", "option", "caption"}}
CLOSES = {tag: (frozenset(ended.split()), frozenset(shield.split())) for tag, (ended, shield) in CLOSES.items()}
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"'][^\s>]*)))?")
MAY_HIDE = re.compile("hidden|style", re.I)
START = re.compile(r"\s*(-?\d+)")
SPACE = re.compile(r"[ \t\n\r\f]+")
GAP = "  "
WIDE = 200               # longer cells don't widen their column, and no gap within a row is wider
MOST_SPANNED = {"colspan": 1000, "rowspan": 65534}        # larger values count as these, by the HTML standard
BUTTONS = {"submit": "Submit", "reset": "Reset", "button": ""}
CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
AT_RULE = re.compile(r"@([^{};]*+)(?:;|\{((?:[^{}]*+\{[^{}]*+\})*+)[^{}]*+\})")
ON_SCREEN = re.compile(r"media\s+(?:only\s+)?(?:screen|all)\s*", re.I)
RULE = re.compile(r"([^{}]++)\{([^{}]*+)\}")
NAME = re.compile(r"[.#]?[\w-]+|\*")


class Element:
    __slots__ = ("tag", "attributes", "children", "visible", "lines")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children, self.visible, self.lines = tag, attributes, [], True, []


def attribute_values(attributes: str) -> dict[str, str]:
    """Values by lower-case name; of a repeated name the first counts."""
    return {name.lower(): unescape("".join(values)) for name, *values in reversed(ATTRIBUTE.findall(attributes))}


def declarations(style: str) -> dict[str, tuple[str, bool]]:
    """Value of ``display`` and ``visibility``, and whether it is marked important, as far as a style sets them."""
    found: dict[str, tuple[str, bool]] = {}
    for declaration in style.lower().split(";"):
        name, _, value = declaration.partition(":")
        value, important, _ = value.partition("!")
        if name.strip() in ("display", "visibility") and value.strip():
            override(found, {name.strip(): (value.strip(), bool(important))})
    return found


def override(style: dict, later: dict) -> None:
    style.update({name: new for name, new in later.items() if new[1] or not style.get(name, new)[1]})


def sheet_rules(sheets: list[str]) -> dict[str, list]:
    """Rules that set how elements are shown, by the last name in their selector: (rank, names, declarations)."""
    rules = defaultdict(list)
    css = AT_RULE.sub(lambda at: at[2] or "" if ON_SCREEN.fullmatch(at[1]) else "", CSS_COMMENT.sub("", "\n".join(sheets)))
    for order, (selectors, body) in enumerate(RULE.findall(css)):
        if declared := declarations(body):
            for selector in map(str.strip, selectors.split(",")):
                names = NAME.findall(selector)
                if names and "".join(names) == selector:
                    names = [n if n[0] in ".#" else n.lower() for n in names]
                    rank = sum(n[0] == "#" for n in names), sum(n[0] == "." for n in names), names[0][0] not in ".#*", order
                    rules[names[-1]].append((rank, frozenset(names), declared))
    return rules


def style_of(node: Element, rules: dict[str, list]) -> dict[str, str]:
    """How an element is shown, by its attributes and the page's rules."""
    if not rules and not MAY_HIDE.search(node.attributes):
        return {}
    values = attribute_values(node.attributes)
    style = {"display": ("none", False)} if "hidden" in values else {}
    if rules:
        names = {"*", node.tag, "#" + values.get("id", ""), *("." + c for c in values.get("class", "").split())}
        for _, _, declared in sorted((r for n in names for r in rules.get(n, ()) if r[1] <= names), key=lambda r: r[0]):
            override(style, declared)
    override(style, declarations(values.get("style", "")))
    return {name: value for name, (value, _) in style.items()}


def take_out_hidden(root: Element, sheets: list[str]) -> list[Element]:
    """Leave only what a browser shows in the tree. Returns its tables, each before those inside it."""
    rules, tables, work = sheet_rules(sheets), [], [root]
    while work:
        node = work.pop()
        shown, children = [], node.children
        if node.tag == "details" and "open" not in attribute_values(node.attributes):
            children = [c for c in children if isinstance(c, Element) and c.tag == "summary"][:1]
        for child in children:
            if isinstance(child, str):
                if node.visible:
                    shown.append(child)
                continue
            if child.tag in HIDDEN:
                continue
            style = style_of(child, rules)
            closed = child.tag == "dialog" and "display" not in style and "open" not in attribute_values(child.attributes)
            if not closed and style.get("display") != "none":
                visibility = style.get("visibility", "inherit")
                child.visible = node.visible if visibility == "inherit" else visibility not in ("hidden", "collapse")
                shown.append(child)
                work.append(child)
                if child.tag == "table":
                    tables.append(child)
        node.children = shown
    return tables


def parse(html: str) -> tuple[Element, list[str]]:
    """Tree of elements and texts, and the page's style sheets. Any input gives a tree; end tags without a start tag are
    ignored."""
    root, sheets, at, lower = Element(""), [], 0, None
    open_ = [root]
    while at < len(html):
        match = TOKEN.search(html, at)
        if (end := match.start() if match else len(html)) > at:
            open_[-1].children.append(unescape(html[at:end]))
        if not match:
            break
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            level = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), 0)
            if level:
                del open_[level:]
            continue
        if tag in CLOSES:
            ended, shield = CLOSES[tag]
            level = len(open_)
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag in ended:
                    level = i
                elif open_[i].tag in shield:
                    break
            del open_[level:]
        element = Element(tag, match[3])
        open_[-1].children.append(element)
        if match[3].endswith("/") and tag not in VOID and any(e.tag in ("svg", "math") for e in open_):
            continue                                   # only there a slash ends an element
        if tag in RAW:
            lower = lower or html.lower()
            close = lower.find(f"</{tag}", at)
            close = close if close >= 0 and len(lower) == len(html) else len(html) if close < 0 else at
            if close > at:
                text = html[at:close]
                element.children.append(unescape(text) if tag in REFERENCES else text)
                if tag == "style":
                    sheets.append(text)
            at = close
        elif tag not in VOID:
            open_.append(element)
    return root, sheets


class Page:
    """Lines of text, with white space collapsed and blank lines between blocks that stand apart."""

    def __init__(self):
        self.lines, self.line, self.blank = [], "", False

    def write(self, text: str, keep_space: bool = False):
        if keep_space:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self.line += first
            for line in rest:
                self.end_line(force=True)
                self.line = line
            return
        text = SPACE.sub(" ", text)
        self.line += text.lstrip(" ") if not self.line or self.line[-1] == " " else text

    def end_line(self, apart: bool = False, force: bool = False):
        if self.line.strip() or force:
            if self.blank and self.lines:
                self.lines.append("")
            self.lines.append(self.line.rstrip())
            self.blank = False
        self.line = ""
        self.blank |= apart

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def render(root: Element) -> str:
    """Text of a tree whose tables have their lines already. Nesting of any depth is walked without recursion."""
    page, lists, pre = Page(), [], 0
    work = [(child, False) for child in reversed(root.children)]
    while work:
        node, leaving = work.pop()
        if isinstance(node, str):
            page.write(node, keep_space=pre > 0)
            continue
        tag = node.tag
        if leaving:
            lists = lists[:-1] if tag in ("ul", "ol", "menu") else lists
            pre -= tag == "pre"
            page.end_line(tag in APART and not (lists and tag in ("ul", "ol")))
            continue
        if tag == "br":
            page.end_line(force=True)
            continue
        if tag == "input":
            values = attribute_values(node.attributes)
            kind = values.get("type", "").lower()
            if node.visible and kind in BUTTONS:
                page.write(f" {values.get('value', BUTTONS[kind])} ")
            continue
        if tag in BLOCK:
            page.end_line(tag in APART and not (lists and tag in ("ul", "ol")))
            if tag == "table":
                for line in node.lines:
                    page.line = line
                    page.end_line()
                page.end_line(apart=True)
                continue
            work.append((node, True))
        if tag in ("td", "th", "text"):
            page.write(" ")
        elif tag in ("ul", "ol", "menu"):
            first = START.match(attribute_values(node.attributes).get("start", ""))
            lists = [*lists, int(first[1]) if first else 1] if tag == "ol" else [*lists, None]
        elif tag == "li":
            number = lists[-1] if lists else None
            if node.visible:
                page.line = "  " * (len(lists) - 1) + ("- " if number is None else f"{number}. ")
            if number is not None:
                lists[-1] += 1
        pre += tag == "pre"
        work.extend((child, False) for child in reversed(node.children))
    return page.text()


def spanned(cell: Element, name: str) -> int:
    """Columns or rows that a cell spans; a ``rowspan`` of 0 reaches to the end of the table."""
    if name not in cell.attributes.lower():
        return 1
    number = START.match(attribute_values(cell.attributes).get(name, ""))
    count = int(number[1][:9]) if number else 1
    return MOST_SPANNED[name] if count == 0 and name == "rowspan" else min(max(count, 1), MOST_SPANNED[name])


def one_line(text: str) -> str:
    """Text with white space collapsed; quick also for a cell that holds thousands of nested tables."""
    for space in "\n\t\r\f":
        text = text.replace(space, " ")
    while "  " in text:
        text = text.replace("  ", " ")
    return text.strip()


def table_lines(table: Element) -> list[str]:
    """Lines of a table: caption, then rows with their cells aligned in columns."""
    rows, lines, work = [], [], list(reversed(table.children))
    while work:
        node = work.pop()
        if isinstance(node, str):
            if node.strip():
                lines.append(one_line(node))
        elif node.tag in ("td", "th"):
            if not rows:
                rows.append([])
            rows[-1].append(node)
        elif node.tag == "caption":
            lines.append(render(node))
        else:
            if node.tag == "tr":
                rows.append([])
            work.extend(reversed(node.children))
    return lines + aligned(in_columns(rows))


def in_columns(rows: list[list[Element]]) -> list[list[tuple[int, int, str]]]:
    """Cells as (first column, column after it, text). One that spans several rows keeps its columns free below."""
    placed, above = [], []            # above: (first column, column after it, row after it) of cells that reach down
    for number, cells in enumerate(rows, 1):
        row, free, passed, deep = [], 0, 0, []
        for cell in cells:
            while passed < len(above) and above[passed][0] <= free:
                free, passed = max(free, above[passed][1]), passed + 1
            after = free + spanned(cell, "colspan")
            row.append((free, after, one_line(render(cell))))
            deep.append((free, after, min(number - 1 + spanned(cell, "rowspan"), len(rows))))
            free = after
        placed.append(row)
        still, above = sorted(span for span in above + deep if span[2] > number), []
        for first, after, end in still:
            if above and above[-1][1:] == (first, end):
                first = above.pop()[0]
            above.append((first, after, end))
    return placed


def aligned(rows: list[list[tuple[int, int, str]]]) -> list[str]:
    """Lines of rows of cells. Columns in which no cell begins take no room; a cell over several columns may use them all."""
    columns = sorted({first for row in rows for first, _, _ in row})
    at = {column: i for i, column in enumerate(columns)}
    widths, wide = [0] * len(columns), []
    for row in rows:
        for first, after, text in row:
            begin, end = at[first], bisect_left(columns, after)
            if len(text) <= WIDE and end == begin + 1:
                widths[begin] = max(widths[begin], len(text))
            elif 0 < len(text) <= WIDE:
                wide.append((end, begin, len(text)))
    for end, begin, length in sorted(wide):
        widths[end - 1] += max(0, length - sum(widths[begin:end]) - len(GAP) * (end - begin - 1))
    starts = list(accumulate((width + len(GAP) for width in widths), initial=0))
    lines = []
    for row in rows:
        line = ""
        for first, _, text in row:
            if text:
                line = line and line + GAP
                line = line.ljust(min(starts[at[first]], len(line) + WIDE)) + text
        if line:
            lines.append(line)
    return lines


def html_text(html: str | None) -> str | None:
    """Visible text of a page; None for None, empty for a page without any."""
    if html is None:
        return None
    root, sheets = parse(html)
    for table in reversed(take_out_hidden(root, sheets)):             # inner tables first
        table.lines = table_lines(table)
    return render(root)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the visible text of ``html_col``, instead of that column. All rows stay."""
    @F.arrow_udf("string")
    def visible(html: pa.Array) -> pa.Array:
        return pa.array((html_text(h.as_py()) for h in html), pa.string())

    return pages.withColumn("text", visible(F.col(html_col))).drop(*({html_col} - {"text"}))


def page_texts(spark, tables_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
