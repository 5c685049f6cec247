"""Harvesting the named tables of every sample's HTML mapping report as cells.

Reports are parsed by the executors with the standard library's
``html.parser`` (tolerant of upper-case tags, entities and unclosed cells),
one report per row, inside Arrow batches.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Headings of the mapping report's tables, as the mapper writes them.
DEFAULT_HEADINGS = ("Read totals", "Mapping classes", "Unique fragments", "Conversion estimate", "Quality profile")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

CELL_SCHEMA = "barcode string, heading string, row_index int, col_index int, text string"


class _Node:
    __slots__ = ("tag", "children", "parent", "text")

    def __init__(self, tag, parent):
        self.tag, self.parent, self.children, self.text = tag, parent, [], []


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", None)
        self.cur = self.root

    def _close(self, tag):
        node = self.cur
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.cur = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th") and self.cur.tag in ("td", "th"):
            self._close(self.cur.tag)
        if tag == "tr" and any(n.tag == "tr" for n in self._open()):
            self._close("tr")
        node = _Node(tag, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def _open(self):
        node = self.cur
        while node is not self.root and node.tag != "table":
            yield node
            node = node.parent

    def handle_endtag(self, tag):
        if tag not in VOID:
            self._close(tag)

    def handle_data(self, data):
        self.cur.children.append(data)


def _text(node) -> str:
    out = []
    stack = [node]
    while stack:
        n = stack.pop()
        if isinstance(n, str):
            out.append(n)
        else:
            stack.extend(reversed(n.children))
    return "".join(out)


def _elements(node, tag):
    stack = list(reversed([c for c in node.children if not isinstance(c, str)]))
    while stack:
        n = stack.pop()
        if n.tag == tag:
            yield n
            if tag != "table":
                stack.extend(reversed([c for c in n.children if not isinstance(c, str) and c.tag != "table"]))
            continue
        if n.tag == "table":
            continue
        stack.extend(reversed([c for c in n.children if not isinstance(c, str)]))


def report_cells(html: str, headings) -> list[tuple[str, int, int, str]]:
    """(heading, row_index, col_index, text) of the listed headings' tables in one report."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    found = {}
    stack = [(tree.root, [])]  # nodes in document order, each with the siblings behind it
    while stack:
        node, later = stack.pop()
        if node.tag == "h1" and (heading := _text(node).strip()) in headings:
            table = next((k for k in later if k.tag == "table"), None)
            if table is not None:
                found[heading] = table
        kids = [c for c in node.children if not isinstance(c, str)]
        stack.extend((kids[i], kids[i + 1 :]) for i in reversed(range(len(kids))))
    cells = []
    for heading, table in found.items():
        for r, tr in enumerate(_elements(table, "tr")):
            cols = [c for c in tr.children if not isinstance(c, str) and c.tag in ("td", "th")]
            for col, cell in enumerate(cols):
                cells.append((heading, r, col, _text(cell).strip()))
    return cells


def harvest_report_tables(reports: DataFrame, headings=DEFAULT_HEADINGS, html_col: str = "report_html") -> DataFrame:
    """Cells of the named tables of every report: barcode, heading, row_index, col_index, text.

    For a heading repeated in a report, its last occurrence that has a
    table wins.
    """
    wanted = tuple(headings)

    def parse(batches):
        for pdf in batches:
            rows = []
            for barcode, html in zip(pdf["barcode"], pdf[html_col]):
                for heading, r, c, text in report_cells(html, wanted):
                    rows.append((barcode, heading, r, c, text))
            yield pd.DataFrame(rows, columns=["barcode", "heading", "row_index", "col_index", "text"]).astype(
                {"row_index": "int32", "col_index": "int32"})

    return reports.select("barcode", html_col).mapInPandas(parse, CELL_SCHEMA)
