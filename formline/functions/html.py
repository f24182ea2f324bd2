"""Per-page HTML reader: the tables and anchors of one page.

Spark has no HTML reader, so this is the one piece of per-row Python in
the extraction jobs.  It is a small event handler on the standard
library's ``html.parser``: it keeps no document tree, only the state of the
tables that are open.  Everything that decides *which* table or link is
wanted lives in Spark expressions over its output.

Rules:

* Tables are numbered from 0 in document order of their start tags,
  nested tables included; anything inside an HTML comment is ignored.
* A table's header is its ``<thead>`` rows, or else its leading rows made
  only of ``<th>`` cells; labels come from the last header row.  Data rows
  are the other rows in document order with ``<tfoot>`` rows last; ``<th>``
  cells in them are data.
* ``colspan`` and ``rowspan`` repeat a cell's text; short data rows are
  padded with nulls up to the number of labels.
* Cell text has tags removed and entities decoded; it is trimmed and
  whitespace runs become one space; empty text is null.
* A cell, row or section closes implicitly when the next one starts, so
  omitted end tags are tolerated.

``html.parser`` copes with any markup but is slow, so pages of plain markup are
cut into tags and texts by one regular expression, which gives the same events.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

_SECTIONS = ("thead", "tbody", "tfoot")

_GAP = r"[ \t\n\r\f]"
_ATTRIBUTES = rf"""((?:{_GAP}++[a-zA-Z][a-zA-Z0-9_:-]*+(?:=(?:"[^"]*+"|'[^']*+'|[^\s"'<>=`/]++))?+)*+){_GAP}*+"""
# One tag, comment, doctype or script and the text that follows it; if that text ends in
# the tag's own end tag, this and its text as well.
_PLAIN = re.compile(
    rf"""(?:<(?:(script|style)(?:{_GAP}[^<>"'/]*+(?:"[^"]*+"[^<>"'/]*+)*+)?>(?:[^<]++|<(?!/?script|/?style|!--))*+</\1>"""
    rf"""|!--(?!-?>)[^-]*+(?:-[^-]++)*+-->|!doctype{_GAP}[^<>]*+>"""
    rf"""|(/?)([a-z][a-z0-9]*+){_ATTRIBUTES}(/?)>)|^)([^<]*+)(?:</\3>([^<]*+))?+""", re.IGNORECASE | re.ASCII)
_QUOTED = re.compile(rf"""(?:{_GAP}+[a-z][a-z0-9_:-]*="[^"&]*")*""")
_PAIR = re.compile(r"""([a-z][a-z0-9_:-]*)="([^"]*)\"""")
# Their contents are read by rules of their own.
_SPECIAL = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "noscript", "xmp", "plaintext", "svg", "math"}


def _span(attrs: dict, name: str) -> int:
    try:
        return max(1, int(str(attrs.get(name, "1")).strip() or "1"))
    except ValueError:
        return 1


def clean_text(text: str) -> str | None:
    out = " ".join(text.split())
    return out or None


class _Table:
    __slots__ = ("idx", "classes", "texts", "rows", "section", "row", "cell")

    def __init__(self, idx: int, classes: list[str]):
        self.idx = idx
        self.classes = classes
        self.texts: list[str] = []
        self.rows: list[tuple[str | None, list[tuple[str, list[str], int, int]]]] = []
        self.section: str | None = None
        self.row: list | None = None
        self.cell: tuple[str, list[str], int, int] | None = None

    def close_cell(self):
        self.cell = None

    def close_row(self):
        self.close_cell()
        if self.row is not None:
            self.rows.append((self.section, self.row))
            self.row = None

    def open_row(self):
        self.close_row()
        self.row = []

    def open_cell(self, tag: str, attrs: dict):
        if self.row is None:
            self.open_row()
        self.close_cell()
        colspan = _span(attrs, "colspan") if "colspan" in attrs else 1
        rowspan = _span(attrs, "rowspan") if "rowspan" in attrs else 1
        self.cell = (tag, [], colspan, rowspan)
        self.row.append(self.cell)


def _grid(rows):
    """Expand colspan and rowspan into plain rows of (is_th, text) cells."""
    pending: dict[int, tuple[bool, str | None, int]] = {}
    out = []
    for section, cells in rows:
        if not pending and all(colspan == rowspan == 1 for _, _, colspan, rowspan in cells):
            out.append((section, [(tag == "th", clean_text("".join(parts))) for tag, parts, _, _ in cells]))
            continue
        line: list[tuple[bool, str | None]] = []
        col = 0

        def fill_pending():
            nonlocal col
            while col in pending:
                is_th, text, left = pending[col]
                line.append((is_th, text))
                if left > 1:
                    pending[col] = (is_th, text, left - 1)
                else:
                    del pending[col]
                col += 1

        for tag, parts, colspan, rowspan in cells:
            fill_pending()
            text = clean_text("".join(parts))
            for _ in range(colspan):
                line.append((tag == "th", text))
                if rowspan > 1:
                    pending[col] = (tag == "th", text, rowspan - 1)
                col += 1
        fill_pending()
        leftover = sorted(c for c in pending if c >= col)
        for c in leftover:
            while col < c:
                line.append((False, None))
                col += 1
            fill_pending()
        out.append((section, line))
    return out


def _finish(table: _Table) -> dict:
    table.close_row()
    grid = _grid(table.rows)
    head = [line for section, line in grid if section == "thead"]
    if head:
        body = [line for section, line in grid if section not in ("thead", "tfoot")]
    else:
        rest = [line for section, line in grid if section != "tfoot"]
        k = 0
        while k < len(rest) and rest[k] and all(is_th for is_th, _ in rest[k]):
            k += 1
        head, body = rest[:k], rest[k:]
    body += [line for section, line in grid if section == "tfoot"]
    labels = [text for _, text in head[-1]] if head else []
    rows = []
    for line in body:
        cells = [text for _, text in line]
        if len(cells) < len(labels):
            cells += [None] * (len(labels) - len(cells))
        rows.append(cells)
    return {"table_idx": table.idx, "classes": table.classes,
            "text": "\n".join(table.texts), "labels": labels, "rows": rows}


class _PageReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.count = 0
        self.open: list[_Table] = []
        self.done: list[dict] = []
        self.anchors: list[dict] = []

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        top = self.open[-1] if self.open else None
        if tag == "table":
            classes = (attrs.get("class") or "").split()
            self.open.append(_Table(self.count, classes))
            self.count += 1
        elif top is None:
            pass
        elif tag in _SECTIONS:
            top.close_row()
            top.section = tag
        elif tag == "tr":
            top.open_row()
        elif tag in ("td", "th"):
            top.open_cell(tag, attrs)
        if tag == "a":
            self.anchors.append({
                "pos": len(self.anchors), "href": attrs.get("href"),
                "classes": (attrs.get("class") or "").split(),
                "tables": [t.idx for t in self.open]})

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag == "table":
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if not self.open:
            return
        top = self.open[-1]
        if tag == "table":
            self.done.append(_finish(self.open.pop()))
        elif tag in ("td", "th"):
            top.close_cell()
        elif tag == "tr":
            top.close_row()
        elif tag in _SECTIONS:
            top.close_row()
            top.section = None

    def handle_data(self, data):
        for table in self.open:
            table.texts.append(data)
            if table.cell is not None:
                table.cell[1].append(data)

    def close(self):
        super().close()
        while self.open:
            self.done.append(_finish(self.open.pop()))


class _Attributes(HTMLParser):
    """The attributes of a single start tag."""

    def handle_starttag(self, tag, attrs):
        self.found = attrs


def _attributes(source: str) -> list[tuple[str, str | None]]:
    if _QUOTED.fullmatch(source):
        return _PAIR.findall(source)
    tag = _Attributes()
    tag.feed(f"<a{source}>")
    return tag.found


def _read_plain(html: str) -> _PageReader | None:
    """A reader that has seen all of a page of plain markup; None for any other page."""
    reader, end = _PageReader(), 0
    for token in _PLAIN.finditer(html):
        if token.start() != end:
            return None
        end = token.end()
        script, slash, tag, attributes, closed, text, after = token.groups()
        if tag:
            tag = tag.lower()
            if slash:
                if attributes or closed:
                    return None
                reader.handle_endtag(tag)
            elif tag in _SPECIAL:
                if tag != "title" or closed or after is None or reader.open:
                    return None
            else:
                (reader.handle_startendtag if closed else reader.handle_starttag)(
                    tag, _attributes(attributes) if attributes else ())
        elif script and reader.open:
            return None
        if reader.open:
            if text:
                reader.handle_data(unescape(text) if "&" in text else text)
            if after is not None:
                reader.handle_endtag(tag)
                if after and reader.open:
                    reader.handle_data(unescape(after) if "&" in after else after)
    return None if end != len(html) or reader.open else reader


def read_page(html: str | None) -> tuple[list[dict], list[dict]]:
    """Tables (in document order) and anchors of one page; empty for null."""
    if html is None:
        return [], []
    reader = _read_plain(html)
    if reader is None:
        reader = _PageReader()
        reader.feed(html)
        reader.close()
    tables = sorted(reader.done, key=lambda t: t["table_idx"])
    return tables, reader.anchors
