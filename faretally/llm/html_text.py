"""Convert HTML to plain text, preserving blocks, lists and table alignment."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate, zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from faretally.llm.arrays import map_texts
from faretally.llm.html_tree import (
    CELLS,
    LISTS,
    ROW_GROUPS,
    MARGIN_TAGS,
    Element,
    parse_html,
)

# Tables exceeding either limit are treated as layout tables, and their cells are stacked.
_MAX_CELL_WIDTH = 80
_MAX_COLUMNS = 64

_COLUMN_GAP = 2
_INDENTS = {"blockquote": "  ", "dd": "  "}
_WHITE_SPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")

# Render the table header first and the footer last, regardless of source order.
_ROW_GROUP_ORDER = {"thead": -1, "tfoot": 1}

# Maps CSS list styles to the equivalent HTML ``type`` attribute values.
_LIST_STYLES = {
    "decimal": "1",
    "lower-alpha": "a",
    "lower-latin": "a",
    "lower-roman": "i",
    "none": "none",
    "upper-alpha": "A",
    "upper-latin": "A",
    "upper-roman": "I",
}

# Roman numerals for each digit, and the symbols for one, five and ten at each decimal place.
_ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
_ROMAN_PLACES = ("m??", "cdm", "xlc", "ivx")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with all visible text from ``html``, in reading order.

    Paragraphs, headings, lists and tables are separated by blank lines; other blocks get their own
    lines. List items get markers and indentation, and table cells are aligned. Scripts, comments,
    the head, hidden elements and attribute values are excluded. Inline styles are applied;
    stylesheets are ignored.

    Malformed HTML is repaired, never rejected. Null HTML returns null, and a page with no visible
    text returns an empty string. Duplicate rows are preserved, and empty input returns no rows. An
    existing ``text`` column is overwritten; others pass through. No shuffle is required.
    """

    def render_pages(pages: list[bytes]) -> Iterator[str]:
        return (
            render_html(page.decode("utf-8-sig", errors="replace")) for page in pages
        )

    rendered = map_texts(render_pages, col("html"), "string")
    return pages.withColumn("text", when(isnotnull("html"), rendered))


def render_html(html: str) -> str:
    """Render one HTML page as plain text."""
    cleaned = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    return "\n".join(_render_lines(parse_html(cleaned)))


class _TextFlow:
    """Accumulates rendered lines from top to bottom, collapsing margins of adjacent blocks."""

    def __init__(self, in_item: bool) -> None:
        self.lines: list[str] = []
        self._pieces: list[str] = []
        self._after_blank = True
        self._wants_gap = False
        self._in_item = in_item
        self._list: Element | None = None
        self._item_number = 1

    def add_children(self, parent: Element) -> None:
        for child in parent.children:
            if isinstance(child, str):
                self._add_text(child, parent.white_space)
            elif child.tag == "br":
                self.end_line(even_if_empty=True)
            elif child.is_block:
                self._add_block(child)
            else:
                self.add_children(child)

    def end_line(self, even_if_empty: bool = False) -> None:
        line = "".join(self._pieces).replace("\xa0", " ").replace("\xad", "").rstrip()
        self._pieces, self._after_blank = [], True
        if line or (even_if_empty and self.lines and not self._wants_gap):
            self._add_lines([line])

    def _add_text(self, text: str, white_space: str) -> None:
        preserve_newlines = white_space.startswith(("pre", "break"))
        preserve_spaces = preserve_newlines and white_space != "pre-line"
        if preserve_newlines:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._add_piece(line, preserve_spaces)
                self.end_line(even_if_empty=True)
        self._add_piece(text, preserve_spaces)

    def _add_piece(self, text: str, preserve_spaces: bool) -> None:
        if not preserve_spaces:
            text = _WHITE_SPACE.sub(" ", text)
            text = text.lstrip(" ") if self._after_blank else text
        if text:
            self._pieces.append(text)
            self._after_blank = text.endswith(" ")

    def _add_lines(self, lines: list[str], marker: str = "") -> None:
        if not lines:
            return
        if self._wants_gap and self.lines and self.lines[-1]:
            self.lines.append("")
        self._wants_gap = False
        self.lines.append(marker + lines[0])
        self.lines.extend(line and " " * len(marker) + line for line in lines[1:])

    def _add_block(self, block: Element) -> None:
        is_sublist = block.tag in LISTS and (self._in_item or self._list is not None)
        has_margin = block.tag in MARGIN_TAGS and not is_sublist
        self.end_line()
        self._wants_gap |= has_margin
        if block.tag == "table":
            self._add_lines(_render_table(block))
        elif block.tag == "li":
            self._add_lines(
                _render_lines(block, in_item=True), self._next_marker(block)
            )
        elif block.tag in _INDENTS:
            self._add_lines(_render_lines(block), _INDENTS[block.tag])
        elif block.tag in LISTS:
            outer_list_state = self._list, self._item_number
            self._list, self._item_number = block, _list_start_number(block)
            self.add_children(block)
            self._list, self._item_number = outer_list_state
        else:
            self.add_children(block)
        self.end_line()
        self._wants_gap |= has_margin

    def _next_marker(self, item: Element) -> str:
        parent_list = self._list or item
        number = _parse_int_attribute(item, "value", self._item_number)
        self._item_number = number + (-1 if "reversed" in parent_list.attributes else 1)
        list_type = _list_kind(item) or _list_kind(parent_list)
        if list_type == "none":
            return ""
        return (
            f"{_format_list_number(number, list_type)}. "
            if list_type or parent_list.tag == "ol"
            else "- "
        )


def _list_start_number(list_element: Element) -> int:
    num_items = sum(_tag_of(child) == "li" for child in list_element.children)
    return _parse_int_attribute(
        list_element, "start", num_items if "reversed" in list_element.attributes else 1
    )


def _list_kind(element: Element) -> str | None:
    style = element.style.get("list-style-type") or element.style.get("list-style")
    list_type = _LIST_STYLES.get(style) or element.attributes.get("type")
    return list_type if list_type in _LIST_STYLES.values() else None


def _format_list_number(number: int, list_type: str | None) -> str:
    """Format a list item number as letters or Roman numerals, falling back to decimal."""
    if list_type in ("a", "A") and number > 0:
        quotient, remainder = divmod(number - 1, 26)
        return (_format_list_number(quotient, list_type) if quotient else "") + chr(
            ord(list_type) + remainder
        )
    if list_type in ("i", "I") and 0 < number < 4000:
        roman = "".join(
            _ROMAN_DIGITS[int(digit)].translate(str.maketrans("ivx", symbols))
            for digit, symbols in zip(f"{number:04}", _ROMAN_PLACES)
        )
        return roman.upper() if list_type == "I" else roman
    return str(number)


def _tag_of(child: Element | str) -> str | None:
    return child.tag if isinstance(child, Element) else None


def _render_lines(element: Element, in_item: bool = False) -> list[str]:
    flow = _TextFlow(in_item)
    flow.add_children(element)
    flow.end_line()
    while flow.lines and not flow.lines[-1]:
        flow.lines.pop()
    return flow.lines


class _Cell(NamedTuple):
    """A table cell spanning columns ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: int
    stop: int
    lines: list[str]
    width: int
    align: str


def _render_table(table: Element) -> list[str]:
    """Render a table's grid, preceded by its caption and any other content outside the cells."""
    non_cell_content = Element("div", {}, table)
    element_rows = []
    _collect_rows(table, element_rows, non_cell_content)
    rows = list(_place_cells(element_rows))
    cells = [cell for row in rows for cell in row]
    if any(cell.width > _MAX_CELL_WIDTH or cell.stop > _MAX_COLUMNS for cell in cells):
        return _render_lines(non_cell_content) + [
            line for cell in cells for line in cell.lines
        ]

    # If a cell spanning multiple columns does not fit, widen its last column.
    widths = [0] * _MAX_COLUMNS
    for cell in sorted(cells, key=lambda cell: cell.stop - cell.start):
        required_width = cell.width and cell.width + _COLUMN_GAP
        widths[cell.stop - 1] += max(
            required_width - sum(widths[cell.start : cell.stop]), 0
        )
    column_offsets = list(accumulate(widths, initial=0))
    return _render_lines(non_cell_content) + [
        line for row in rows for line in _render_row(row, column_offsets)
    ]


def _collect_rows(
    parent: Element, rows: list[list[Element]], non_cell_content: Element
) -> None:
    for child in sorted(
        parent.children, key=lambda child: _ROW_GROUP_ORDER.get(_tag_of(child), 0)
    ):
        tag = _tag_of(child)
        if tag in CELLS and rows:
            rows[-1].append(child)
        elif tag in ROW_GROUPS or tag in ("tr", "form"):
            if tag == "tr":
                rows.append([])
            _collect_rows(child, rows, non_cell_content)
        else:
            non_cell_content.children.append(child)


def _place_cells(rows: list[list[Element]]) -> Iterator[list[_Cell]]:
    """Assign each cell a column range, skipping columns occupied by an earlier ``rowspan``."""
    occupied_until = [0] * _MAX_COLUMNS
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for element in row:
            while column < _MAX_COLUMNS and occupied_until[column] > row_index:
                column += 1
            stop = column + max(_parse_int_attribute(element, "colspan", 1), 1)
            for spanned_column in range(column, min(stop, _MAX_COLUMNS)):
                occupied_until[spanned_column] = row_index + (
                    _parse_int_attribute(element, "rowspan", 1) or len(rows)
                )
            lines = [line.expandtabs() for line in _render_lines(element)]
            width = max(map(_display_width, lines), default=0)
            cells.append(_Cell(column, stop, lines, width, element.align))
            column = stop
        yield cells


def _render_row(row: list[_Cell], column_offsets: list[int]) -> Iterator[str]:
    for texts in zip_longest(*(cell.lines for cell in row), fillvalue=""):
        line, line_width = "", 0
        for cell, text in zip(row, texts):
            if text:
                padding = (
                    column_offsets[cell.stop]
                    - column_offsets[cell.start]
                    - _COLUMN_GAP
                    - _display_width(text)
                )
                indent = {"right": padding, "center": padding // 2}.get(cell.align, 0)
                start = column_offsets[cell.start] + indent
                line += " " * (start - line_width) + text
                line_width = start + _display_width(text)
        yield line


def _display_width(text: str) -> int:
    """Return the width of ``text`` in monospace columns."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in ("W", "F") else 1
        for char in base_chars
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
