"""Render the visible text of an HTML tree, approximating browser layout."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from tallyhouse.llm.html_styles import StyleSheet
from tallyhouse.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    tag_set,
)
from tallyhouse.runtime.tuning import register_pickle_by_value

register_pickle_by_value(__name__)

# Tags grouped by default browser rendering: visibility, margins and whitespace handling.
_NON_RENDERED_TAGS = tag_set(
    "annotation annotation-xml audio canvas datalist iframe noembed noframes noscript rp script "
    "style svg template title video"
)
_BLANK_LINE_TAGS = (
    HEADING_TAGS | LIST_TAGS | tag_set("blockquote dl figure hr p pre table xmp")
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | tag_set("caption option tr")
_PREFORMATTED_TAGS = tag_set("pre textarea xmp")
_INDENTED_TAGS = tag_set("blockquote dd")

_DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)")
_WHITE_SPACE = re.compile(r"[ \t\n\f]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")

_BULLET, _INDENT, _GUTTER = "- ", "  ", 2
# Limits on padding: wider cells overflow their column, and cells past the table limit are not aligned.
_WIDEST_COLUMN, _WIDEST_TABLE = 80, 400
# Taller rows are treated as page layout rather than data, so their cells are rendered sequentially.
_MAX_ROW_HEIGHT = 20
_MAX_SPAN = 100
# Roman numerals for the digits 0 to 9, and a translation table for each decimal place.
_ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
_ROMAN_PLACES = [
    str.maketrans("ivx", letters) for letters in ("m--", "cdm", "xlc", "ivx")
]


class _InheritedStyle(NamedTuple):
    """Style state that an element's children inherit."""

    sheet: StyleSheet
    visible: bool = True
    preformatted: bool = False
    in_item: bool = False


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _ListNumbering:
    """Generates ordered list markers from the `start`, `reversed` and `type` attributes."""

    def __init__(self, element: Element) -> None:
        item_count = sum(
            getattr(node, "tag", None) == "li" for node in element.children
        )
        self._step, default_start = (
            (1, 1) if element.get("reversed") is None else (-1, item_count)
        )
        self._next = _get_int_attribute(element, "start", default_start)
        self._kind = element.get("type") or "1"

    def marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self._next)
        self._next = number + self._step
        numeral = _format_list_number(number, self._kind.lower())
        return f"{numeral.upper() if self._kind.isupper() else numeral}. "


class _TextFlow:
    """A text buffer that collapses line breaks and spaces by deferring them until text follows."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False

    def write(self, text: str) -> None:
        if "  " in text or "\n" in text or "\t" in text or "\f" in text:
            text = _WHITE_SPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.write_exactly(stripped)
            self._space = text.endswith(" ")

    def write_exactly(self, text: str) -> None:
        if text:
            if self._parts:
                self._parts.append("\n" * self._breaks or " " * self._space)
            self._parts.append(text)
            self._breaks, self._space = 0, False

    def write_lines(self, lines: list[str]) -> None:
        for index, line in enumerate(lines):
            self._breaks += index > 0
            self.write_exactly(line)

    def break_line(self) -> None:
        self._breaks += 1

    def separate(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def text(self) -> str:
        return "".join(self._parts)


def render_text(root: Element) -> str:
    """Return all visible text, without leading or trailing whitespace."""
    return _render_nodes(root.children, _InheritedStyle(StyleSheet(root)))


def extract_title(root: Element) -> str | None:
    """Return the page title with whitespace collapsed, or None if there is no title."""
    for child in root.children:
        if isinstance(child, Element) and child.tag == "title":
            return _WHITE_SPACE.sub(" ", child.own_text()).strip(" ")
    return None


def _render_nodes(nodes: list[Element | str], style: _InheritedStyle) -> str:
    _lay_out_nodes(flow := _TextFlow(), nodes, style)
    return flow.text()


def _lay_out_nodes(
    flow: _TextFlow,
    nodes: list[Element | str],
    style: _InheritedStyle,
    numbering: _ListNumbering | None = None,
) -> None:
    """Write sibling nodes to `flow`. List items are bulleted unless `numbering` is given."""
    for node in nodes:
        if isinstance(node, str):
            if style.visible and style.preformatted:
                flow.write_lines(node.split("\n"))
            elif style.visible:
                flow.write(node)
        elif resolved := _resolve_style(node, style):
            breaks, child_style = resolved
            flow.separate(breaks)
            if node.tag == "li" and breaks:
                marker = numbering.marker(node) if numbering else _BULLET
                _write_hanging_indent(
                    flow,
                    marker,
                    _render_nodes(node.children, child_style._replace(in_item=True)),
                )
            else:
                _lay_out_element(flow, node, child_style)
            flow.separate(breaks)


def _lay_out_element(flow: _TextFlow, element: Element, style: _InheritedStyle) -> None:
    tag, children = element.tag, element.children
    if tag == "br":
        flow.break_line()
    elif tag == "table":
        _lay_out_table(flow, element, style)
    elif tag in _INDENTED_TAGS:
        _write_hanging_indent(flow, _INDENT, _render_nodes(children, style))
    elif tag == "details" and element.get("open") is None:
        summaries = [
            node for node in children if getattr(node, "tag", None) == "summary"
        ]
        _lay_out_nodes(flow, summaries[:1], style)
    elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        _lay_out_nodes(flow, [children[0].removeprefix("\n"), *children[1:]], style)
    else:
        _lay_out_nodes(
            flow, children, style, _ListNumbering(element) if tag == "ol" else None
        )


def _resolve_style(
    element: Element, style: _InheritedStyle
) -> tuple[int, _InheritedStyle] | None:
    """Return the line break count around an element and its children's style, or None if not rendered."""
    tag = element.tag
    if tag in _NON_RENDERED_TAGS or (tag == "dialog" and element.get("open") is None):
        return None
    breaks = (tag in _LINE_BREAK_TAGS) + (
        tag in _BLANK_LINE_TAGS and not (style.in_item and tag in LIST_TAGS)
    )
    if tag in _PREFORMATTED_TAGS:
        style = style._replace(preformatted=True)
    declarations = style.sheet.declared(element)
    if element.attributes:
        if element.get("hidden") is not None:
            return None
        declarations.update(_DECLARATION.findall((element.get("style") or "").lower()))
    if declarations:
        if (display := declarations.get("display")) == "none":
            return None
        if display:
            breaks = 0 if display.startswith("inline") else max(breaks, 1)
        if declarations.get("visibility") in ("visible", "hidden", "collapse"):
            style = style._replace(visible=declarations["visibility"] == "visible")
        if "white-space" in declarations:
            style = style._replace(
                preformatted=declarations["white-space"].startswith("pre")
            )
    return breaks, style


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters (type "a") or Roman numerals (type "i"), falling back to decimal."""
    if list_type == "a" and number > 0:
        quotient, remainder = divmod(number - 1, 26)
        return (_format_list_number(quotient, list_type) if quotient else "") + chr(
            ord("a") + remainder
        )
    if list_type == "i" and 0 < number < 4000:
        places = zip(f"{number:04}", _ROMAN_PLACES)
        return "".join(
            _ROMAN_DIGITS[int(digit)].translate(translation)
            for digit, translation in places
        )
    return str(number)


def _write_hanging_indent(flow: _TextFlow, marker: str, text: str) -> None:
    """Write `text` after `marker`, indenting continuation lines by the marker's width."""
    if text:
        first, *rest = text.split("\n")
        flow.write_lines(
            [marker + first, *(line and " " * len(marker) + line for line in rest)]
        )


def _lay_out_table(flow: _TextFlow, table: Element, style: _InheritedStyle) -> None:
    """Write a table as aligned columns, preceded by its caption and any content outside the cells."""
    rows, next_free_row = [], defaultdict(int)
    for cells in _rows(flow, table, style):
        column, row = 0, []
        for cell, cell_style in cells:
            while next_free_row[column] > len(rows):
                column += 1
            colspan, rowspan = (
                min(max(_get_int_attribute(cell, name, 1), 1), _MAX_SPAN)
                for name in ("colspan", "rowspan")
            )
            row.append(
                _Cell(
                    column,
                    colspan,
                    _render_nodes(cell.children, cell_style).split("\n"),
                )
            )
            next_free_row.update(
                dict.fromkeys(range(column, column + colspan), len(rows) + rowspan)
            )
            column += colspan
        rows.append(row)

    offsets = _compute_column_offsets(
        [cell for row in rows if not _exceeds_max_height(row) for cell in row]
    )
    for row in rows:
        blocks = (
            [cell.lines for cell in row]
            if _exceeds_max_height(row)
            else [_render_row(row, offsets)]
        )
        for lines in blocks:
            flow.separate(1)
            flow.write_lines(lines)


def _exceeds_max_height(row: list[_Cell]) -> bool:
    return any(len(cell.lines) > _MAX_ROW_HEIGHT for cell in row)


def _render_row(row: list[_Cell], offsets: list[int]) -> list[str]:
    lines = defaultdict(list)
    widths = defaultdict(int)
    for cell in row:
        for index, text in enumerate(cell.lines):
            if text:
                padding = max(
                    offsets[cell.column] - widths[index], _GUTTER * bool(lines[index])
                )
                lines[index].append(" " * padding + text)
                widths[index] += padding + _display_width(text)
    return ["".join(lines[index]) for index in range(max(lines, default=-1) + 1)]


def _rows(
    flow: _TextFlow, parent: Element, style: _InheritedStyle
) -> Iterator[list[tuple[Element, _InheritedStyle]]]:
    """Yield the rendered (cell, style) pairs of each row under `parent`. Write other content to `flow`."""
    cells = []
    for node in parent.children:
        tag = getattr(node, "tag", None)
        if tag != "tr" and tag not in CELL_TAGS and tag not in ROW_GROUP_TAGS:
            _lay_out_nodes(flow, [node], style)
        elif (resolved := _resolve_style(node, style)) and tag in CELL_TAGS:
            cells.append((node, resolved[1]))
        elif resolved:
            yield from _rows(flow, node, resolved[1])
    if cells:
        yield cells


def _compute_column_offsets(cells: list[_Cell]) -> list[int]:
    """Return each column's start offset. A spanning cell widens its last column if needed to fit."""
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for cell in sorted(cells, key=lambda cell: cell.span):
        if width := min(max(map(_display_width, cell.lines)), _WIDEST_COLUMN):
            last_column = cell.column + cell.span - 1
            widths[last_column] = max(
                widths[last_column],
                width + _GUTTER - sum(widths[cell.column : last_column]),
            )
    return [min(offset, _WIDEST_TABLE) for offset in accumulate(widths, initial=0)]


def _display_width(text: str) -> int:
    """Return the width of `text` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (east_asian_width(char) in "WF") for char in text if not combining(char)
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.get(attribute) or "")
    return int(match[1]) if match else default
