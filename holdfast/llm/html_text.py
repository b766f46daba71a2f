"""Extract visible text from HTML, laid out as a browser would render it without style sheets."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from holdfast.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    Element,
    parse_html,
)
from holdfast.runtime import limit_arrow_batch_size

# Aligning wider cells or tables would mostly add padding, so their cells are stacked vertically.
MAX_ALIGNED_WIDTH = 120
MAX_TABLE_WIDTH = 2_000
MAX_CELL_SPAN = 64

# Tags that the default browser style sheet hides, adds margins to, indents, or preformats.
_NON_RENDERED_TAGS = set(
    "audio canvas datalist desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
_LIST_TAGS = {"dir", "menu", "ol", "ul"}
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "legend", "option", "tr"}
_INDENTED_TAGS = {"blockquote", "dd"}
_PREFORMATTED_TAGS = {"pre", "textarea", "xmp"}

_WHITE_SPACE = " \t\n\f\r"
_COLLAPSIBLE = re.compile(f"[{_WHITE_SPACE}]+")
_DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)")
_INTEGER = re.compile(r"-?[0-9]{1,9}")


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add a column with each page's visible text, without a shuffle.

    Null HTML yields null, and a page with no visible content yields an empty string. Duplicate rows
    and other columns are preserved. If the column named by `text` exists, it is overwritten.
    """
    limit_arrow_batch_size(pages.sparkSession)

    @arrow_udf("string")
    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [page and render_html(page) for page in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn(text, render_batch(html))


def render_html(html: str) -> str:
    """Render HTML as text with block breaks, paragraph spacing, list markers and aligned tables."""
    buffer = _TextBuffer()
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    _render_element(parse_html(html), _RenderContext(), buffer)
    return "\n".join(buffer.lines())


class _Cell(NamedTuple):
    lines: list[str]
    width: int
    columns: int
    rows: int


@dataclass
class _ListMarkers:
    """Generates bullets for unordered lists and numbers for ordered lists."""

    number: int | None = None

    def take(self, item: Element) -> str:
        if self.number is None:
            return "* "
        self.number = _get_int_attribute(item, "value", self.number) + 1
        return f"{self.number - 1}. "


class _RenderContext(NamedTuple):
    """State inherited by child elements. `rows` collects the cells of the enclosing table."""

    visible: bool = True
    preformatted: bool = False
    markers: _ListMarkers | None = None
    rows: list[list[_Cell]] | None = None


class _TextBuffer:
    """Accumulates lines. Breaks and spaces are deferred until the next text so they can collapse."""

    def __init__(self) -> None:
        self.indents: list[str] = []
        self._lines: list[list[str]] = []
        self._breaks, self._space = 1, False

    def margin(self, line_breaks: int) -> None:
        self._breaks = max(self._breaks, line_breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for index, line in enumerate(text.split("\n")):
                self._breaks += index > 0
                self._put(line)
            return
        stripped = text.strip(_WHITE_SPACE)
        self._space |= text[0] in _WHITE_SPACE
        is_normalized = stripped.isprintable() and "  " not in stripped
        self._put(stripped if is_normalized else _COLLAPSIBLE.sub(" ", stripped))
        self._space |= text[-1] in _WHITE_SPACE

    def lines(self) -> list[str]:
        return [
            "".join(parts).replace("\xa0", " ").rstrip(" ") for parts in self._lines
        ]

    def _put(self, text: str) -> None:
        if not text:
            return
        if self._breaks:
            self._lines += [[]] * (self._breaks - 1 if self._lines else 0)
            self._lines.append([*self.indents, text])
            self.indents[:] = [" " * len(indent) for indent in self.indents]
        else:
            self._lines[-1] += (" ", text) if self._space else (text,)
        self._breaks, self._space = 0, False


def _render_element(
    element: Element, context: _RenderContext, buffer: _TextBuffer
) -> None:
    tag, attributes = element.tag, element.attributes
    style = (
        dict(_DECLARATION.findall(attributes["style"].lower()))
        if "style" in attributes
        else {}
    )
    if tag in _NON_RENDERED_TAGS or _is_hidden(element, style):
        return
    if tag == "br":
        buffer.line_break()
        return
    if style or tag in _PREFORMATTED_TAGS:
        context = _apply_style(context, tag, style)
    if tag in CELL_TAGS and context.rows:
        context.rows[-1].append(_render_cell(element, context))
        return

    line_breaks = _count_line_breaks(tag, style, context)
    indent_depth = len(buffer.indents)
    buffer.margin(line_breaks)
    if tag in _LIST_TAGS:
        markers = _ListMarkers(
            _get_int_attribute(element, "start") if tag == "ol" else None
        )
        context = context._replace(markers=markers)
    elif tag == "li":
        buffer.indents.append((context.markers or _ListMarkers()).take(element))
    elif tag in _INDENTED_TAGS:
        buffer.indents.append("  ")
    elif tag == "table":
        context = context._replace(rows=[])
    elif tag == "tr" and context.rows is not None:
        context.rows.append([])
    _render_children(element, context, buffer)
    if tag == "table":
        for line in filter(str.strip, _table_lines(context.rows)):
            buffer.margin(1)
            buffer.write(line, preformatted=True)
    del buffer.indents[indent_depth:]
    buffer.margin(line_breaks)


def _render_children(
    element: Element, context: _RenderContext, buffer: _TextBuffer
) -> None:
    for index, child in enumerate(element.children):
        if not isinstance(child, str):
            _render_element(child, context, buffer)
        elif context.visible:
            strip_newline = (
                index == 0
                and element.tag in _PREFORMATTED_TAGS
                and context.preformatted
            )
            buffer.write(
                child.removeprefix("\n") if strip_newline else child,
                context.preformatted,
            )


def _render_cell(element: Element, context: _RenderContext) -> _Cell:
    buffer = _TextBuffer()
    _render_children(element, context._replace(markers=None, rows=None), buffer)
    lines = buffer.lines()
    spans = (
        min(max(_get_int_attribute(element, name), 1), MAX_CELL_SPAN)
        for name in ("colspan", "rowspan")
    )
    return _Cell(lines, max(map(len, lines), default=0), *spans)


def _is_hidden(element: Element, style: dict[str, str]) -> bool:
    if "display" in style:
        return style["display"] == "none"
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    return is_closed_dialog or "hidden" in element.attributes


def _apply_style(
    context: _RenderContext, tag: str, style: dict[str, str]
) -> _RenderContext:
    visibility_map = {"visible": True, "hidden": False, "collapse": False}
    preformatted = context.preformatted or tag in _PREFORMATTED_TAGS
    if "white-space" in style:
        preformatted = style["white-space"].startswith(("pre", "break"))
    visible = visibility_map.get(style.get("visibility"), context.visible)
    return context._replace(visible=visible, preformatted=preformatted)


def _count_line_breaks(tag: str, style: dict[str, str], context: _RenderContext) -> int:
    display = style.get("display", "")
    if display.startswith("inline"):
        return 0
    if tag in _BLANK_LINE_TAGS and not (tag in _LIST_TAGS and context.markers):
        return 2
    return int(
        tag in _LINE_BREAK_TAGS or display in ("block", "flex", "grid", "list-item")
    )


def _get_int_attribute(element: Element, attribute: str, default: int = 1) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, "").strip())
    return int(match[0]) if match else default


def _table_lines(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, with columns left-aligned and separated by two spaces."""
    positioned_rows = list(_assign_columns(rows))
    alignable_mask = [
        all(cell.width <= MAX_ALIGNED_WIDTH for cell in row) for row in rows
    ]
    spans_by_end = defaultdict(set)
    for column, cell in chain.from_iterable(compress(positioned_rows, alignable_mask)):
        spans_by_end[column + cell.columns].add((column, cell.width and cell.width + 2))
    offsets = [0]
    for column in range(1, max(spans_by_end, default=0) + 1):
        offsets.append(
            max(
                [
                    offsets[-1],
                    *(offsets[c] + width for c, width in spans_by_end[column]),
                ]
            )
        )
    for row, is_alignable in zip(positioned_rows, alignable_mask):
        if not is_alignable or offsets[-1] > MAX_TABLE_WIDTH:
            yield from chain.from_iterable(cell.lines for _, cell in row)
            continue
        lines = [""] * max((len(cell.lines) for _, cell in row), default=0)
        for column, cell in row:
            for index, line in enumerate(cell.lines):
                lines[index] = lines[index].ljust(offsets[column]) + line
        yield from lines


def _assign_columns(rows: list[list[_Cell]]) -> Iterator[list[tuple[int, _Cell]]]:
    """Yield each row's (start column, cell) pairs, skipping columns occupied by earlier rowspans."""
    next_free_row: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        column, positioned_cells = 0, []
        for cell in row:
            while next_free_row.get(column, 0) > row_index:
                column += 1
            positioned_cells.append((column, cell))
            next_free_row |= dict.fromkeys(
                range(column, column + cell.columns), row_index + cell.rows
            )
            column += cell.columns
        yield positioned_cells
