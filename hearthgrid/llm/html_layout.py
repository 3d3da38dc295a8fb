"""Render an HTML element tree as visible plain text."""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Generator, Iterator
from itertools import zip_longest
from typing import Any, NamedTuple

from hearthgrid.llm.html_style import Cascade
from hearthgrid.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TABLE_STRUCTURE_TAGS,
    Element,
    Page,
)

# Elements that are not displayed by a browser with scripting and media support.
HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc head iframe metadata noembed noframes noscript rp script style template title"
    " video".split()
)
# Block elements with a blank line above and below. Other blocks are separated only by line breaks.
SPACED_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
PREFORMATTED_TAGS = frozenset({"listing", "plaintext", "pre", "textarea", "xmp"})
INDENTED_TAGS = frozenset({"blockquote", "dd"})
COLUMN_GAP = 2
# Maximum colspan allowed by the HTML standard.
MAX_COLSPAN = 1000
# Input types whose value is not displayed as text.
NON_TEXT_INPUT_TYPES = frozenset(
    "checkbox color file hidden image password radio range".split()
)
ROMAN_NUMERALS = {
    "m": 1000,
    "cm": 900,
    "d": 500,
    "cd": 400,
    "c": 100,
    "xc": 90,
    "l": 50,
    "xl": 40,
    "x": 10,
    "ix": 9,
    "v": 5,
    "iv": 4,
    "i": 1,
}

_MULTI_SPACE_RE = re.compile(r"  +")
_CSS_ZERO_RE = re.compile(r"(?:0*\.0+|0+)[a-z]*")

# A rendering step that yields its subtasks and receives their results via send().
RenderTask = Generator["Work", Any, Any]


def _run_trampoline(task: RenderTask) -> Any:
    """Run nested tasks on an explicit stack so deeply nested pages cannot exceed the recursion limit."""
    stack, result = [task], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


class RenderContext(NamedTuple):
    """Rendering state inherited by an element's children."""

    cascade: Cascade
    visible: bool = True
    legible: bool = True
    preformatted: bool = False
    in_list: bool = False
    indents: int = 0


class Cell(NamedTuple):
    column: int
    columns: int
    lines: list[str]
    flush_right: bool


class TextFlow:
    """Line buffer that collapses spaces and blank lines between blocks, and trims them from both ends of the text."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._space_is_due = self._gap_is_due = False

    def _add_line(self, line: str) -> None:
        if self._gap_is_due and self._lines and self._lines[-1]:
            self._lines.append("")
        if line or self._lines:
            self._lines.append(line)
        self._gap_is_due = False

    def break_line(self) -> None:
        self._add_line(
            "".join(self._parts).replace("\xa0", " ").replace("\xad", "").rstrip()
        )
        self._parts, self._space_is_due = [], False

    def end_block(self, add_blank_line: bool = False) -> None:
        if self._parts:
            self.break_line()
        self._gap_is_due |= add_blank_line

    def _append(self, text: str) -> None:
        if text:
            self._parts.append(
                f" {text}" if self._space_is_due and self._parts else text
            )
            self._space_is_due = False

    def write(self, text: str) -> None:
        normalized = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        self._space_is_due |= normalized.startswith(" ")
        self._append(
            (
                _MULTI_SPACE_RE.sub(" ", normalized)
                if "  " in normalized
                else normalized
            ).strip(" ")
        )
        self._space_is_due |= normalized.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            if index:
                self.break_line()
            self._append(line)

    def add_block(
        self, lines: list[str], marker: str = "", hanging_indent: bool = True
    ) -> None:
        """Append rendered lines, prefixing the first with `marker`. `hanging_indent` indents the rest to match."""
        self.end_block()
        if lines:
            self._add_line((marker + lines[0]).rstrip())
            indent = " " * len(marker) * hanging_indent
            self._lines += (
                [line and indent + line for line in lines[1:]] if indent else lines[1:]
            )

    def finish(self) -> list[str]:
        self.end_block()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    value = element.attributes.get(attribute) or ""
    return int(value) if re.fullmatch(r" *-?[0-9]{1,9} *", value) else default


def _format_list_number(number: int, list_type: str | None) -> str:
    """Format an item number as letters or Roman numerals according to `list_type`, falling back to decimal."""
    label = ""
    if list_type in ("a", "A") and number > 0:
        while number:
            number, letter_index = divmod(number - 1, 26)
            label = chr(ord("a") + letter_index) + label
    elif list_type in ("i", "I") and 0 < number < 4000:
        for numeral, value in ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            label += numeral * count
    else:
        return str(number)
    return label.upper() if list_type.isupper() else label


def _display_width(line: str) -> int:
    """Return the width in terminal columns. Wide East Asian characters count as two and combining marks as zero."""
    if line.isascii():
        return len(line)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in line
    )


def _compute_column_offsets(
    rows: list[list[Cell]], widest_column: float
) -> dict[int, int]:
    """Return the smallest offset that fits the preceding cells, for each column boundary of a non-empty cell."""
    cells_by_end = defaultdict(list)
    for cell in (cell for row in rows for cell in row if cell.lines):
        cells_by_end.setdefault(cell.column, [])
        cells_by_end[cell.column + cell.columns].append(cell)
    offsets, offset = {}, 0
    for column in sorted(cells_by_end):
        for cell in cells_by_end[column]:
            offset = max(
                offset,
                offsets[cell.column]
                + min(max(map(_display_width, cell.lines)), widest_column)
                + COLUMN_GAP,
            )
        offsets[column] = offset
    return offsets


def _align_table_rows(rows: list[list[Cell]], widest_column: float) -> Iterator[str]:
    """Yield the lines of a table, padded so that cells align in columns."""
    offsets = _compute_column_offsets(rows, widest_column)
    for row in rows:
        for parts in zip_longest(*(cell.lines for cell in row)):
            line, width = "", 0
            for cell, part in zip(row, parts):
                if part:
                    right_aligned_start = (
                        offsets[cell.column + cell.columns]
                        - COLUMN_GAP
                        - _display_width(part)
                    )
                    start = max(
                        offsets[cell.column],
                        right_aligned_start * cell.flush_right,
                        width and width + COLUMN_GAP,
                    )
                    line = line + " " * (start - width) + part
                    width = start + _display_width(part)
            yield line


def _default_display(element: Element) -> str:
    tag, attributes = element.tag, element.attributes
    is_hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    return (
        "none"
        if is_hidden
        else "block" if tag in BLOCK_TAGS or tag == "option" else "inline"
    )


class Layout:
    """Render one page using default styles, embedded style sheets and inline styles.

    Two settings limit excessive padding and affect only whitespace. `widest_column` caps the width that columns are
    padded to, and lists and block quotes nested deeper than `most_indents` levels are not indented further.
    """

    def __init__(
        self, page: Page, widest_column: float = math.inf, most_indents: float = 100
    ):
        self._widest_column = widest_column
        self._most_indents = most_indents
        # Pages that hide the entire body rely on a script to reveal it, so style only the body's descendants.
        _, root_cascade = Cascade.of(page.style_sheets).enter(page.root)
        _, body_cascade = root_cascade.enter(page.body)
        self.text = "\n".join(
            _run_trampoline(self._lines(page.body, RenderContext(body_cascade)))
        )

    def _shown(
        self, parent: Element, inherited: RenderContext
    ) -> Iterator[tuple[Element | str, dict[str, str], RenderContext]]:
        """Yield (child, style, context) for each child that takes part in the layout."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if inherited.visible and inherited.legible and not is_collapsed:
                    yield child, {}, inherited
                continue
            style, cascade = inherited.cascade.enter(child)
            display = style.setdefault("display", _default_display(child))
            if (
                child.tag in HIDDEN_TAGS
                or display == "none"
                or _CSS_ZERO_RE.fullmatch(style.get("opacity", ""))
            ):
                continue
            if child.tag == "summary" or not is_collapsed:
                preserve_whitespace = (
                    inherited.preformatted or child.tag in PREFORMATTED_TAGS
                )
                yield child, style, RenderContext(
                    cascade,
                    (
                        style["visibility"] not in ("hidden", "collapse")
                        if "visibility" in style
                        else inherited.visible
                    ),
                    (
                        not _CSS_ZERO_RE.fullmatch(style["font-size"])
                        if "font-size" in style
                        else inherited.legible
                    ),
                    (
                        style["white-space"].startswith("pre")
                        if "white-space" in style
                        else preserve_whitespace
                    ),
                    inherited.in_list or child.tag == "li",
                    inherited.indents
                    + (child.tag == "li" or child.tag in INDENTED_TAGS),
                )

    def _lines(self, element: Element, context: RenderContext) -> RenderTask:
        flow = TextFlow()
        yield from self._fill(flow, element, context)
        return flow.finish()

    def _count_items(self, parent: Element, inherited: RenderContext) -> int:
        return sum(
            isinstance(child, Element) and child.tag == "li"
            for child, _, _ in self._shown(parent, inherited)
        )

    def _fill(
        self, flow: TextFlow, parent: Element, inherited: RenderContext
    ) -> RenderTask:
        step = -1 if parent.tag == "ol" and "reversed" in parent.attributes else 1
        default_start = 1 if step > 0 else self._count_items(parent, inherited)
        item_number = (
            _get_int_attribute(parent, "start", default_start) - step
            if parent.tag == "ol"
            else 0
        )
        for child, style, context in self._shown(parent, inherited):
            if isinstance(child, str) and context.preformatted:
                is_block_start = (
                    parent.tag in PREFORMATTED_TAGS and child is parent.children[0]
                )
                flow.write_verbatim(
                    child.removeprefix("\n") if is_block_start else child
                )
            elif isinstance(child, str):
                flow.write(child)
            elif child.tag == "br":
                flow.break_line()
            elif child.tag == "input":
                is_text_input = (
                    child.attributes.get("type", "").lower() not in NON_TEXT_INPUT_TYPES
                )
                if (
                    is_text_input
                    and context.visible
                    and context.legible
                    and child.attributes.get("value")
                ):
                    flow.write(f" {child.attributes['value']} ")
            elif (
                style["display"].startswith(("inline", "contents"))
                and child.tag != "table"
            ):
                yield self._fill(flow, child, context)
            else:
                add_blank_line = child.tag in SPACED_TAGS and not (
                    child.tag in LIST_TAGS and context.in_list
                )
                flow.end_block(add_blank_line)
                should_indent = context.indents <= self._most_indents
                if child.tag == "table":
                    yield self._table(flow, child, context)
                elif child.tag == "li":
                    item_number = _get_int_attribute(child, "value", item_number + step)
                    marker = (
                        f"{_format_list_number(item_number, parent.attributes.get('type'))}. "
                        if parent.tag == "ol"
                        else "- "
                    )
                    flow.add_block(
                        (yield self._lines(child, context)), marker, should_indent
                    )
                elif child.tag in INDENTED_TAGS:
                    flow.add_block(
                        (yield self._lines(child, context)), "  " * should_indent
                    )
                else:
                    yield self._fill(flow, child, context)
                flow.end_block(add_blank_line)

    def _rows(
        self, flow: TextFlow, parent: Element, inherited: RenderContext
    ) -> RenderTask:
        """Collect the cells of each row. Captions and other content outside cells are rendered above the table."""
        rows, cells = [], []
        for child, style, context in self._shown(parent, inherited):
            if isinstance(child, str):
                flow.write(child)
            elif child.tag in CELL_TAGS:
                cells.append((child, style, context))
            elif child.tag in TABLE_STRUCTURE_TAGS:
                rows += yield self._rows(flow, child, context)
            else:
                flow.add_block((yield self._lines(child, context)))
        return [*rows, cells] if cells or parent.tag == "tr" else rows

    def _table(
        self, flow: TextFlow, table: Element, inherited: RenderContext
    ) -> RenderTask:
        rows: list[list[Cell]] = []
        # (start column, end column, end row) of each cell that spans rows. Both end indices are exclusive.
        row_spans: list[tuple[int, int, int]] = []
        for row_index, elements in enumerate(
            (yield self._rows(flow, table, inherited))
        ):
            rows.append([])
            row_spans = [span for span in row_spans if span[2] > row_index]
            column = 0
            pending_spans = sorted(row_spans, reverse=True)
            for element, style, context in elements:
                while pending_spans and pending_spans[-1][0] <= column:
                    column = max(column, pending_spans.pop()[1])
                colspan = max(
                    min(_get_int_attribute(element, "colspan", 1), MAX_COLSPAN), 1
                )
                row_spans.append(
                    (
                        column,
                        column + colspan,
                        row_index + _get_int_attribute(element, "rowspan", 1),
                    )
                )
                alignment = style.get("text-align") or element.attributes.get("align")
                rows[-1].append(
                    Cell(
                        column,
                        colspan,
                        (yield self._lines(element, context)),
                        alignment == "right",
                    )
                )
                column += colspan
        cells = [cell for row in rows for cell in row]
        if any(cell.column or cell.flush_right for cell in cells):
            flow.add_block(list(_align_table_rows(rows, self._widest_column)))
        else:
            for cell in cells:
                flow.add_block(cell.lines)
