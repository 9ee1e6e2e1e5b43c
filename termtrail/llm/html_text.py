"""Extract the visible text of HTML pages, preserving their layout."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)
from termtrail.llm.in_python import apply_row_udf

# Cells are aligned up to this line width. Wider content overflows and is never truncated.
MAX_ALIGNED_WIDTH = 400
COLUMN_GAP = 2

# How browsers display elements by default, with scripts enabled.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video".split()
)
_PARAGRAPH_BREAK_TAGS = HEADING_TAGS | frozenset(
    "blockquote dl figure hr menu ol p pre table ul xmp".split()
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "legend", "option", "tr"}
_LIST_TAGS = frozenset({"menu", "ol", "ul"})
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_PREFORMATTED_TAGS = frozenset({"pre", "textarea", "xmp"})

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_CSS_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*:\s*([\w-]+)"
)


def _parse_style_rules(stylesheets: list[str]) -> dict[str, dict[str, str]]:
    """Map each CSS selector to its declarations, skipping conditional rules such as ``@media``."""
    rules = {}
    for stylesheet in stylesheets:
        depth, selectors = 0, ""
        tokens = re.split("([{}])", _CSS_COMMENT.sub("", stylesheet))
        for text, brace in zip(tokens[::2], tokens[1::2]):
            if brace == "{" and depth == 0:
                selectors = text.rpartition(";")[2]
            elif brace == "}" and depth == 1 and "@" not in selectors:
                declarations = dict(_CSS_DECLARATION.findall(text.lower()))
                for selector in selectors.split(",") if declarations else ():
                    rules.setdefault(selector.strip(), {}).update(declarations)
            depth = depth + 1 if brace == "{" else max(depth - 1, 0)
    return rules


class _LineGroup(NamedTuple):
    """Rendered lines positioned as a unit, so enclosing tables need not lay them out again."""

    lines: list
    height: int
    width: int
    indent: int = 0


_Line = str | _LineGroup


def _count_lines(lines: list[_Line]) -> int:
    return sum(line.height if isinstance(line, _LineGroup) else 1 for line in lines)


def _join_line_parts(parts: list[_Line]) -> _Line:
    """Join parts into a line. A ``_LineGroup`` can only be preceded by its indentation."""
    if parts and isinstance(group := parts[-1], _LineGroup):
        return group._replace(indent=len(parts[0]) + group.indent)
    return "".join(parts)


def _trim_line(line: _Line) -> _Line:
    return (
        line if isinstance(line, _LineGroup) else line.replace("\xa0", " ").rstrip(" ")
    )


def _group_lines(lines: list[_Line], single: int) -> list[_Line]:
    """Flatten the first ``single`` lines and collapse the rest into a ``_LineGroup``.

    Only lines strictly between the first and last non-empty lines are grouped.
    """
    head, rest = [], lines[::-1]
    while rest and len(head) < single:
        if isinstance(line := rest.pop(), _LineGroup):
            rest += (
                _trim_line(_join_line_parts([" " * line.indent, child]))
                for child in line.lines[::-1]
            )
        else:
            head.append(line)
    lines = head + rest[::-1]
    if rest and (
        non_empty_indices := [index for index, line in enumerate(lines) if line]
    ):
        middle = slice(max(non_empty_indices[0] + 1, single), non_empty_indices[-1])
        if inner := lines[middle]:
            lines[middle] = [
                _LineGroup(inner, _count_lines(inner), max(map(_display_width, inner)))
            ]
    return lines


def _display_width(text: _Line) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if isinstance(text, _LineGroup):
        return text.indent + text.width
    if text.isascii():
        return len(text)
    wide_count = sum(
        unicodedata.east_asian_width(character) in "WF" for character in text
    )
    return (
        len(text)
        + wide_count
        - sum(unicodedata.combining(character) > 0 for character in text)
    )


def _parse_int_attribute(element: Element, attribute: str) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else 1


class _TextBuffer:
    """Line buffer that defers breaks, spaces and list markers until text follows them."""

    def __init__(self):
        self._lines = []
        self._breaks = 1
        self._space = False
        self._indents, self._margins = [0], []

    def indent(self, margin: str) -> None:
        self._indents.append(self._indents[-1] + len(margin))
        self._margins.append(margin)

    def dedent(self) -> None:
        del self._indents[-1], self._margins[-1:]

    def separate(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def write(self, text: _Line) -> None:
        if not text:
            return
        if self._breaks:
            self._lines += [[] for _ in range(self._breaks if self._lines else 1)]
            self._lines[-1].append("".join(self._margins).rjust(self._indents[-1]))
            self._margins.clear()
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space = 0, False

    def write_words(self, text: str) -> None:
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self.write(text.strip(" "))
        self._space |= text.endswith(" ")

    def write_lines(self, lines: Iterable[_Line]) -> None:
        for index, line in enumerate(lines):
            if index:
                self.line_break()
            self.write(line)

    def lines(self) -> list[_Line]:
        return [_trim_line(_join_line_parts(parts)) for parts in self._lines]


class _Cell(NamedTuple):
    first: int
    stop: int
    lines: list[_Line]
    align: str


def _group_row_lines(row: list[_Cell]) -> list[_Cell]:
    """Group each cell's lines, except those beside another cell's lines or not left-aligned."""
    heights = [_count_lines(cell.lines) for cell in row]
    overlap, max_height = sorted([0, 0, *heights])[-2:]
    flat_counts = (
        max_height if cell.align in ("right", "center") else overlap for cell in row
    )
    return [
        cell._replace(lines=_group_lines(cell.lines, n))
        for cell, n in zip(row, flat_counts)
    ]


def _align_table_rows(rows: list[list[_Cell]]) -> Iterator[_Line]:
    """Yield the lines of a table, padding cells to align the columns."""
    cells = sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.stop - cell.first
    )
    col_index = {
        edge: n
        for n, edge in enumerate(sorted({e for cell in cells for e in cell[:2]}))
    }
    widths = [0] * len(col_index)
    for cell in filter(lambda cell: cell.lines, cells):
        first = col_index[cell.first]
        stop = col_index[cell.stop]
        required_width = max(map(_display_width, cell.lines)) + COLUMN_GAP
        widths[stop - 1] += max(required_width - sum(widths[first:stop]), 0)
    starts = [min(start, MAX_ALIGNED_WIDTH) for start in accumulate(widths, initial=0)]
    for row in map(_group_row_lines, rows):
        lines = [[] for _ in range(max((len(cell.lines) for cell in row), default=0))]
        line_widths = [0] * len(lines)
        for cell in row:
            start, end = (
                starts[col_index[cell.first]],
                starts[col_index[cell.stop]] - COLUMN_GAP,
            )
            for index, text in enumerate(cell.lines):
                free_width = max(end - start - _display_width(text), 0)
                offset = start + {"right": free_width, "center": free_width // 2}.get(
                    cell.align, 0
                )
                padding = max(
                    offset - line_widths[index], COLUMN_GAP if line_widths[index] else 0
                )
                lines[index] += [" " * padding, text]
                line_widths[index] += padding + _display_width(text)
        yield from map(_join_line_parts, lines)


class _RenderContext(NamedTuple):
    """Inherited rendering state. ``numbers`` is the item counter of the nearest ordered list."""

    visible: bool = True
    verbatim: bool = False
    in_list: bool = False
    numbers: Iterator[int] | None = None


# Trampolined generators: nested steps are yielded so that deep pages cannot overflow the stack.
_Steps = Iterator["_Steps"]


def _run_render_steps(steps: _Steps) -> None:
    stack = [steps]
    while stack:
        if (nested := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(nested)


class _Renderer:
    def __init__(self, stylesheets: list[str]):
        self._rules = _parse_style_rules(stylesheets)

    def _style(self, element: Element) -> dict[str, str] | None:
        """Resolve an element's tag, class, id and inline styles; return None if not displayed."""
        tag = element.tag
        attributes = element.attributes
        style = {}
        if self._rules:
            classes = [f".{name}" for name in attributes.get("class", "").split()]
            id_selector = f"#{attributes.get('id', '')}"
            for selector in (
                tag,
                *classes,
                *(tag + c for c in classes),
                id_selector,
                tag + id_selector,
            ):
                style.update(self._rules.get(selector, ()))
        if "style" in attributes:
            style.update(_CSS_DECLARATION.findall(attributes["style"].lower()))
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        return (
            None
            if tag in _HIDDEN_TAGS or is_hidden or style.get("display") == "none"
            else style
        )

    @staticmethod
    def _inside(
        element: Element, style: dict[str, str], context: _RenderContext
    ) -> _RenderContext:
        if element.tag in _LIST_TAGS:
            counter = (
                count(_parse_int_attribute(element, "start"))
                if element.tag == "ol"
                else None
            )
            context = context._replace(in_list=True, numbers=counter)
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            context = context._replace(visible=style["visibility"] == "visible")
        if "white-space" in style or element.tag in _PREFORMATTED_TAGS:
            context = context._replace(
                verbatim=style.get("white-space", "pre").startswith("pre")
            )
        return context

    def fill(
        self, buffer: _TextBuffer, children: list, context: _RenderContext
    ) -> _Steps:
        for child in children:
            if isinstance(child, Element):
                if (style := self._style(child)) is not None:
                    yield self._place(buffer, child, style, context)
            elif not context.visible:
                buffer.write_words(" ")
            elif context.verbatim:
                buffer.write_lines(child.split("\n"))
            else:
                buffer.write_words(child)

    def _place(
        self,
        buffer: _TextBuffer,
        element: Element,
        style: dict,
        context: _RenderContext,
    ) -> _Steps:
        tag, children, display = element.tag, element.children, style.get("display", "")
        if tag == "br":
            buffer.line_break()
            return
        breaks = int(
            tag in _LINE_BREAK_TAGS or display in ("block", "flex", "grid", "list-item")
        )
        breaks += tag in _PARAGRAPH_BREAK_TAGS and not (
            tag in _LIST_TAGS and context.in_list
        )
        breaks = 0 if display.startswith("inline") else breaks
        margin = "    " if tag in _INDENTED_TAGS else ""
        if tag == "li" and breaks:
            margin = f"{next(context.numbers)}. " if context.numbers else "* "
        elif tag == "details" and "open" not in element.attributes:
            children = [
                child for child in children if getattr(child, "tag", "") == "summary"
            ][:1]
        elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]

        buffer.separate(breaks)
        if tag in _LINE_BREAK_TAGS and not breaks:
            buffer.write_words(" ")
        buffer.indent(margin)
        render_children = self._table if tag == "table" else self.fill
        yield render_children(buffer, children, self._inside(element, style, context))
        buffer.dedent()
        buffer.separate(breaks)

    def _parts(
        self,
        buffer: _TextBuffer,
        children: list,
        context: _RenderContext,
        tags,
        add: Callable,
    ) -> _Steps:
        """Call ``add`` on each displayed row or cell; render other children before the table."""
        for child in children:
            tag = getattr(child, "tag", "")
            if tag not in tags and tag not in ROW_GROUP_TAGS and tag != "form":
                yield self.fill(buffer, [child], context)
            elif (style := self._style(child)) is not None:
                child_context = self._inside(child, style, context)
                if tag in tags:
                    yield add(child, style, child_context)
                else:
                    yield self._parts(buffer, child.children, child_context, tags, add)

    def _table(
        self, buffer: _TextBuffer, children: list, context: _RenderContext
    ) -> _Steps:
        rows, row_spans = [], {}

        def add_row(row: Element, _: dict, row_context: _RenderContext) -> _Steps:
            rows.append([])
            yield self._parts(buffer, row.children, row_context, CELL_TAGS, add_cell)

        def add_cell(
            cell: Element, style: dict, cell_context: _RenderContext
        ) -> _Steps:
            column = rows[-1][-1].stop if rows[-1] else 0
            while column in row_spans and row_spans[column][0] > len(rows):
                column = row_spans[column][1]
            content = _TextBuffer()
            stop = column + min(max(_parse_int_attribute(cell, "colspan"), 1), 1000)
            yield self.fill(content, cell.children, cell_context)
            align = style.get("text-align") or cell.attributes.get("align", "").lower()
            rows[-1].append(_Cell(column, stop, content.lines(), align))
            row_spans[column] = (
                len(rows) + _parse_int_attribute(cell, "rowspan"),
                stop,
            )

        yield self._parts(buffer, children, context, {"tr"}, add_row)
        buffer.separate(1)
        buffer.write_lines(_align_table_rows(rows))


def render(html: str | None) -> str | None:
    """Return the visible text of an HTML page."""
    if html is None:
        return None
    (root, stylesheets), buffer = parse(html), _TextBuffer()
    _run_render_steps(
        _Renderer(stylesheets).fill(buffer, root.children, _RenderContext())
    )
    lines = buffer.lines()
    return "\n".join(_group_lines(lines, single=_count_lines(lines))).strip("\n")


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's visible text, including menus and footers.

    Paragraphs are separated by blank lines, list items get indented markers, preformatted text
    keeps its whitespace, and table cells are aligned in columns. The output excludes the head,
    scripts, templates, closed dialogs and details, and anything hidden by the ``hidden`` attribute,
    an inline style or a tag, class or id selector. Nesting depth is unlimited. Each page is
    rendered within its input partition, so there is no shuffle.

    Null markup returns null; empty or fully hidden markup returns an empty string. Malformed or
    truncated markup is repaired, and invalid UTF-8 is replaced with U+FFFD. No id column is
    required, and duplicate rows are preserved.
    """
    return pages.withColumn(
        "text", apply_row_udf(render, "string", F.make_valid_utf8(html))
    )
