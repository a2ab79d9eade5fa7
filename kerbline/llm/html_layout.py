"""Render an HTML element tree as lines of plain text."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

from kerbline.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Document,
    Element,
    tag_set,
)

# Tags that are hidden, block-level or preformatted in the HTML standard's default style sheet.
_HIDDEN_TAGS = tag_set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video"""
)
_LIST_TAGS = tag_set("dir menu ol ul")
_PARAGRAPH_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | tag_set("caption option textarea tr")
_INDENTED_TAGS = tag_set("blockquote dd")
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")

# Wider cells overflow instead of padding all other rows. Columns past the limit are not aligned.
_MAX_COLUMN_WIDTH = 60
_MAX_ALIGNED_COLUMNS = 64
_GUTTER = 2

_SPACES = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_DECLARATION = re.compile(r"(?<![\w-])(display|visibility|white-space)\s*:\s*([\w-]+)")
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)

Style = dict[str, str]


class _LineBuffer:
    """A buffer of output lines. Adjacent breaks collapse to the largest, like CSS margins."""

    def __init__(self) -> None:
        self._lines: list[list[str]] = []
        self._breaks, self._space = 0, False

    def separate(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def new_line(self) -> None:
        self._breaks += 1

    def flow(self, text: str) -> None:
        """Append text, collapsing whitespace."""
        if "  " in text or not text.isprintable():
            text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        self.put(text.strip(" "))
        self._space |= text.endswith(" ")

    def put(self, *lines: str) -> None:
        """Append lines verbatim, starting at the current position."""
        for index, text in enumerate(lines):
            self._breaks += index > 0
            if not text:
                continue
            if self._breaks or not self._lines:
                self._lines.extend(
                    [] for _ in range(self._breaks if self._lines else 1)
                )
            elif self._space:
                self._lines[-1].append(" ")
            self._lines[-1].append(text)
            self._breaks, self._space = 0, False

    def finished(self) -> list[str]:
        return ["".join(line) for line in self._lines]


class Layout:
    """Renders a document, applying CSS rules whose selector is a single tag, class or ID."""

    def __init__(self, document: Document) -> None:
        self._body = document.body
        self._rules: dict[str, Style] = defaultdict(dict)
        for style_sheet in document.style_sheets:
            for selector, declarations in _parse_top_level_rules(style_sheet):
                self._rules[selector] |= declarations
        # The next item number for each open list, or None for unordered lists.
        self._numbers: list[int | None] = []

    def text(self) -> str:
        return "\n".join(self._box(self._body, {}))

    def _shown(
        self, parent: Element, style: Style
    ) -> Iterator[tuple[Element | str, Style]]:
        """Yield each displayed child with its computed style."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if not is_collapsed and style.get("visibility") not in (
                    "hidden",
                    "collapse",
                ):
                    yield child, style
            elif child.tag not in _HIDDEN_TAGS and (
                child.tag == "summary" or not is_collapsed
            ):
                child_style = self._style(child, style)
                if child_style["display"] != "none":
                    yield child, child_style

    def _style(self, element: Element, parent_style: Style) -> Style:
        tag, attributes = element.tag, element.attributes
        style = parent_style | {
            "display": "block" if tag in _LINE_BREAK_TAGS else "inline"
        }
        if tag in _PREFORMATTED_TAGS:
            style["white-space"] = "pre"
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style["display"] = "none"
        if self._rules:
            class_selectors = [
                f".{name}" for name in attributes.get("class", "").split()
            ]
            for selector in ["", *class_selectors, f"#{attributes.get('id', '')}"]:
                style |= self._rules.get(selector, {}) | self._rules.get(
                    tag + selector, {}
                )
        if "style" in attributes:
            style.update(_DECLARATION.findall(attributes["style"].lower()))
        return style

    def _box(self, element: Element, style: Style) -> list[str]:
        """Render an element's content into a new buffer and return its lines."""
        buffer = _LineBuffer()
        for styled_child in self._shown(element, style):
            self._place(*styled_child, buffer)
        return buffer.finished()

    def _place(self, node: Element | str, style: Style, buffer: _LineBuffer) -> None:
        if isinstance(node, str):
            if style.get("white-space", "").startswith(("pre", "break-spaces")):
                buffer.put(*node.split("\n"))
            else:
                buffer.flow(node)
            return
        tag = node.tag
        is_paragraph = tag in _PARAGRAPH_TAGS and not (
            tag in _LIST_TAGS and self._numbers
        )
        num_breaks = (
            0
            if style["display"].startswith(("inline", "contents"))
            else 1 + is_paragraph
        )
        buffer.separate(num_breaks)
        if tag == "br":
            buffer.new_line()
        elif tag == "table":
            self._place_table(node, style, buffer)
        elif num_breaks and (tag == "li" or tag in _INDENTED_TAGS):
            marker = self._marker(node) if tag == "li" else "  "
            buffer.put(*_apply_hanging_indent(marker, self._box(node, style)))
        else:
            if tag in _LIST_TAGS:
                self._numbers.append(
                    _get_int_attribute(node, "start", 1) if tag == "ol" else None
                )
            for styled_child in self._shown(node, style):
                self._place(*styled_child, buffer)
            if tag in _LIST_TAGS:
                self._numbers.pop()
        buffer.separate(num_breaks)

    def _marker(self, item: Element) -> str:
        if not self._numbers or self._numbers[-1] is None:
            return "- "
        number = _get_int_attribute(item, "value", self._numbers[-1])
        self._numbers[-1] = number + 1
        return f"{number}. "

    def _place_table(self, table: Element, style: Style, buffer: _LineBuffer) -> None:
        """Render a table, placing captions and any content outside its cells above it."""
        rows: list[list[tuple[Element, list[str]]]] = [[]]

        def collect_cells(parent: Element, parent_style: Style) -> None:
            for child, child_style in self._shown(parent, parent_style):
                tag = "" if isinstance(child, str) else child.tag
                if tag in CELL_TAGS:
                    rows[-1].append((child, self._box(child, child_style)))
                elif tag in ROW_GROUP_TAGS or tag in ("tr", "form"):
                    rows.extend([[]] if tag == "tr" else [])
                    collect_cells(child, child_style)
                else:
                    self._place(child, child_style, buffer)

        collect_cells(table, style)
        buffer.separate(1)
        buffer.put(*_render_aligned_rows(_build_table_grid(rows)))


def _parse_top_level_rules(style_sheet: str) -> Iterator[tuple[str, Style]]:
    """Yield each selector with its layout declarations, skipping conditional rules in at-rules."""
    depth, selectors = 0, ""
    parts = re.split("([{}])", _CSS_COMMENT.sub("", style_sheet))
    for preceding_text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            depth, selectors = depth + 1, preceding_text.rpartition(";")[2]
            continue
        if depth == 1 and (
            declarations := dict(_DECLARATION.findall(preceding_text.lower()))
        ):
            yield from (
                (selector.strip(), declarations)
                for selector in selectors.split(",")
                if selector.strip()
            )
        depth, selectors = max(depth - 1, 0), ""


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    prefixes = [marker, *[" " * len(marker)] * len(lines)]
    return [line and prefix + line for prefix, line in zip(prefixes, lines)]


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _build_table_grid(
    rows: list[list[tuple[Element, list[str]]]],
) -> list[list[tuple[int, int, list[str]]]]:
    """Assign each cell a half-open column range, skipping columns occupied by earlier rowspans."""
    rowspan_ends = [0] * _MAX_ALIGNED_COLUMNS
    grid = []
    for row_index, row in enumerate(rows):
        column = 0
        grid.append([])
        for cell, content in row:
            while column < _MAX_ALIGNED_COLUMNS and rowspan_ends[column] > row_index:
                column += 1
            end = min(
                column + max(_get_int_attribute(cell, "colspan", 1), 1),
                _MAX_ALIGNED_COLUMNS,
            )
            rowspan_ends[column:end] = [
                row_index + _get_int_attribute(cell, "rowspan", 1)
            ] * (end - column)
            grid[-1].append((column, end, content))
            column = end
    return grid


def _render_aligned_rows(grid: list[list[tuple[int, int, list[str]]]]) -> Iterator[str]:
    offsets = [0] * (_MAX_ALIGNED_COLUMNS + 1)
    width_constraints = {
        (
            end,
            column,
            min(max(map(_display_width, content)), _MAX_COLUMN_WIDTH) + _GUTTER,
        )
        for row in grid
        for column, end, content in row
        if content
    }
    for end, column, width in sorted(width_constraints):
        offsets[end:] = [max(offsets[end], offsets[column] + width)] * (
            len(offsets) - end
        )
    for row in grid:
        line_parts, line_widths = defaultdict(list), defaultdict(int)
        for column, _, content in row:
            for index, text in enumerate(content):
                padding = max(
                    offsets[column] - line_widths[index],
                    _GUTTER if line_widths[index] else 0,
                )
                line_parts[index].append(" " * padding + text)
                line_widths[index] += padding + _display_width(text)
        yield from ("".join(line).rstrip(" ") for line in line_parts.values())


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("W", "F")) for char in base_chars
    )
