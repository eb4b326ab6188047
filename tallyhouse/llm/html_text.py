"""Extract the visible text of web pages, formatted as in a text-based browser."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import DataFrame

from tallyhouse.functions.csv_fields import BYTE_ORDER_MARK
from tallyhouse.llm.blocks import apply_block_udf
from tallyhouse.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    parse,
)

# Block elements that browsers render with a margin, and elements that preserve whitespace.
_PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
# CSS `display` and `white-space` values that make any element a block or preserve its whitespace.
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)
_PRESERVE_WHITESPACE_VALUES = frozenset({"break-spaces", "pre", "pre-wrap"})
# Roman numerals and their values.
_ROMAN_NUMERALS = "m cm d cd c xc l xl x ix v iv i".split()
_ROMAN_NUMERAL_VALUES = (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1)

_COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_LINE_END_PATTERN = re.compile(r"\r\n?")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")
_CELL_SEPARATOR = " | "
# Limits on table alignment. Cells beyond these limits are written without padding.
_MAX_ALIGNED_COLUMNS = 64
_MAX_ALIGNED_WIDTH = 60


def with_visible_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's `title` (null if missing) and visible `text`.

    Excludes scripts, styles, comments, templates, collapsed details and content hidden by an
    attribute, an inline style or an embedded style sheet. Block elements start a new line,
    paragraphs and headings are separated by a blank line, list items get bullets, numbers or
    letters, and table cells are aligned in columns. Malformed markup is parsed as in a browser.
    A null or empty page yields empty text. Does not shuffle.
    """

    def render_block(block: list[bytes]) -> Iterator[tuple]:
        return zip(*(render(page.decode(errors="replace")) for page in block))

    return pages.withColumns(
        apply_block_udf(html_col, render_block, "title string, text string")
    )


def render(html: str) -> tuple[str | None, str]:
    """Return a page's title and visible text."""
    title, body = parse(
        _LINE_END_PATTERN.sub("\n", html.removeprefix(BYTE_ORDER_MARK)).replace(
            "\0", ""
        )
    )
    return title, _render_element(body)


def _render_element(element: Element) -> str:
    builder = _TextBuilder()
    builder.add_children(element, preformatted=False)
    return "".join(builder.parts).replace("\xa0", " ").rstrip()


@dataclass
class _Numbering:
    """Counter state for an ordered list: next number, step and `type` (1, a, A, i or I)."""

    number: int
    step: int
    kind: str

    @classmethod
    def of(cls, element: Element) -> "_Numbering":
        start, step = 1, 1
        if "reversed" in element.attributes:
            tags = [
                child.tag for child in element.children if isinstance(child, Element)
            ]
            start, step = tags.count("li"), -1
        return cls(
            _get_int_attribute(element, "start", start),
            step,
            element.attributes.get("type", "1"),
        )

    def label(self, item: Element) -> str:
        """Return the next item's label, using digits if out of range for letters or Roman numerals."""
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        label = str(number)
        if self.kind in ("a", "A") and number > 0:
            label = _to_letters(number)
        elif self.kind in ("i", "I") and 0 < number < 4000:
            label = _to_roman_numerals(number)
        return label.upper() if self.kind.isupper() else label


class _TextBuilder:
    """Accumulates rendered text. Line breaks and spaces are deferred until more text is written."""

    def __init__(self):
        self.parts = []
        self._breaks = 0
        self._space = False
        self._indent = ""
        self._markers = ""
        self._lists: list[_Numbering | None] = []

    def add_children(self, parent: Element, preformatted: bool) -> None:
        for index, child in enumerate(parent.children):
            if isinstance(child, Element):
                self._add_element(child, _preserves_whitespace(child, preformatted))
            elif not preformatted:
                self._add_words(child)
            else:
                is_block_start = index == 0 and parent.tag in _PREFORMATTED_TAGS
                self._add_lines(child.removeprefix("\n") if is_block_start else child)

    def _add_element(self, element: Element, preformatted: bool) -> None:
        tag, indent = element.tag, self._indent
        is_sublist = tag in LIST_TAGS and bool(self._lists)
        needs_line_break = (
            tag in _LINE_BREAK_TAGS or element.style.get("display") in _BLOCK_DISPLAYS
        )
        n_breaks = (
            2 if tag in _PARAGRAPH_TAGS and not is_sublist else int(needs_line_break)
        )
        self._owe(n_breaks)
        if tag == "br":
            self._breaks += 1
        elif tag == "table":
            self._add_table(element)
        elif tag in LIST_TAGS:
            self._lists.append(_Numbering.of(element) if tag == "ol" else None)
            self.add_children(element, preformatted)
            self._lists.pop()
        else:
            if tag == "li":
                self._start_item(element)
            elif tag in _INDENTED_TAGS:
                self._indent += "  "
            self.add_children(element, preformatted)
        self._indent, self._markers = indent, self._markers[: len(indent)]
        self._owe(n_breaks)

    def _start_item(self, item: Element) -> None:
        numbering = self._lists[-1] if self._lists else None
        marker = f"{numbering.label(item)}. " if numbering else "- "
        self._markers = self._markers.ljust(len(self._indent)) + marker
        self._indent += " " * len(marker)

    def _add_table(self, table: Element) -> None:
        """Render captions and other content outside cells, then the rows.

        A table with a multi-paragraph cell is treated as a layout table and is not aligned.
        """
        rows = []
        self.add_children(_extract_cells(table, rows), preformatted=False)
        rows = [[(cell, _render_element(cell)) for cell in row] for row in rows]
        cell_texts = [text for row in rows for _, text in row]
        is_layout_table = any("\n\n" in text for text in cell_texts)
        for text in cell_texts if is_layout_table else _align_table_rows(rows):
            self._owe(2 if is_layout_table else 1)
            self._add_lines(text)

    def _add_words(self, text: str) -> None:
        text = _COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        self._write(text.strip(" "))
        self._space |= text.endswith(" ")

    def _add_lines(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self._breaks += index > 0
            self._write(line)

    def _owe(self, n_breaks: int) -> None:
        self._breaks = max(self._breaks, n_breaks)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self.parts:
            newlines = "\n" * self._breaks if self.parts else ""
            self.parts.append(newlines + self._markers.ljust(len(self._indent)))
        elif self._space:
            self.parts.append(" ")
        self.parts.append(text)
        self._breaks, self._space, self._markers = 0, False, ""


def _preserves_whitespace(element: Element, inherited: bool) -> bool:
    if "white-space" in element.style:
        return element.style["white-space"] in _PRESERVE_WHITESPACE_VALUES
    return inherited or element.tag in _PREFORMATTED_TAGS


def _to_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, len(ascii_lowercase))
    return (_to_letters(quotient) if quotient else "") + ascii_lowercase[remainder]


def _to_roman_numerals(number: int) -> str:
    result = ""
    for numeral, value in zip(_ROMAN_NUMERALS, _ROMAN_NUMERAL_VALUES):
        count, number = divmod(number, value)
        result += numeral * count
    return result


def _extract_cells(element: Element, rows: list[list[Element]]) -> Element:
    """Append a table element's cells to `rows` and return a copy of the element without them."""
    if element.tag == "tr":
        rows.append([])
    remaining_children = []
    for child in element.children:
        if isinstance(child, str) or child.tag == "table":
            remaining_children.append(child)
        elif child.tag in CELL_TAGS and rows:
            rows[-1].append(child)
        else:
            remaining_children.append(_extract_cells(child, rows))
    return element._replace(children=remaining_children)


def _align_table_rows(rows: list[list[tuple[Element, str]]]) -> Iterator[str]:
    """Yield the lines of a table, with cells padded to align the columns."""
    grid = list(_lay_out_table_lines(rows))
    widths = defaultdict(int)
    for line in grid:
        for column, text in line.items():
            widths[column] = max(
                widths[column], min(_display_width(text), _MAX_ALIGNED_WIDTH)
            )
    columns = sorted(widths)
    for line in grid:
        *leading_columns, last_column = columns[: columns.index(max(line)) + 1]
        padded = [
            _pad_to_width(line.get(column, ""), widths[column])
            for column in leading_columns
        ]
        yield _CELL_SEPARATOR.join([*padded, line[last_column]])


def _lay_out_table_lines(
    rows: list[list[tuple[Element, str]]],
) -> Iterator[dict[int, str]]:
    """Yield a column-to-text mapping for each table line, accounting for rowspan and colspan."""
    next_free_row = [0] * _MAX_ALIGNED_COLUMNS
    for row_index, row in enumerate(rows):
        lines, column = defaultdict(lambda: defaultdict(list)), 0
        for cell, text in row:
            while column < _MAX_ALIGNED_COLUMNS and next_free_row[column] > row_index:
                column += 1
            for line_index, line in enumerate(text.split("\n") if text else []):
                lines[line_index][column].append(line)
            end = min(
                column + max(_get_int_attribute(cell, "colspan", 1), 1),
                _MAX_ALIGNED_COLUMNS,
            )
            next_free_row[column:end] = [
                row_index + _get_int_attribute(cell, "rowspan", 1)
            ] * (end - column)
            column = end
        for line in lines.values():
            yield {
                column: _CELL_SEPARATOR.join(texts) for column, texts in line.items()
            }


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _pad_to_width(text: str, width: int) -> str:
    return text + " " * (width - _display_width(text))


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )
