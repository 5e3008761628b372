"""Laying out plain text: flowing lines with gaps and indents, and tables with aligned cells."""

import re
import unicodedata
from collections import defaultdict
from dataclasses import dataclass

COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
CELL_GAP = 2

# Cap padding, which could otherwise grow quadratically with page size. Wider text overflows and is never truncated.
MAX_INDENT = 40
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 400


class TextFlow:
    """Collects text into lines. White space collapses, and gaps between blocks merge like margins."""

    def __init__(self) -> None:
        self.indent = 0
        self.marker = ""
        self._lines: list[str] = []
        self._line: list[str] = []
        self._gap = 0
        self._space = False

    def write(self, text: str) -> None:
        text = COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text)
        self._space = self._space or text.startswith(" ")
        if stripped := text.strip(" "):
            self.put(stripped)
            self._space = text.endswith(" ")

    def put(self, text: str) -> None:
        """Append text verbatim. When starting a new line, place any pending list marker in its indent."""
        if not text:
            return
        if not self._line:
            if self._gap and self._lines and self._lines[-1]:
                self._lines.append("")
            self._line.append(self.marker.rjust(min(self.indent, MAX_INDENT)))
            self.marker, self._gap = "", 0
        elif self._space:
            self._line.append(" ")
        self._line.append(text)
        self._space = False

    def break_line(self) -> None:
        self._lines.append(
            "".join(self._line).replace("\xa0", " ").replace("\xad", "").rstrip(" ")
        )
        self._line = []

    def separate(self, gap: int) -> None:
        """End the current line, if any. A `gap` of 1 inserts a blank line before the next text."""
        if self._line:
            self.break_line()
        self._gap = max(self._gap, gap)

    def text(self) -> str:
        self.separate(0)
        return "\n".join(self._lines).strip("\n")


@dataclass
class Cell:
    lines: list[str]
    columns: int
    rows: int
    align: str
    first_column: int = 0


def render_table_lines(rows: list[list[Cell]]) -> list[str]:
    """Render a table as lines of text with aligned columns."""
    _assign_columns(rows)
    edges = _compute_column_edges([cell for row in rows for cell in row])
    lines = []
    for row in rows:
        line_parts, line_widths = defaultdict(list), defaultdict(int)
        for cell in row:
            left = edges[cell.first_column]
            right = edges[cell.first_column + cell.columns] - CELL_GAP
            for line_index, text in enumerate(cell.lines):
                width = display_width(text)
                free_width = max(right - left - width, 0)
                start = left + {"right": free_width, "center": free_width // 2}.get(
                    cell.align, 0
                )
                padding = max(
                    start - line_widths[line_index],
                    CELL_GAP if line_widths[line_index] else 0,
                )
                line_parts[line_index] += [" " * padding, text]
                line_widths[line_index] += padding + width
        lines += ["".join(parts) for parts in line_parts.values()]
    return lines


def display_width(text: str) -> int:
    """Return the monospace width, counting wide East Asian characters as two columns and combining marks as zero."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )


def _assign_columns(rows: list[list[Cell]]) -> None:
    """Set each cell's `first_column`, skipping columns occupied by rowspans from earlier rows."""
    active_spans: list[tuple[int, int, int]] = []
    for row_index, row in enumerate(rows):
        active_spans = [span for span in active_spans if span[2] > row_index]
        pending_spans = sorted(active_spans, reverse=True)
        column = 0
        for cell in row:
            while pending_spans and pending_spans[-1][0] <= column:
                column = max(column, pending_spans.pop()[1])
            cell.first_column, column = column, column + cell.columns
            active_spans.append((cell.first_column, column, row_index + cell.rows))


def _compute_column_edges(cells: list[Cell]) -> dict[int, int]:
    cells_by_end_column = defaultdict(list)
    for cell in cells:
        cells_by_end_column[cell.first_column + cell.columns].append(cell)
    edges, edge = {}, 0
    for column in sorted(
        {*cells_by_end_column, *(cell.first_column for cell in cells)}
    ):
        for cell in filter(lambda cell: cell.lines, cells_by_end_column[column]):
            width = min(max(map(display_width, cell.lines)), MAX_COLUMN_WIDTH)
            edge = max(edge, edges[cell.first_column] + width + CELL_GAP)
        edges[column] = min(edge, MAX_TABLE_WIDTH)
    return edges
