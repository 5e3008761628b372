"""Extract all visible text from web pages with text-browser layout: block spacing, list markers and aligned tables."""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from brandweave.llm.html_layout import Cell, TextFlow, render_table_lines
from brandweave.llm.html_styles import PREFORMATTED_TAGS, StyleResolver
from brandweave.llm.html_tree import (
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)

SPACED_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | PREFORMATTED_TAGS
    | frozenset("blockquote dl figure hr p table".split())
)
INDENTED = frozenset(["blockquote", "dd"])
INDENT = 2
INHERITED_PROPERTIES = ("visibility", "white-space")
BULLET = "- "
ROW_GROUP_ORDER = {"thead": 0, "tbody": 1, "tfoot": 2}
# Tables nested deeper than this are treated as layout tables; their cells render as consecutive blocks.
MAX_TABLE_NESTING = 6
MAX_SPAN = 1000


def extract_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the `text` extracted from `html` for each input row, including duplicates.

    No boilerplate is removed, so menus and footers are kept. Null or empty HTML produces an empty string, malformed
    markup is repaired as in a browser, and null ids and URLs pass through. No data is shuffled.
    """
    return pages.select("page_id", "url", visible_text(col("html")).alias("text"))


def visible_text(html: Column) -> Column:
    @arrow_udf("string")
    def render_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            (render(page.as_py() or "") for page in pages), pa.string(), size=len(pages)
        )

    return render_batch(html)


def render(html: str) -> str:
    """Render one page as plain text, using an explicit stack of generators to avoid recursion.

    The body element is always rendered, since pages hide it only until a script has run.
    """
    root, stylesheets = parse(html.removeprefix("\ufeff"))
    context, (body,) = (
        _RenderContext(TextFlow(), StyleResolver(root, stylesheets)),
        root.children,
    )
    stack = [_render_content(body, body.children, context)]
    while stack:
        if (child_generator := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child_generator)
    return context.flow.text()


@dataclass
class _ListNumbering:
    kind: str
    next: int
    step: int

    def marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self.next)
        self.next = number + self.step
        letters = {"a": string.ascii_lowercase, "A": string.ascii_uppercase}.get(
            self.kind, ""
        )
        return (
            BULLET
            if self.kind == BULLET
            else f"{letters[number - 1] if 0 < number <= len(letters) else number}. "
        )


@dataclass(frozen=True)
class _RenderContext:
    """The output buffer and inherited state used to render an element."""

    flow: TextFlow
    styles: StyleResolver
    visibility: str = "visible"
    white_space: str = "normal"
    numbering: _ListNumbering | None = None
    tables: int = 0


def _render_content(
    parent: Element, nodes: list[Element | str], context: _RenderContext
) -> Iterator:
    is_collapsed = parent.tag == "details" and "open" not in parent.attributes
    for index, node in enumerate(nodes):
        if isinstance(node, str):
            if not is_collapsed:
                _write_text(
                    (
                        node.removeprefix("\n")
                        if index == 0 and parent.tag in PREFORMATTED_TAGS
                        else node
                    ),
                    context,
                )
        elif (style := context.styles.of(node))["display"] != "none" and (
            not is_collapsed or node.tag == "summary"
        ):
            if node.tag == "br":
                context.flow.break_line()
            elif (
                style["display"].startswith(("inline", "contents"))
                and node.tag != "table"
            ):
                yield _render_content(
                    node, node.children, _inherit_style(context, style)
                )
            else:
                yield _render_block(node, _inherit_style(context, style))


def _write_text(text: str, context: _RenderContext) -> None:
    flow = context.flow
    if context.visibility in ("hidden", "collapse"):
        flow.write(" ")
    elif context.white_space.startswith(("pre", "break")):
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                flow.break_line()
            (flow.write if context.white_space == "pre-line" else flow.put)(line)
    else:
        flow.write(text)


def _render_block(element: Element, context: _RenderContext) -> Iterator:
    flow, tag = context.flow, element.tag
    gap = int(tag in SPACED_TAGS and not (tag in LIST_TAGS and context.numbering))
    marker = (
        ""
        if tag != "li"
        else context.numbering.marker(element) if context.numbering else BULLET
    )
    indent = (
        INDENT
        if tag in INDENTED or tag in LIST_TAGS and context.numbering and not flow.indent
        else len(marker)
    )
    if tag in LIST_TAGS:
        context = replace(context, numbering=_build_list_numbering(element))
    flow.separate(gap)
    flow.indent, flow.marker = flow.indent + indent, flow.marker + marker
    if tag == "table" and context.tables < MAX_TABLE_NESTING:
        yield _render_table(element, context)
    else:
        yield _render_content(element, element.children, context)
    flow.separate(gap)
    flow.indent, flow.marker = flow.indent - indent, flow.marker.removesuffix(marker)


def _render_table(table: Element, context: _RenderContext) -> Iterator:
    def is_row_group(node: Element | str) -> bool:
        return isinstance(node, Element) and node.tag in ROW_GROUP_TAGS

    yield _render_content(
        table, [node for node in table.children if not is_row_group(node)], context
    )
    rows = []
    row_groups = sorted(
        filter(is_row_group, table.children),
        key=lambda group: ROW_GROUP_ORDER[group.tag],
    )
    for group, _, group_context in _iter_displayed_elements(row_groups, context):
        for row, _, row_context in _iter_displayed_elements(
            group.children, group_context
        ):
            rows.append([])
            for cell, style, cell_context in _iter_displayed_elements(
                row.children, row_context
            ):
                content_context = replace(
                    cell_context,
                    flow=TextFlow(),
                    numbering=None,
                    tables=context.tables + 1,
                )
                yield _render_content(cell, cell.children, content_context)
                spans = (
                    min(max(_get_int_attribute(cell, name, 1), 1), MAX_SPAN)
                    for name in ("colspan", "rowspan")
                )
                text = content_context.flow.text()
                rows[-1].append(
                    Cell(
                        text.split("\n") if text else [],
                        *spans,
                        style.get("text-align", "left"),
                    )
                )
    context.flow.separate(0)
    for line in render_table_lines(rows):
        context.flow.put(line)
        context.flow.break_line()


def _iter_displayed_elements(
    elements: list[Element], context: _RenderContext
) -> Iterator[tuple[Element, dict[str, str], _RenderContext]]:
    for element in elements:
        if (style := context.styles.of(element))["display"] != "none":
            yield element, style, _inherit_style(context, style)


def _inherit_style(context: _RenderContext, style: dict[str, str]) -> _RenderContext:
    overrides = {
        name.replace("-", "_"): value
        for name, value in style.items()
        if name in INHERITED_PROPERTIES and value != "inherit"
    }
    return replace(context, **overrides) if overrides else context


def _build_list_numbering(element: Element) -> _ListNumbering:
    kind = element.attributes.get("type", "1") if element.tag == "ol" else BULLET
    if "reversed" not in element.attributes:
        return _ListNumbering(kind, _get_int_attribute(element, "start", 1), 1)
    item_count = sum(
        isinstance(node, Element) and node.tag == "li" for node in element.children
    )
    return _ListNumbering(kind, _get_int_attribute(element, "start", item_count), -1)


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r" *(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default
