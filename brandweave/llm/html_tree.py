"""Lenient HTML parser that builds an element tree despite missing, unmatched or misnested tags.

Tags implied by the HTML standard are inserted. Parsing takes linear time and uses no recursion, so there is no limit
on page size or nesting depth.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

MARKUP_PATTERN = re.compile(
    r"""<(?:(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{32,};?")

# Element categories of the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
ESCAPABLE_TEXT_TAGS = frozenset(["textarea", "title"])
RAW_TEXT_TAGS = ESCAPABLE_TEXT_TAGS | frozenset(
    "iframe noembed noframes script style xmp".split()
)
FOREIGN_TAGS = frozenset(["math", "svg"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(["td", "th"])
ROW_GROUP_TAGS = frozenset(["thead", "tbody", "tfoot"])
TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption"}
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer".split(),
    "form header hgroup hr legend li listing main nav p pre search section summary table xmp".split(),
)
STRUCTURAL_TAGS = BLOCK_TAGS | TABLE_PART_TAGS

# `head` needs no tree node: the elements it normally contains are invisible wherever they appear.
SKIPPED_TAGS = frozenset(["head", "colgroup"])
# Scope boundaries: the search for an open element to close stops at these tags.
SCOPE_TAGS = frozenset("button caption object table td template th".split())
# Maps a start tag to the tags it implicitly closes and the scope boundaries that stop the search.
IMPLIED_END_TAGS = {
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "dd": ({"dd", "dt"}, SCOPE_TAGS | {"dl"}),
    "dt": ({"dd", "dt"}, SCOPE_TAGS | {"dl"}),
    "option": ({"option"}, SCOPE_TAGS),
    "optgroup": ({"optgroup"}, SCOPE_TAGS),
    "rp": ({"rp", "rt"}, SCOPE_TAGS),
    "rt": ({"rp", "rt"}, SCOPE_TAGS),
}
# Valid parents for each table part. The last one is inserted implicitly if none is open.
TABLE_PARENTS = {
    **dict.fromkeys(CELL_TAGS, ("tr",)),
    "tr": ("thead", "tfoot", "tbody"),
    **dict.fromkeys([*ROW_GROUP_TAGS, "caption"], ("table",)),
}


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    ended: bool = False


def parse(html: str) -> tuple[Element, list[str]]:
    """Parse a page and return its root element, whose only child is the body, and the text of its stylesheets."""
    builder = _TreeBuilder()
    stylesheets = []
    position = 0
    top_level_elements = {
        "html": Element("html", children=[builder.stack[0]]),
        "body": builder.stack[0],
    }
    html = OVERLONG_REFERENCE_PATTERN.sub(
        "\ufffd", html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    )
    while match := MARKUP_PATTERN.search(html, position):
        builder.text(unescape(html[position : match.start()]))
        position = match.end()
        tag = (match["name"] or "").lower()
        if not tag or tag in SKIPPED_TAGS:
            continue
        if match["end"]:
            builder.end(tag)
            continue
        attributes = _parse_attributes(match["attributes"])
        if tag in top_level_elements:
            for name, value in attributes.items():
                top_level_elements[tag].attributes.setdefault(name, value)
            continue
        builder.start(tag, attributes)
        if (
            match["attributes"].endswith("/")
            and tag not in VOID_TAGS
            and builder.depth_of(FOREIGN_TAGS)
        ):
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS:
            content_end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(html, position)
                .start()
            )
            content = html[position:content_end]
            position = content_end
            builder.text(unescape(content) if tag in ESCAPABLE_TEXT_TAGS else content)
            if tag == "style":
                stylesheets.append(
                    f"@media {attributes.get('media', '').lower().strip() or 'all'} {{{content}}}"
                )
    builder.text(unescape(html[position:]))
    return top_level_elements["html"], stylesheets


class _TreeBuilder:
    """Maintains the stack of open elements, indexing their depths by tag to avoid scanning the stack."""

    def __init__(self) -> None:
        self.stack = [Element("body")]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.structure_depths = [0]

    def text(self, text: str) -> None:
        if text and not (self.stack[-1].tag in TABLE_CONTAINER_TAGS and text.isspace()):
            self._attach(text)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in TABLE_PART_TAGS:
            if not self.depths["table"]:
                return
            if self.depth_of(TABLE_PARENTS[tag]) < self.depths["table"][-1]:
                self.start(TABLE_PARENTS[tag][-1], {})
            self._pop_to(self.depth_of(TABLE_PARENTS[tag]) + 1)
        elif tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        elif (
            tag == "a" or tag == "table" and self.stack[-1].tag in TABLE_CONTAINER_TAGS
        ):
            self.end(tag)
        if tag in BLOCK_TAGS:
            self._close(["p"], SCOPE_TAGS)
            if tag in HEADING_TAGS and self.stack[-1].tag in HEADING_TAGS:
                self._pop_to(len(self.stack) - 1)
        element = Element(tag, attributes)
        self._attach(element)
        if tag not in VOID_TAGS:
            self.depths[tag].append(len(self.stack))
            if tag in STRUCTURAL_TAGS:
                self.structure_depths.append(len(self.stack))
            self.stack.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._close([tag], ["table"])
        elif tag in BLOCK_TAGS:
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else [tag], SCOPE_TAGS
                )
                and tag == "p"
            ):
                self._attach(Element(tag))
        elif depth := self.depth_of([tag]):
            if tag in SCOPE_TAGS or depth > self.structure_depths[-1]:
                self._pop_to(depth)
            else:
                # Defer an inline end tag until the blocks opened inside the element have closed.
                self.stack[depth].ended = True

    def depth_of(self, tags) -> int:
        """Return the depth of the innermost open element matching one of `tags`, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self.depths.get(tag))], default=0
        )

    def _close(self, tags, scope_tags) -> bool:
        depth = self.depth_of(tags)
        if in_scope := depth > 0 and (
            depth == len(self.stack) - 1 or depth >= self.depth_of(scope_tags)
        ):
            self._pop_to(depth)
        return in_scope

    def _pop_to(self, depth: int) -> None:
        while len(self.stack) > depth or self.stack[-1].ended:
            tag = self.stack.pop().tag
            self.depths[tag].pop()
            if tag in STRUCTURAL_TAGS:
                self.structure_depths.pop()

    def _attach(self, node: Element | str) -> None:
        """Append a child node. Content between rows or cells is attached to the table and rendered before its rows."""
        parent = self.stack[-1]
        if parent.tag in TABLE_CONTAINER_TAGS and (
            isinstance(node, str) or node.tag not in TABLE_PART_TAGS
        ):
            parent = self.stack[self.depths["table"][-1]]
        parent.children.append(node)


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate attribute."""
    return {
        name.lower(): unescape("".join(values))
        for name, *values in reversed(ATTRIBUTE_PATTERN.findall(source))
    }
