"""Resolve element visibility and display type from browser defaults, stylesheets and inline styles.

Declarations cascade by importance, specificity and source order. To avoid dropping visible text, a rule that may not
apply, because of its selector or a media query, can show an element but never hide one.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from brandweave.llm.html_selectors import matches, parse_selector
from brandweave.llm.html_tree import STRUCTURAL_TAGS, Element

# Elements whose content browsers do not render. Scripts are not executed here, so `noscript` is rendered.
UNRENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes rp script style template title video".split()
)
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
HIDDEN_VALUES = frozenset(["none", "hidden", "collapse"])
INLINE_SPECIFICITY = (math.inf,)

COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*+:\s*+([a-z-]++)[^;!]*+(!\s*+important)?"
)
RULE_PART_PATTERN = re.compile(r"([^{}]*+)([{}]|\Z)")
ARGUMENTS_PATTERN = re.compile(r"\([^()]*+\)")
# Preludes of at-rules that apply on every screen, and of those that may apply on some screens.
UNCONDITIONAL_AT_RULE_PATTERN = re.compile(
    r"@layer\b.*|@media\s++(?:only\s++)?(?:all|screen)", re.DOTALL
)
CONDITIONAL_AT_RULE_PATTERN = re.compile(
    r"@(?:supports|container|media(?!\s++(?:only\s++)?(?:print|speech)\b[^,]*+\Z))"
)


class Declaration(NamedTuple):
    """A CSS declaration, ordered by cascade precedence. The greatest declaration for a property takes effect."""

    important: bool
    specificity: tuple
    order: tuple[int, int]
    name: str
    value: str


class StyleResolver:
    def __init__(self, root: Element, stylesheets: list[str]):
        rules = {}
        for rule_index, (selectors, body, always_applies) in enumerate(
            rule for stylesheet in stylesheets for rule in _parse_rules(stylesheet)
        ):
            for selector in filter(
                None,
                map(parse_selector, ARGUMENTS_PATTERN.sub("", selectors).split(",")),
            ):
                declarations = _parse_declarations(
                    body, selector.specificity, rule_index
                )
                may_hide = always_applies and selector.certain
                rules[selector.step] = [
                    item
                    for item in declarations
                    if may_hide or item.value not in HIDDEN_VALUES
                ]
        self.declared: dict[Element, list[Declaration]] = defaultdict(list)
        for element, steps in matches(root, rules) if rules else ():
            for step in steps & rules.keys():
                self.declared[element] += rules[step]

    def of(self, element: Element) -> dict[str, str]:
        """Return the element's style properties, excluding inherited ones. Always includes `display`."""
        tag, attributes = element.tag, element.attributes
        if tag in UNRENDERED_TAGS:
            return {"display": "none"}
        style = {
            "display": (
                "block" if tag in STRUCTURAL_TAGS or tag == "option" else "inline"
            )
        }
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes:
            style["display"] = "none"
        if tag in PREFORMATTED_TAGS:
            style["white-space"] = "pre"
        if "align" in attributes:
            style["text-align"] = attributes["align"].lower()
        declarations = self.declared.get(element, [])
        if "style" in attributes:
            declarations = declarations + _parse_declarations(
                attributes["style"], INLINE_SPECIFICITY, 0
            )
        for declaration in sorted(declarations):
            style[declaration.name] = declaration.value
        return style


def _parse_declarations(
    body: str, specificity: tuple, rule_index: int
) -> list[Declaration]:
    return [
        Declaration(bool(important), specificity, (rule_index, position), name, value)
        for position, (name, value, important) in enumerate(
            DECLARATION_PATTERN.findall(body.lower())
        )
    ]


def _parse_rules(stylesheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield `(selectors, body, always_applies)` for each rule that may set a supported property on screen media."""
    blocks = [("", True, True)]
    for text, brace in RULE_PART_PATTERN.findall(COMMENT_PATTERN.sub("", stylesheet)):
        prelude, may_apply, always_applies = blocks[-1]
        if brace == "{":
            is_unconditional = len(blocks) == 1 or bool(
                UNCONDITIONAL_AT_RULE_PATTERN.fullmatch(prelude)
            )
            may_match_screen = is_unconditional or bool(
                CONDITIONAL_AT_RULE_PATTERN.match(prelude)
            )
            blocks.append(
                (
                    text.rpartition(";")[2].strip(),
                    may_apply and may_match_screen,
                    always_applies and is_unconditional,
                )
            )
        elif len(blocks) > 1:
            blocks.pop()
            if may_apply and DECLARATION_PATTERN.search(text.lower()):
                yield prelude, text, always_applies
