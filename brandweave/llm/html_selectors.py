"""CSS selector matching in a single traversal of a page's element tree.

Supports tags, classes, ids, attributes and the descendant and child combinators. Any other condition, such as a
pseudo-class or sibling combinator, is assumed to match and marks the selector as uncertain.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from brandweave.llm.html_tree import Element

SELECTOR_PART_PATTERN = re.compile(
    r"[.#]?(?:[\w-]|\\.)++|\*|::?[\w-]++|\[[^\[\]]*+\]|\s*+[>+~]\s*+|\s++"
)
ATTRIBUTE_SELECTOR_PATTERN = re.compile(r"""\[([\w-]++)(?:=["']?([^"'\]]*+)["']?)?\]""")
# Pseudo-elements, which never match a real element, and pseudo-classes that require user interaction.
NON_MATCHING_PSEUDO_SELECTORS = frozenset(
    ":active :after :before :first-letter :first-line :focus :focus-within :hover :target".split()
)


@dataclass(frozen=True, eq=False)
class Step:
    """Compound selector requiring all `features`. If set, `outer` must match an ancestor (the parent if `direct`)."""

    features: frozenset[str]
    outer: "Step | None"
    direct: bool


@dataclass(frozen=True)
class Selector:
    step: Step
    specificity: tuple[int, int, int]
    certain: bool


def parse_selector(text: str) -> Selector | None:
    """Parse a CSS selector. Return `None` if it is malformed or cannot match any element."""
    tokens = SELECTOR_PART_PATTERN.findall(text := text.strip())
    if not tokens or "".join(tokens) != text:
        return None
    features = set()
    outer = None
    direct = False
    certain = True
    type_counts = Counter()
    for token in map(str.strip, tokens):
        if token.startswith("::") or token.lower() in NON_MATCHING_PSEUDO_SELECTORS:
            return None
        if token in ("", ">"):
            features, outer, direct = (
                set(),
                Step(frozenset(features), outer, direct),
                token == ">",
            )
        elif token in ("+", "~"):
            features, certain = set(), False
        elif token != "*":
            type_counts[token[0] if token[0] in "#.[:" else "tag"] += 1
            if feature := _parse_selector_feature(token):
                features.add(feature)
            else:
                certain = False
    specificity = (
        type_counts["#"],
        type_counts["."] + type_counts["["] + type_counts[":"],
        type_counts["tag"],
    )
    return Selector(Step(frozenset(features), outer, direct), specificity, certain)


def matches(
    root: Element, steps: Iterable[Step]
) -> Iterator[tuple[Element, set[Step]]]:
    """Yield each element with the steps it matches. Counting ancestor matches avoids walking back up the tree."""
    steps_by_feature = defaultdict(list)
    for step in steps:
        while step:
            # Ids and classes sort before attributes and tags, and are the most selective.
            steps_by_feature[min(step.features, default="*")].append(step)
            step = step.outer
    ancestor_matches = Counter()
    stack = [(iter([root]), set())]
    while stack:
        siblings, parent_matches = stack[-1]
        if (node := next(siblings, None)) is None:
            ancestor_matches.subtract(stack.pop()[1])
        elif isinstance(node, Element):
            features = _get_element_features(node)
            matched_steps = {
                step
                for feature in features
                for step in steps_by_feature.get(feature, ())
                if step.features <= features
                and (
                    not step.outer
                    or (
                        step.outer in parent_matches
                        if step.direct
                        else ancestor_matches[step.outer]
                    )
                )
            }
            ancestor_matches.update(matched_steps)
            stack.append((iter(node.children), matched_steps))
            yield node, matched_steps


def _parse_selector_feature(token: str) -> str | None:
    if match := ATTRIBUTE_SELECTOR_PATTERN.fullmatch(token):
        return (
            f"[{match[1].lower()}]"
            if match[2] is None
            else f"[{match[1].lower()}={match[2]}]"
        )
    if token[0] in "[:":
        return None
    return token.replace("\\", "") if token[0] in "#." else token.lower()


def _get_element_features(element: Element) -> set[str]:
    attributes = element.attributes
    features = {"*", element.tag, f"#{attributes.get('id', '')}"}
    features.update(f".{name}" for name in attributes.get("class", "").split())
    for name, value in attributes.items():
        features.update((f"[{name}]", f"[{name}={value}]"))
    return features
