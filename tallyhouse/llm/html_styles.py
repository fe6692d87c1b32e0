"""Determine which elements are hidden by a page's embedded style sheets.

Only a selector's subject (its rightmost tag, classes and id) is matched. Rules that also depend on
ancestors, state or a media query are applied conservatively to avoid losing text: they can show an
element, but never hide one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

from tallyhouse.llm.html_tree import Element
from tallyhouse.runtime.tuning import register_pickle_by_value

register_pickle_by_value(__name__)

_COMMENT_OR_STRING = re.compile(r"""/\*.*?(?:\*/|\Z)|"[^"\n]*"|'[^'\n]*'""", re.DOTALL)
_BRACE = re.compile(r"([{}])")
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
_CONDITION = re.compile(r"\[[^\[\]]*\]|\([^()]*\)")
_COMBINATOR = re.compile(r"[\s>+~]+")
_SIMPLE_SELECTOR = re.compile(r"([\w-]*)((?:[.#][\w-]+)*)")
_CLASS_OR_ID_SELECTOR = re.compile(r"[.#][\w-]+")

_HIDING_DECLARATIONS = {
    ("display", "none"),
    ("visibility", "hidden"),
    ("visibility", "collapse"),
}
_SCREEN_MEDIA_TYPES = ("", "all", "screen")


class _StyleRule(NamedTuple):
    """A declaration for elements matching every simple selector in `marks`. The highest rank wins."""

    rank: tuple[int, ...]
    marks: frozenset[str]
    name: str
    value: str


class StyleSheet:
    """The `display` and `visibility` rules parsed from a tree's style elements."""

    def __init__(self, root: Element) -> None:
        self._by_mark: dict[str, list[_StyleRule]] = defaultdict(list)
        for source_order, (selectors, block, is_unconditional) in enumerate(
            _iter_rule_sets(root)
        ):
            for name, value, important in _DECLARATION.findall(block.lower()):
                for selector in _CONDITION.sub(":", selectors).split(","):
                    subject, is_exact = _parse_selector_subject(selector.strip())
                    if subject and (
                        (is_unconditional and is_exact)
                        or (name, value) not in _HIDING_DECLARATIONS
                    ):
                        rank = (
                            bool(important),
                            *_specificity(selector.strip()),
                            source_order,
                        )
                        self._by_mark[min(subject)].append(
                            _StyleRule(rank, subject, name, value)
                        )

    def declared(self, element: Element) -> dict[str, str]:
        """Return an element's cascaded `visibility`, if set, and its `display`, if that is `none`."""
        if not self._by_mark:
            return {}
        classes = (f".{name}" for name in (element.get("class") or "").split())
        selectors = {element.tag, f"#{element.get('id') or ''}", *classes}
        candidates = (
            rule for selector in selectors for rule in self._by_mark.get(selector, ())
        )
        matching = (rule for rule in candidates if rule.marks <= selectors)
        declarations = {
            rule.name: rule.value for rule in sorted(matching, key=attrgetter("rank"))
        }
        if declarations.get("display") != "none":
            declarations.pop("display", None)
        return declarations


def _iter_rule_sets(element: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield (selectors, declarations, whether they apply on every screen) in document order."""
    for child in element.children:
        if isinstance(child, str) or child.tag == "template":
            continue
        if child.tag != "style":
            yield from _iter_rule_sets(child)
            continue
        is_screen_media = (
            child.get("media") or ""
        ).strip().lower() in _SCREEN_MEDIA_TYPES
        parts = _BRACE.split(_COMMENT_OR_STRING.sub("", child.own_text()))
        preludes = []
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                preludes.append(text.rpartition(";")[2])
            elif preludes:
                yield preludes.pop(), text, is_screen_media and not preludes


def _parse_selector_subject(selector: str) -> tuple[frozenset[str], bool]:
    """Return the subject's tag, class and id selectors, and whether they form the whole selector."""
    match = _SIMPLE_SELECTOR.match(_COMBINATOR.split(selector)[-1])
    return (
        frozenset([match[1].lower(), *_CLASS_OR_ID_SELECTOR.findall(match[2])]) - {""},
        match[0] == selector,
    )


def _specificity(selector: str) -> tuple[int, int, int]:
    tag_count = sum(part[:1].isalpha() for part in _COMBINATOR.split(selector))
    return selector.count("#"), selector.count(".") + selector.count(":"), tag_count
