"""Evaluate the subset of CSS that controls text visibility and line breaks.

A rule is applied if it selects only by tag, id and class and holds on every screen. Any other rule
may or may not match an element, so it never hides text, but it can override a rule that would.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from enum import IntEnum
from typing import NamedTuple

_HIDDEN_VALUES = frozenset({"none", "hidden", "collapse"})
_DEFAULTING_KEYWORDS = frozenset({"inherit", "revert", "unset"})
_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)[^;!]*(!\s*important)?"
)
_COMMENT_OR_STRING_PATTERN = re.compile(
    r"""/\*.*?(?:\*/|\Z)|<!--|-->|"(?:[^"\\\n]|\\.)*"?|'(?:[^'\\\n]|\\.)*'?""",
    re.DOTALL,
)
_UP_TO_BRACE_PATTERN = re.compile(r"([^{}]*)([{}]|\Z)")
_COMBINATOR_PATTERN = re.compile(r"[\s>+~]+")
_COMPOUND_SELECTOR_PATTERN = re.compile(r"(\*|[\w-]*)((?:[.#][\w-]+)*)")
_SIMPLE_SELECTOR_PATTERN = re.compile(r"[.#:\[]?[\w-]+")
# Selectors for user interaction states and CSS-generated content.
_STATE_OR_PSEUDO_ELEMENT_PATTERN = re.compile(
    r"::|:(?:active|after|before|focus|hover|target)"
)
_SCREEN_MEDIA_PATTERN = re.compile(r"(?:^|,)\s*(?:only\s+)?(?:all|screen)\s*(?:,|$)")
_INLINE_SPECIFICITY = (1, 0, 0, 0)


class _Applicability(IntEnum):
    NEVER = 0
    PERHAPS = 1
    ALWAYS = 2


class _Declaration(NamedTuple):
    """A declared property value. Tuple ordering implements the cascade: the greater one wins."""

    important: bool
    specificity: tuple[int, int, int, int]
    order: tuple[int, int]
    value: str


class StyleSheet:
    """CSS rules parsed from a page's `style` elements, each given as (media, content)."""

    def __init__(self, sources: Iterable[tuple[str, str]] = ()):
        by_selector = defaultdict(dict)
        rules = (rule for source in sources for rule in _parse_rules(*source))
        for order, rule in enumerate(rules):
            for parts, prop, declaration in _iter_selector_declarations(order, *rule):
                by_selector[parts][prop] = max(
                    declaration, by_selector[parts].get(prop, declaration)
                )

        # Index each selector by its rarest part, so each element is checked against few selectors.
        part_counts = Counter(part for parts in by_selector for part in parts)
        self._by_name = defaultdict(list)
        for parts, declarations in by_selector.items():
            self._by_name[min(parts, key=part_counts.get)].append((parts, declarations))

    def __bool__(self) -> bool:
        return bool(self._by_name)

    def style_of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return the properties set by matching rules and the element's inline `style`."""
        if not self._by_name and "style" not in attributes:
            return {}
        classes = (f".{name}" for name in attributes.get("class", "").split())
        element_selectors = {"*", tag, f"#{attributes.get('id', '')}", *classes}
        matched = list(_parse_declarations(attributes.get("style", "")).items())
        for selector in element_selectors:
            for parts, declarations in self._by_name.get(selector, ()):
                if parts <= element_selectors:
                    matched.extend(declarations.items())
        cascaded = dict(sorted(matched))
        return {
            prop: decl.value
            for prop, decl in cascaded.items()
            if decl.value not in _DEFAULTING_KEYWORDS
        }


def _parse_rules(media: str, content: str) -> Iterator[tuple[str, str, _Applicability]]:
    """Yield each rule's selectors, declarations and the applicability of its enclosing blocks."""
    stack = []
    applicability = _evaluate_media_query(media)
    for text, brace in _UP_TO_BRACE_PATTERN.findall(
        _COMMENT_OR_STRING_PATTERN.sub("", content)
    ):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            stack.append((prelude, applicability))
            is_media = prelude.startswith("@media")
            inner = (
                _evaluate_media_query(prelude.removeprefix("@media"))
                if is_media
                else _Applicability.PERHAPS
            )
            applicability = min(applicability, inner)
        elif stack:
            prelude, applicability = stack.pop()
            if applicability > _Applicability.NEVER and not prelude.startswith("@"):
                yield prelude, text, applicability


def _evaluate_media_query(media: str) -> _Applicability:
    media = media.strip().lower()
    if not media or _SCREEN_MEDIA_PATTERN.search(media):
        return _Applicability.ALWAYS
    return (
        _Applicability.NEVER if media in ("print", "speech") else _Applicability.PERHAPS
    )


def _iter_selector_declarations(
    order: int, selectors: str, declarations: str, applicability: _Applicability
) -> Iterator[tuple[frozenset[str], str, _Declaration]]:
    """Yield (required simple selectors, property, declaration) tuples for a rule's selectors."""
    by_property = _parse_declarations(declarations, order)
    # A comma inside parentheses doesn't end a selector, so splitting such a list is unreliable.
    is_plain = applicability is _Applicability.ALWAYS and "(" not in selectors
    for selector in map(str.strip, selectors.split(",") if by_property else ()):
        subject = _COMPOUND_SELECTOR_PATTERN.match(
            _COMBINATOR_PATTERN.split(selector)[-1]
        )
        parts = frozenset(
            filter(
                None,
                [subject[1].lower(), *_SIMPLE_SELECTOR_PATTERN.findall(subject[2])],
            )
        )
        if not parts or _STATE_OR_PSEUDO_ELEMENT_PATTERN.search(selector):
            continue
        always_applies = is_plain and subject[0] == selector
        for prop, declaration in by_property.items():
            if always_applies or declaration.value not in _HIDDEN_VALUES:
                value = declaration.value if always_applies else "revert"
                yield parts, prop, declaration._replace(
                    specificity=_compute_specificity(selector), value=value
                )


def _parse_declarations(declarations: str, order: int = 0) -> dict[str, _Declaration]:
    """Return the highest-precedence declaration for each property, with inline specificity."""
    matches = enumerate(_DECLARATION_PATTERN.findall(declarations.lower()))
    return dict(
        sorted(
            (
                prop,
                _Declaration(
                    bool(important), _INLINE_SPECIFICITY, (order, index), value
                ),
            )
            for index, (prop, value, important) in matches
        )
    )


def _compute_specificity(selector: str) -> tuple[int, int, int, int]:
    prefixes = [part[0] for part in _SIMPLE_SELECTOR_PATTERN.findall(selector)]
    n_ids, n_classes = prefixes.count("#"), sum(prefix in ".:[" for prefix in prefixes)
    return 0, n_ids, n_classes, len(prefixes) - n_ids - n_classes
