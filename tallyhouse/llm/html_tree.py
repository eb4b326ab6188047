"""Parse HTML into a tree of its visible content, tolerating malformed markup."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

from tallyhouse.llm.html_style import StyleSheet

# Element categories, as defined by the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_FOREIGN_TAGS = ("math", "svg")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_SCOPE_TAGS = ("button", "caption", "object", "table", "td", "template", "th")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": (("a",), _SCOPE_TAGS),
    "li": (("li",), (*LIST_TAGS, *_SCOPE_TAGS)),
    "option": (("option",), ("select",)),
    "optgroup": (("option", "optgroup"), ("select",)),
    "tr": (("caption", "colgroup", "tr"), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl", *_SCOPE_TAGS))),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), ("ruby",))),
    **dict.fromkeys(CELL_TAGS, (("caption", "colgroup", *CELL_TAGS), ("table",))),
    **dict.fromkeys(
        ROW_GROUP_TAGS, (("caption", "colgroup", "tr", *ROW_GROUP_TAGS), ("table",))
    ),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
          | (/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
          | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#\d{100,};?")
_MAX_DEPTH = 128


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str]
    style: dict[str, str]
    children: list


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements: its target content list and visibility state."""

    tag: str
    content: list
    displayed: bool
    visible: bool
    folded: bool
    last_block: int


def parse(html: str) -> tuple[str | None, Element]:
    """Return a page's title and visible element tree. Runs in time linear in the page length."""
    title, builder = _build_tree(html, StyleSheet())
    # CSS rules also apply to elements that precede them, so pages with rules need a second pass.
    if style_sheet := StyleSheet(builder.style_sources):
        title, builder = _build_tree(html, style_sheet)
    return title, builder.root


def _build_tree(
    html: str, style_sheet: StyleSheet
) -> tuple[str | None, "_TreeBuilder"]:
    builder = _TreeBuilder(style_sheet)
    title = None
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        builder.add_text(_decode_entities(html[position : match.start()]))
        position = match.end()
        closing_slash, name, attributes = match.groups()
        if not name:
            continue
        tag = name.lower()
        if closing_slash:
            builder.end(tag)
        elif builder.start(tag, attributes) and tag in _RAW_TEXT_END_PATTERNS:
            end = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            content, position = html[position:end], end
            if tag == "title" and title is None and not builder.in_foreign_content():
                title = " ".join(_decode_entities(content).split())
            if tag == "style":
                builder.note_style(
                    _parse_attributes(attributes).get("media", ""), content
                )
            builder.add_text(
                _decode_entities(content) if tag == "textarea" else content
            )
    builder.add_text(_decode_entities(html[position:]))
    return title, builder


class _TreeBuilder:
    """Builds the element tree, inferring omitted optional tags and dropping hidden content.

    `html`, `head` and `body` are always implied; elements that belong in `head` are hidden anyway.
    """

    def __init__(self, style_sheet: StyleSheet):
        self.root = Element("body", {}, {}, [])
        self.style_sources = []
        self._sheet = style_sheet
        self._open = [_OpenElement("body", self.root.children, True, True, False, 0)]
        self._depths = defaultdict(list)

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if text and parent.displayed and parent.visible and not parent.folded:
            parent.content.append(text)

    def note_style(self, media: str, content: str) -> None:
        if not self._depths["template"]:
            self.style_sources.append((media, content))

    def start(self, tag: str, attributes: str = "") -> bool:
        """Handle a start tag and return whether the element remains open."""
        if tag in ("html", "head", "body") or (
            tag in _TABLE_PART_TAGS and not self._depths["table"]
        ):
            return False
        self._imply_tags_before(tag)
        self._push(tag, _parse_attributes(attributes) if attributes else {})
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and self.in_foreign_content()
        ):
            self._pop_to(len(self._open) - 1)
            return False
        return True

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._depths["p"]):
            self.start(tag)
        if tag in _TABLE_PART_TAGS:
            self._close((tag,), self._innermost(("table",)))
        elif tag in ("table", "template"):
            self._close((tag,), 0)
        elif tag in BLOCK_TAGS:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                self._innermost(("table",)),
            )
        elif tag in _NON_RENDERED_TAGS or tag in _SCOPE_TAGS:
            self._close((tag,), self._innermost(("table",)))
        else:
            self._close((tag,), self._open[-1].last_block)

    def in_foreign_content(self) -> bool:
        return self._innermost(_FOREIGN_TAGS) > 0

    def _imply_tags_before(self, tag: str) -> None:
        if tag in BLOCK_TAGS and self._depths["p"]:
            self._close(("p",), self._innermost(_SCOPE_TAGS))
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._pop_to(len(self._open) - 1)
        implied_end_tags, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        for end_tag in implied_end_tags:
            if self._depths[end_tag]:
                self._close((end_tag,), self._innermost(scope_tags))
        if tag in CELL_TAGS and self._innermost(("tr",)) < self._innermost(("table",)):
            self._push("tr", {})

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent, depth = self._open[-1], len(self._open)
        style = self._sheet.style_of(tag, attributes)
        displayed = (
            parent.displayed
            and (tag == "summary" or not parent.folded)
            and tag not in _NON_RENDERED_TAGS
            and "hidden" not in attributes
            and style.get("display") != "none"
            and (tag != "dialog" or "open" in attributes)
        )
        visibility = style.get("visibility")
        visible = (
            visibility not in ("hidden", "collapse") if visibility else parent.visible
        )
        element = Element(tag, attributes, style, [])
        if displayed:
            parent.content.append(element)
        # As in a browser, content beyond the maximum depth becomes a sibling of its parent.
        content = element.children if depth < _MAX_DEPTH else parent.content
        collapsed = tag == "details" and "open" not in attributes
        last_block_depth = (
            depth if tag in BLOCK_TAGS or tag in _TABLE_PART_TAGS else parent.last_block
        )
        self._open.append(
            _OpenElement(tag, content, displayed, visible, collapsed, last_block_depth)
        )
        self._depths[tag].append(depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max([0, *(self._depths[tag][-1] for tag in tags if self._depths[tag])])

    def _close(self, tags: Iterable[str], scope_depth: int) -> None:
        if (depth := self._innermost(tags)) > scope_depth:
            self._pop_to(depth)

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse an attribute string, keeping the first value of any duplicate attribute."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(source))
    return {name.lower(): "".join(values) for name, *values in matches}


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(_OVERLONG_REFERENCE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
