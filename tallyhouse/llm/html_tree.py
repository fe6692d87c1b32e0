"""A lenient HTML tree builder that infers omitted tags."""

from __future__ import annotations

import re
from collections.abc import Container
from html import unescape

from tallyhouse.runtime.tuning import register_pickle_by_value

register_pickle_by_value(__name__)


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, based on the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li main nav p pre section summary table xmp"
    )
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption colgroup tr")
_VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_DOCUMENT_TAGS = tag_set("body head html")

# Foreign content (SVG and MathML): root tags, HTML integration points, and HTML tags that end it.
_FOREIGN_TAGS = tag_set("math svg")
_INTEGRATION_POINT_TAGS = tag_set(
    "annotation-xml desc foreignobject mi mn mo ms mtext title"
)
_HTML_ONLY_TAGS = BLOCK_TAGS | tag_set("b br code em i img small span strong sub sup u")

# Scope boundaries: the search for an element to close stops at these tags.
_SCOPE = CELL_TAGS | tag_set("button caption object table template")
_TABLE_SCOPE = tag_set("table template")
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS

# Start tag -> (tags that it implicitly closes, scope boundary).
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _INLINE_SCOPE),
    "li": (tag_set("li"), _SCOPE | LIST_TAGS),
    "option": (tag_set("option"), _INLINE_SCOPE),
    "optgroup": (tag_set("optgroup option"), _INLINE_SCOPE),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _SCOPE | tag_set("dl"))),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), _INLINE_SCOPE | tag_set("ruby"))),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _INLINE_SCOPE)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | tag_set("caption colgroup"), _TABLE_SCOPE)),
    **dict.fromkeys(
        ROW_GROUP_TAGS | tag_set("caption colgroup"), (_TABLE_PART_TAGS, _TABLE_SCOPE)
    ),
}

# End tag -> scope boundary for finding its start tag. Other tags stop at the nearest block.
_END_TAG_SCOPES = {
    **dict.fromkeys(
        BLOCK_TAGS | _SCOPE | _FOREIGN_TAGS | tag_set("a audio canvas select video"),
        _SCOPE,
    ),
    **dict.fromkeys(_TABLE_PART_TAGS | tag_set("table"), _TABLE_SCOPE),
    "li": _SCOPE | LIST_TAGS,
    "template": frozenset(),
}

# Matches a tag, comment or declaration. End of input also terminates each, to avoid backtracking.
_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}

# As in browsers, elements nested deeper than this limit become siblings. No text is lost.
MAX_DEPTH = 128


class Element:
    """A tree node whose children are elements and strings. `foreign` is true for SVG and MathML."""

    __slots__ = ("attributes", "children", "foreign", "tag")

    def __init__(self, tag: str, attributes: str = "", foreign: bool = False) -> None:
        self.tag = tag
        self.attributes = attributes
        self.foreign = foreign
        self.children: list[Element | str] = []

    def own_text(self) -> str:
        """Concatenate the element's direct text children."""
        return "".join(child for child in self.children if isinstance(child, str))

    def get(self, name: str) -> str | None:
        """Return an attribute's value, an empty string if it has no value, or None if it is absent."""
        if name in self.attributes.lower():
            for attribute_name, *values in _ATTRIBUTE.findall(self.attributes):
                if attribute_name.lower() == name:
                    return _decode_entities("".join(values))
        return None


def parse(html: str) -> Element:
    """Parse any string into an element tree. Head content stays where it appears in the source."""
    open_elements = [root := Element("body")]
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            open_elements[-1].children.append(
                _decode_entities(html[position : match.start()])
            )
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if tag is None or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if is_end_tag:
            _handle_end_tag(open_elements, tag)
            continue
        element = _handle_start_tag(open_elements, tag, attributes)
        if tag in _RAW_TEXT_TAGS and not element.foreign:
            content_end = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            content = html[position:content_end]
            position = content_end
            element.children.append(
                _decode_entities(content) if tag in ("textarea", "title") else content
            )
    if position < len(html):
        open_elements[-1].children.append(_decode_entities(html[position:]))
    return root


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # `int` rejects character references with thousands of digits. Treat them as out of range.
        return unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))


def _handle_start_tag(
    open_elements: list[Element], tag: str, attributes: str = ""
) -> Element:
    while tag in _HTML_ONLY_TAGS and _has_foreign_content(open_elements[-1]):
        open_elements.pop()
    if tag in BLOCK_TAGS:
        _close_in_scope(open_elements, ("p",), _SCOPE)
    if tag in _IMPLIED_END_TAGS:
        while _close_in_scope(open_elements, *_IMPLIED_END_TAGS[tag]):
            pass
    if tag in _TABLE_PART_TAGS:
        _restore_table_context(open_elements, tag)
    del open_elements[MAX_DEPTH:]
    element = Element(
        tag, attributes, tag in _FOREIGN_TAGS or _has_foreign_content(open_elements[-1])
    )
    open_elements[-1].children.append(element)
    if tag not in _VOID_TAGS and not (element.foreign and attributes.endswith("/")):
        open_elements.append(element)
    return element


def _has_foreign_content(element: Element) -> bool:
    return element.foreign and element.tag not in _INTEGRATION_POINT_TAGS


def _handle_end_tag(open_elements: list[Element], tag: str) -> None:
    if open_elements[-1].tag == tag:
        open_elements.pop()
    elif tag == "br":
        _handle_start_tag(open_elements, tag)
    elif tag in HEADING_TAGS:
        _close_in_scope(open_elements, HEADING_TAGS, _SCOPE)
    elif (
        not _close_in_scope(
            open_elements, (tag,), _END_TAG_SCOPES.get(tag, _INLINE_SCOPE)
        )
        and tag == "p"
    ):
        open_elements[-1].children.append(Element("p"))


def _close_in_scope(
    open_elements: list[Element], target_tags: Container[str], scope: frozenset[str]
) -> bool:
    """Close the innermost matching element in scope and its open descendants. Return True if found."""
    for depth in range(len(open_elements) - 1, 0, -1):
        tag = open_elements[depth].tag
        if tag in target_tags:
            del open_elements[depth:]
            return True
        if tag in scope:
            break
    return False


def _restore_table_context(open_elements: list[Element], tag: str) -> None:
    """Close misnested elements between table parts, and open an implied row for a cell without one."""
    for depth in range(len(open_elements) - 1, 0, -1):
        ancestor_tag = open_elements[depth].tag
        if ancestor_tag in _TABLE_SCOPE or ancestor_tag in _TABLE_PART_TAGS:
            del open_elements[depth + 1 :]
            if tag in CELL_TAGS and ancestor_tag != "tr":
                _handle_start_tag(open_elements, "tr")
            return
